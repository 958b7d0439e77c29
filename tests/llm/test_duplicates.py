import random

from marketmart.llm import decontaminate, lines, near_duplicates
from tests.llm.helpers import docs_of, prose


def edited(text, seed, changes):
    words, pick = text.split(), random.Random(seed)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def plain_groups(texts):
    """Smallest reachable id of each document, from all pairs."""
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else set(w)
    group = {i: i for i in sets}
    for _ in sets:
        before = dict(group)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
        if before == group:
            return group


def test_groups_match_all_pairs_at_the_threshold(spark):
    texts = [prose(0, 120)] + [edited(prose(0, 120), i, i % 12) for i in range(60)] + [prose(i) for i in range(1, 30)]
    texts += [None, "", " \n", "one", "ONE", "one two", "one  two", "two one", texts[5], texts[5]]
    rows = list(enumerate(texts, 10))
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs_of(spark, rows)).collect()}
    assert got == plain_groups(rows)


def test_groups_too_large_for_one_comparison(spark, monkeypatch):
    texts = [prose(0, 100)] + [edited(prose(0, 100), i, 4) for i in range(80)]
    members = docs_of(spark, texts)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1500)
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(members).collect()}
    assert got == plain_groups(list(enumerate(texts, 1)))


def test_keeping_one_of_each_group(spark):
    docs = docs_of(spark, [(3, "a b c"), (1, "a b c"), (2, "x y z"), (None, "a b c"), (None, None), (4, "")])
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 1, 2, 4]
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_longer_shingles_keep_documents_that_share_fewer_long_runs(spark):
    words = prose(0, 120).split()
    docs = docs_of(spark, [" ".join(words), " ".join("new" if i % 24 == 12 else w for i, w in enumerate(words)), " ".join(words[1:])])
    assert [r.doc_id for r in near_duplicates.keep_one_of_each(docs).collect()] == [1]
    assert sorted(r.doc_id for r in near_duplicates.keep_one_of_each(docs, shingle_words=5).collect()) == [1, 2]


def test_recurring_lines_stay_only_in_the_first_document(spark):
    notice = "Call us on {} for all your questions today"
    texts = [f"own line one\n{notice.format(555)}\nshort line", f"{notice.format('777-12')}\nshort line\n" + prose(1, 60),
             prose(2, 60) + "\n" + prose(1, 60), None, ""]
    rows = lines.drop_recurring_lines(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "short line\n" + prose(1, 60), prose(2, 60), None, ""]
    assert [r.dropped_lines for r in rows] == [[], [0], [1], [], []]


def test_rows_of_different_numbers_are_not_one_template(spark):
    texts = ["12 40 7 3 9\n| a | 1 | 2 | 3 |", "81 5 22 6 10\n| a | 4 | 5 | 6 |", "81 5 22 6 10\nown"]
    rows = lines.drop_recurring_lines(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [*texts[:2], "own"]


def test_short_lines_go_if_many_documents_share_them(spark):
    texts = [f"All rights reserved.\n}}\n{prose(i, 9)}" + "\nsome heading" * (i < 9) for i in range(12)]
    rows = lines.drop_recurring_lines(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], *(t.split("\n", 1)[1] for t in texts[1:])]


def test_lines_that_differ_in_names_are_one_template(spark):
    people, places = ["Alice", "Bob", "Carla", "Dmitri"], ["Berlin", "Paris", "Oslo"]
    posted = [f"Posted by {who} in {where} last week on the board" for who in people for where in places]
    texts = [f"{line}\n{prose(i, 9)}" for i, line in enumerate(posted)]
    rows = lines.drop_recurring_lines(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], *(t.split("\n")[1] for t in texts[1:])]
    few = lines.drop_recurring_lines(docs_of(spark, texts[:9])).orderBy("doc_id").collect()
    assert [r.text for r in few] == texts[:9]


def test_sentences_that_begin_differently_are_not_one_template(spark):
    texts = [f"it was late in the day. {word} then came home" for word in
             ("Rain", "Snow", "They", "Cats", "Dogs", "Cold", "Wind", "Night", "Guests", "Soup", "Bread", "Heat")]
    assert [r.text for r in lines.drop_recurring_lines(docs_of(spark, texts)).orderBy("doc_id").collect()] == texts


def test_texts_made_of_shared_lines_are_left_whole_with_keep_copies(spark):
    line = "Posted by {} in Rome last week on the board"
    texts = [line.format(f"P{chr(97 + i)}") for i in range(12)] + [line.format("Pd")]
    assert [r.text for r in lines.drop_recurring_lines(docs_of(spark, texts), keep_copies=True).orderBy("doc_id").collect()] == texts


def test_passages_without_spaces_are_long_lines(spark):
    passages = ["未经许可不得转载本网站的任何内容,违者必究。", "ห้ามทำซ้ำเนื้อหาของเว็บไซต์นี้โดยไม่ได้รับอนุญาต"]
    texts = ["\n".join(passages), "\n".join(["第一章", *passages]), "第一章\nown"]
    rows = lines.drop_recurring_lines(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "第一章", texts[2]]


def test_lines_within_one_document_and_missing_ids_stay(spark):
    line = "the same five words again"
    docs = docs_of(spark, [(1, f"{line}\n{line}"), (None, line), (None, line)])
    assert sorted(r.text for r in lines.drop_recurring_lines(docs).collect()) == [line, line, f"{line}\n{line}"]
    assert lines.drop_recurring_lines(docs.limit(0)).count() == 0


def test_benchmark_items_are_found_anywhere(spark):
    item = prose(1, 40)
    benchmark = spark.createDataFrame([(0, item), (1, prose(2, 25)), (2, "too short"), (3, None), (None, item)], "item_id long, text string")
    changed = item.split()
    changed[1] = "other"
    docs = docs_of(spark, [prose(9, 300) + " " + item.upper() + ". " + prose(8, 50), " ".join(changed), prose(7, 500), None, "too short",
                           " ".join(item.split()[:20]), item + " " + prose(5, 10) + " " + item])
    found = decontaminate.find_leaks(docs, benchmark).orderBy("doc_id", "start_word").collect()
    assert [(r.doc_id, r.item_id, r.start_word, r.end_word) for r in found] == [(1, 0, 300, 340), (2, 0, 0, 40), (7, 0, 0, 40), (7, 0, 50, 90)]
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_long_items_with_several_replaced_words_are_found():
    for words, changes in ((60, 1), (200, 4), (400, 8)):
        for seed in range(20):
            item = prose(seed, words).split()
            index = decontaminate.ItemIndex([(0, " ".join(item))])
            for n in range(changes):
                item[10 + n * (words - 20) // changes] = f"new{n}"
            found = index.search(" ".join(item))
            assert [(r["start_word"], r["end_word"]) for r in found] == [(0, words)] and 0.8 <= found[0]["similarity"] < 0.9


def test_a_benchmark_searched_in_parts_finds_the_same(spark, monkeypatch):
    benchmark = spark.createDataFrame([(i, prose(i, 30)) for i in range(12)], "item_id long, text string")
    docs = docs_of(spark, [prose(i, 30) for i in range(20)], start=0)
    monkeypatch.setattr(decontaminate, "ITEMS_BYTES", 600)
    assert sorted(r.item_id for r in decontaminate.find_leaks(docs, benchmark).collect()) == list(range(12))
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == list(range(12, 20))
