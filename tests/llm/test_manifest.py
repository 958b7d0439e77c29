"""Merkle proofs against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from marketmart.llm import manifest
from tests.llm.helpers import DOCS


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root and, per leaf, the proof as (left, right) digests; runs of eight."""
    proofs, level, paths = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for i, at in enumerate(paths):
            run = level[at // 8 * 8:at // 8 * 8 + 8]
            proofs[i].append(("".join(run[:at % 8]), "".join(run[at % 8 + 1:])))
            paths[i] = at // 8
        level = [sha("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
    return level[0], proofs


def plain_leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows):
    groups = {}
    for doc_id, text, lang, source, n in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(lang, []).append((doc_id, plain_leaf(doc_id, source, lang, n, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for _, leaf in groups[g]]) for g in names]
    root, above = plain_tree([t[0] for t in trees])
    return {(doc_id, leaf, subroot, root, sha("".join(a + b for a, b in proof + tail)))
            for g, (subroot, proofs), tail in zip(names, trees, above) for (doc_id, leaf), proof in zip(groups[g], proofs)}


@pytest.mark.parametrize("languages", [["en"], [None, "en", "é", "zz", "f", "g", "h", "i", "j", "k"]])
@pytest.mark.parametrize("count", [1, 8, 9, 700])
def test_proofs_equal_a_plain_tree(spark, languages, count):
    # Most rows share one language; the others have a few rows or a single one.
    rows = [(i, f"Text {i}" if i % 7 else None, languages[0 if i % 20 else i // 20 % len(languages)], None if i % 5 else "", i)
            for i in range(count)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5).withColumns({"id": F.lit(1), "steps": F.lit("x"), "received": F.lit(0)})
    tampered = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = manifest.audit_documents(docs.withColumn("received_text", tampered)).collect()
    assert {tuple(r[:5]) for r in found} == expected(rows) and len(found) == count
    for r in found:
        assert r["verified"] == (r["folded_root"] == r["root"]) == (r["doc_id"] % 3 != 0 or r["doc_id"] % 7 == 0)


def test_repeated_rows_missing_ids_and_long_texts(spark):
    rows = [(None, "a", "en", None, 1), (1, "b" * 300_000, "en", None, 1), (1, "c", None, None, 1)] + [(5, "same", "en", "s", 4)] * 11
    found = manifest.audit_documents(spark.createDataFrame(rows, DOCS).withColumn("received_text", F.col("text"))).collect()
    assert len(found) == len(rows) and all(r["verified"] for r in found)
    assert len({r["root"] for r in found}) == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS).withColumn("received_text", F.col("text"))
    assert manifest.audit_documents(docs).collect() == []
