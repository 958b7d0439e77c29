"""A hidden Markov language model, trained on all documents and scored on whole texts.

A text is a sequence of words with one end token. Hidden states follow each
other by transition probabilities, and each state emits word classes. A
frequent word is a class of its own; all other words share classes by their
last letters, and a word's share of its class comes from its count in the
corpus. So the part of the model that every task needs has a fixed size, while
the word counts grow with the corpus and stay in a table.

Baum-Welch training reads all texts in every pass: each task returns the
expected transitions and emissions of its rows, and Spark adds them up. The
scaled forward recursion then gives the exact likelihood of a whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.tables import read_table
from marketmart.session import stored

STATES = 12
PASSES = 3
OWN_CLASSES = 4_096       # the most frequent words, each a class of its own
SHARED_CLASSES = 1_024    # classes of all other words, by their last three bytes
# Every task holds the counts of words that make up at least this part of all tokens, so there are
# never more than its inverse, and none is longer than LISTED_BYTES.
LISTED_SHARE = 1 / (1 << 18)
LISTED_BYTES = 64
ADDED = 0.1               # added to every count
STAY = 120                # how much likelier a state stays than moves to another, before training
PIECE_TOKENS = 256        # training runs over pieces of this length, side by side
TRAINED_TOKENS = 1 << 17  # tokens trained on at once
SCORED_TOKENS = 1 << 19   # tokens scored at once, or one text
SLICE_ROWS = 256          # texts split into words at once
HELD_OUT_FOLDS = 10
END = ""


@dataclass
class Chain:
    """Probabilities of the first state, of moves between states, and of word classes in each state."""

    start: np.ndarray     # states
    moves: np.ndarray     # from state x to state
    classes: np.ndarray   # state x class


@dataclass
class Vocabulary:
    """Word counts of the training texts, and what every task needs of them."""

    counts: DataFrame     # word string, n long
    tokens: int
    distinct: int
    listed: pa.Array      # the end token, then the most frequent words
    listed_n: np.ndarray
    class_sizes: np.ndarray


def words_of(texts: pa.Array) -> pa.ListArray:
    """Words between ASCII white space, A-Z in lower case, and the end token after the last one."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    # A blank at the end makes the splitter return an empty word there.
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " ")))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _slices(batches):
        found = words_of(part.column("text")).flatten().value_counts()
        yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])


def word_classes(words: pa.Array, own: pa.Array) -> np.ndarray:
    """Class of each word: its place in ``own``, or one of the shared classes behind them."""
    place = pc.index_in(words, value_set=own).fill_null(-1).to_numpy(zero_copy_only=False)
    ends = np.frombuffer(words.buffers()[1], "<i4")[words.offset:words.offset + len(words) + 1]
    letters = np.frombuffer(words.buffers()[2] or b"\0", "u1")
    ending = np.zeros(len(words), "int64")
    for back in (1, 2, 3):
        at = ends[1:] - back
        ending = ending * 131 + np.where(at >= ends[:-1], letters[np.clip(at, 0, len(letters) - 1)], 0)
    return np.where(place < 0, len(own) + ending % SHARED_CLASSES, place)


def _class_sizes(own: pa.Array):
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(own) + SHARED_CLASSES)
        for batch in batches:
            total += np.bincount(word_classes(batch.column("word"), own), batch.column("n").to_numpy() + ADDED, len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype="int32")), pa.array(total)], ["class", "size"])
    return sizes


def count_words(docs: DataFrame) -> Vocabulary:
    """Count every token of the texts in ``docs``.

    The driver receives the counts of frequent words (see LISTED_SHARE) and one total per class.
    """
    partial = docs.select("text").mapInArrow(_counted, "word string, n long")
    counts = stored(partial.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, distinct, ends = counts.agg(F.sum("n"), F.count("n"), F.sum(F.when(F.col("word") == END, F.col("n")))).first()
    top = counts.where((F.col("word") != END) & (F.octet_length("word") <= LISTED_BYTES)
                       & (F.col("n") >= (tokens or 0) * LISTED_SHARE)).collect()
    top.sort(key=lambda r: (-r["n"], r["word"]))
    listed = pa.array([END, *(r["word"] for r in top)], pa.string())
    own = listed[:OWN_CLASSES]
    sizes = np.zeros(len(own) + SHARED_CLASSES)
    for number, size in (counts.mapInArrow(_class_sizes(own), "class int, size double")
                         .groupBy("class").agg(F.sum("size")).collect()):
        sizes[number] = size
    return Vocabulary(counts, tokens or 0, distinct, listed, np.array([ends or 0, *(r["n"] for r in top)]), sizes + ADDED)


_CODED = ("row long, doc_id long, held_out boolean, classes binary, n_tokens long, n_listed long, listed_log double, "
          "class_log double, others array<string>")


def _coded(listed: pa.Array, listed_n: np.ndarray, class_sizes: np.ndarray):
    """Per text: its classes (16 bits each), the parts of its scores that listed words decide, and its other words."""
    own = listed[:OWN_CLASSES]
    # The last entry stands for words that are not listed.
    logs, known = np.append(np.log10(listed_n + ADDED), 0), np.append(listed_n > 0, 0)
    size_logs = np.log10(class_sizes)
    size_logs[:len(own)] = 0

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            texts = words_of(part.column("text"))
            words = texts.flatten().dictionary_encode()
            number = words.indices.to_numpy()
            place = pc.index_in(words.dictionary, value_set=listed).fill_null(-1).to_numpy(zero_copy_only=False)
            group = word_classes(words.dictionary, own)
            shared = group >= len(own)
            starts = np.concatenate([[0], np.cumsum(texts.value_lengths().to_numpy())]).astype("int32")
            other = (place < 0)[number]
            others = np.concatenate([[0], np.cumsum(other)])[starts]

            def total(values: np.ndarray) -> pa.Array:
                return pa.array(np.add.reduceat(values[number], starts[:-1]))

            classes = pa.Array.from_buffers(pa.binary(), len(texts), [
                None, pa.py_buffer(2 * starts), pa.py_buffer(group[number].astype("<u2"))])
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), part.column("held_out"), classes,
                 pa.array(np.diff(starts).astype("int64")), total(known[place]), total(logs[place]), total(logs[place] * shared - size_logs[group]),
                 pa.ListArray.from_arrays(pa.array(others, pa.int32()), words.dictionary.take(words.indices.filter(pa.array(other))))],
                ["row", "doc_id", "held_out", "classes", "n_tokens", "n_listed", "listed_log", "class_log", "others"])
    return coded


def side_by_side(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of several sequences, all first ones, then all second ones and so on, and how many there are of each.

    Sequences come by descending length, so those that go on are always the first ones.
    """
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    return np.concatenate([starts[:count] + place for place, count in enumerate(active.tolist())]), active


def _sequences(batches: Iterator[pa.RecordBatch], piece: int | None, at_once: int
               ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of about ``at_once`` tokens: batch, its tokens, and number, start and length of each sequence.

    Sequences are whole texts, or all of their pieces of ``piece`` tokens.
    """
    for batch in batches:
        column = batch.column("classes")
        ends = np.frombuffer(column.buffers()[1], "<i4")[column.offset:column.offset + len(column) + 1] // 2
        tokens = np.frombuffer(column.buffers()[2], "<u2") if len(column) else np.empty(0, "<u2")
        starts, lengths = ends[:-1].astype("int64"), np.diff(ends).astype("int64")
        number = np.arange(len(starts))
        if piece:
            pieces = -(-lengths // piece)
            number = np.repeat(number, pieces)
            inside = (np.arange(len(number)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * piece
            starts, lengths = starts[number] + inside, np.minimum(lengths[number] - inside, piece)
        order = np.argsort(-lengths, kind="stable")
        group = np.cumsum(lengths[order]) // at_once
        for part in np.split(order, np.flatnonzero(np.diff(group)) + 1):
            if len(part):
                yield batch, tokens, number[part], starts[part], lengths[part]


def log_likelihoods(chain: Chain, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 of the probability of each sequence of classes, by the scaled forward recursion."""
    order, active = side_by_side(starts, lengths)
    classes, onward = tokens[order], np.ascontiguousarray(chain.moves.T)
    total, state, done = np.zeros(len(lengths)), None, 0
    for count in active.tolist():
        before = chain.start[:, None] if state is None else onward @ state[:, :count]
        state = before * chain.classes[:, classes[done:done + count]]
        scale = state.sum(axis=0)
        state /= scale
        total[:count] += np.log10(scale)
        done += count
    return total


def expected_counts(chain: Chain, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Chain:
    """Expected first states, moves and emissions of the sequences, by the forward and backward recursions."""
    order, active = side_by_side(starts, lengths)
    classes, onward = tokens[order], np.ascontiguousarray(chain.moves.T)
    seen = chain.classes[:, classes]
    ends = np.cumsum(active)
    steps = list(zip((ends - active).tolist(), ends.tolist()))
    forward, backward, state = np.empty_like(seen), np.ones_like(seen), None
    for start, end in steps:
        before = chain.start[:, None] if state is None else onward @ state[:, :end - start]
        state = before * seen[:, start:end]
        scale = 1 / state.sum(axis=0)
        state *= scale
        forward[:, start:end] = state
        seen[:, start:end] *= scale
    moves = np.zeros(chain.moves.shape)
    for (start, _), (then, end) in zip(steps[-2::-1], steps[:0:-1]):
        ahead = seen[:, then:end] * backward[:, then:end]
        backward[:, start:start + end - then] = chain.moves @ ahead
        moves += forward[:, start:start + end - then] @ ahead.T
    forward *= backward
    emitted = np.stack([np.bincount(classes, weights, chain.classes.shape[1]) for weights in forward])
    return Chain(forward[:, :len(lengths)].sum(axis=1, dtype="float64"), moves * chain.moves, emitted)


def _expected(chain: Chain):
    """The expected counts of a task's rows: one row per class, then one per state moved to, then the first states."""
    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = len(chain.start)
        total = np.zeros((states, chain.classes.shape[1] + states + 1))
        for _, tokens, _, starts, lengths in _sequences(batches, PIECE_TOKENS, TRAINED_TOKENS):
            found = expected_counts(chain, tokens, starts, lengths)
            total += np.concatenate([found.classes, found.moves, found.start[:, None]], axis=1)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(row[used]) for row in total)],
                                         ["place", *(f"s{k}" for k in range(states))])
    return expected


def _shares(counts: np.ndarray) -> np.ndarray:
    return (counts / counts.sum(axis=-1, keepdims=True)).astype("float32")


def baum_welch(coded: DataFrame, sizes: np.ndarray, states: int = STATES, passes: int = PASSES) -> Chain:
    """Train a chain on all rows of ``coded`` (``classes``); ``sizes`` are the classes' counts.

    At first every state prefers random classes and tends to stay. Each pass
    returns one row per class to the driver, however many texts there are.
    """
    taste = np.exp(np.random.default_rng(1).normal(size=(states, len(sizes))))
    chain = Chain(_shares(np.ones(states)), _shares(np.ones((states, states)) + STAY * np.eye(states)), _shares(sizes * taste))
    names = [f"s{k}" for k in range(states)]
    schema = ", ".join(["place int", *(f"{name} double" for name in names)])
    for _ in range(passes):
        found = np.zeros((states, len(sizes) + states + 1))
        sums = coded.select("classes").mapInArrow(_expected(chain), schema).groupBy("place").agg(*(F.sum(n).alias(n) for n in names))
        for place, *values in sums.collect():
            found[:, place] = values
        # Each state keeps a little of every class's overall share, so nothing becomes impossible.
        chain = Chain(_shares(found[:, -1] + ADDED), _shares(found[:, len(sizes):-1] + ADDED),
                      _shares(found[:, :len(sizes)] + ADDED * len(sizes) * sizes / sizes.sum()))
    return chain


def _scored(chain: Chain):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tokens, number, starts, lengths in _sequences(batches, None, SCORED_TOKENS):
            rows = batch.drop_columns(["classes"]).take(pa.array(number))
            yield rows.append_column("chain_log", pa.array(log_likelihoods(chain, tokens, starts, lengths)))
    return scored


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Likelihood of every text in ``docs`` (``doc_id``, ``text``) under a model of the rows that are not ``held_out``.

    Returns per row ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those that occur in the training texts), ``train_tokens``,
    ``base_score`` (log10 probability by word counts alone) and ``score`` (by
    the hidden Markov model). A NULL or empty text is an end token only. Other
    columns of ``docs`` are not used. Without training texts all words are
    equally unknown. Repeated rows are scored, and learned from, once each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    known = count_words(rows.where(~F.col("held_out")))
    coded = stored(rows.withColumn("row", F.monotonically_increasing_id())
                   .mapInArrow(_coded(known.listed, known.listed_n, known.class_sizes), _CODED), "coded-texts")
    chain = baum_welch(coded.where(~F.col("held_out")), known.class_sizes)
    others = (coded.select("row", F.explode("others").alias("word")).join(known.counts, "word", "left")
              .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("others_log"), F.count("n").alias("n_others")))
    scored = coded.drop("others").mapInArrow(_scored(chain), _CODED.replace("classes binary, ", "").replace(
        "others array<string>", "chain_log double"))
    others_log = F.coalesce("others_log", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_listed") + F.coalesce("n_others", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("listed_log") + others_log - F.col("n_tokens") * float(np.log10(known.tokens + ADDED * (known.distinct + 1)))).alias("base_score"),
        (F.col("chain_log") + F.col("class_log") + others_log).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; every tenth, by the hash of its id, is not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    return score_texts(read_table(spark, folder, "documents"), held_out)
