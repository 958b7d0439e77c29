"""Find benchmark items that leaked into documents.

Every stretch of a document as long as an item is a window. Windows and items
get a 64-bit SimHash of their five-word shingles, weighted by how often each
occurs. The bits are compared in eight blocks of eight: two fingerprints that
differ in at most 23 bits differ in at most two bits of some block, so near
blocks find every item within that radius. The shingles themselves then
decide. An inverted index names the items that have enough shingles in the text
to reach the similarity at all; no other item is ever compared.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.tables import read_table
from marketmart.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 23
BLOCK_RADIUS = 2
ITEMS_BYTES = 16_000_000
LEAKS = "array<struct<item_id: long, start_word: int, end_word: int, similarity: double>>"

# Lower-cases A-Z and turns ASCII punctuation and control characters into spaces.
FOLD = bytes.maketrans((string.ascii_uppercase + string.punctuation).encode() + bytes(range(32)) + b"\x7f",
                       (string.ascii_lowercase + " " * len(string.punctuation)).encode() + b" " * 33)
_BITS = np.array([bin(i).count("1") for i in range(256)], "uint8")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """A 64-bit hash for every five consecutive words; 0 where one of them is not ``known``."""
    ids = np.fromiter(map(known.get, words, repeat(0)), "uint64", len(words))
    if len(ids) < SHINGLE_WORDS:
        return ids[:0]
    size = len(ids) - SHINGLE_WORDS + 1
    run = np.concatenate([[0], np.cumsum(ids != 0)])
    full = np.flatnonzero(run[SHINGLE_WORDS:] - run[:-SHINGLE_WORDS] == SHINGLE_WORDS)
    mixed = np.zeros(len(full), "uint64")
    for i in range(SHINGLE_WORDS):
        mixed = (mixed ^ ids[full + i]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    total = np.zeros(size, "uint64")
    total[full] = mixed
    return total


def simhash(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints (rows of eight bytes) of the windows of ``length`` shingles at ``starts``.

    Shingles with hash 0, which no item has, count for neither value of a bit.
    """
    signs = np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1).astype("int32") * 2 - 1
    signs *= (hashes != 0)[:, None]
    sums = np.concatenate([np.zeros((1, 64), "int32"), np.cumsum(signs, axis=0, dtype="int32")])
    return np.packbits(sums[starts + length] - sums[starts] > 0, axis=1)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles over all shingles, each weighted by how often it occurs."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    shared = (x & y).total()
    return shared / (len(a) + len(b) - shared)


def needed(length: int | np.ndarray, available: int) -> float | np.ndarray:
    """Shingles that an item of ``length`` must share with a window, given how many the text has."""
    return SIMILARITY / (1 + SIMILARITY) * (length + np.minimum(length, available)) - 1e-9


class ItemIndex:
    """The items of a benchmark by length, and which items hold each shingle."""

    def __init__(self, items: list[tuple[int, str]]):
        words = {i: (text or "").encode("utf-8", "replace").translate(FOLD).split() for i, text in items}
        self.known = {w: xxhash.xxh3_64_intdigest(w) | 1 for ws in words.values() for w in ws}
        by_length: dict[int, list] = defaultdict(list)
        for i, ws in words.items():
            if len(found := shingles(ws, self.known)):
                by_length[len(found)].append((i, found))
        self.groups, every, owners, self.lengths = [], [np.empty(0, "uint64")], [np.empty(0, "int64")], []
        for length, rows in sorted(by_length.items()):
            self.groups.append((length, len(self.lengths), rows, np.concatenate([simhash(h, np.array([0]), length) for _, h in rows])))
            every += [h for _, h in rows]
            owners.append(np.repeat(np.arange(len(rows)) + len(self.lengths), length))
            self.lengths += [length] * len(rows)
        every, owners = np.concatenate(every), np.concatenate(owners)
        order = np.argsort(every, kind="stable")
        self.all, self.owners, self.lengths = every[order], owners[order], np.array(self.lengths, "int64")

    def within_reach(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the items that have enough shingles among ``hashes`` to be similar to some window of them."""
        held = np.unique(hashes[hashes != 0])
        first = np.searchsorted(self.all, held)
        many = np.searchsorted(self.all, held, side="right") - first
        places = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        items, shared = np.unique(self.owners[places], return_counts=True)
        return items[shared >= needed(self.lengths[items], len(hashes))]

    def search(self, text: str | None) -> list[dict]:
        """The best window of each item that reaches the similarity, overlapping windows counted once."""
        words = (text or "").encode("utf-8", "replace").translate(FOLD).split()
        hashes = shingles(words, self.known)
        if not hashes.any():
            return []
        items = self.within_reach(hashes)
        if not len(items):
            return []
        places = np.minimum(np.searchsorted(self.all, hashes), len(self.all) - 1)
        ours = np.concatenate([[0], np.cumsum((self.all[places] == hashes) & (hashes != 0))])
        found = []
        for length, first, rows, prints in self.groups:
            near = items[np.searchsorted(items, first):np.searchsorted(items, first + len(rows))] - first
            if not len(near):
                continue
            size = min(length, len(hashes))
            starts = np.flatnonzero(ours[size:] - ours[:-size] >= needed(length, size))
            if not len(starts):
                continue
            low, high = starts[0], starts[-1] + size
            own = simhash(hashes[low:high], starts - low, size)
            maybe = np.logical_or.reduce([_BITS[own[:, None, block] ^ prints[near, block]] <= BLOCK_RADIUS for block in range(8)])
            best: dict[int, tuple] = {}
            for w, at in zip(*np.nonzero(maybe)):
                k = near[at]
                if _BITS[own[w] ^ prints[k]].sum() > RADIUS:
                    continue
                start = int(starts[w])
                score = similarity(hashes[start:start + size], rows[k][1])
                if score < SIMILARITY:
                    continue
                if k in best and start < best[k][0] + size:
                    best[k] = max(best[k], (start, score), key=lambda x: x[1])
                    continue
                if k in best:
                    found.append((rows[k][0], size, *best[k]))
                best[k] = (start, score)
            found += [(rows[k][0], size, *hit) for k, hit in best.items()]
        return [{"item_id": i, "start_word": start, "end_word": start + size + SHINGLE_WORDS - 1, "similarity": score}
                for i, size, start, score in sorted(found)]


def _search(items: Broadcast) -> Column:
    @F.pandas_udf(LEAKS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(items.value)
        for texts in batches:
            yield pd.Series([index.search(t) for t in texts], dtype="object")

    return search(F.col("text"))


def _searches(docs: DataFrame, benchmark: DataFrame) -> Iterator[Column]:
    """One search of column ``text`` for each part of the benchmark that is small enough to send to all tasks."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // ITEMS_BYTES) or 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        yield _search(docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows]))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per benchmark item found in a document: ids, word positions (end exclusive) and similarity.

    Words are runs without white space or ASCII punctuation, in lower case.
    Items of fewer than five words and NULL texts match nothing. A benchmark
    too large to send to every task is searched in parts, one pass over
    ``docs`` for each.
    """
    found = None
    for search in _searches(docs, benchmark):
        rows = docs.select("doc_id", F.inline(search))
        found = rows if found is None else found.unionByName(rows)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; columns unchanged."""
    for number, search in enumerate(_searches(docs, benchmark)):
        docs = (stored(docs, "decontaminated") if number else docs).where(F.size(search) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found anywhere in the documents."""
    return find_leaks(read_table(spark, folder, "documents").select("doc_id", "text"),
                      read_table(spark, folder, "benchmark"))
