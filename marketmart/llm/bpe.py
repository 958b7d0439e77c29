"""Byte-level BPE: texts to token ids and back, for any rank file.

A text is cut by the vocabulary's split pattern and every piece is merged on
its own. A segment tree over the piece's byte positions holds, for each live
token, the rank of the pair it forms with its right neighbour. The root gives
the leftmost pair of lowest rank, and each merge updates three leaves, so a
piece of n bytes takes O(n log n) steps however long it is.
"""

from __future__ import annotations

import base64
import ctypes
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.tables import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
# A task remembers up to twice this many pieces, those used lately; about 60 MB, freed when it ends.
REMEMBERED_PIECES = 150_000
REMEMBERED_LENGTH = 64
_NO_PAIR = 1 << 62


class Encoder(dict):
    """Maps a piece of text to its token ids (little-endian 32-bit), remembering recent pieces."""

    def __init__(self, rank_lines: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(SPLIT).findall
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            data = piece.encode("utf-8", "replace")
            whole = self.ranks.get(data)
            packed = np.array([whole] if whole is not None else merge(data, self.ranks), "<u4").tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces(text or "")))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def merge(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: merge the leftmost pair of lowest rank until none is left."""
    n = len(data)
    ends = list(range(1, n + 1))       # where the token that starts at i ends
    before = list(range(-1, n - 1))    # where the token left of i starts
    size = 1 << max(n - 1, 1).bit_length()
    level = [_NO_PAIR] * size          # rank * n + position, so that ties go left
    for i in range(n - 1):
        rank = ranks.get(data[i:i + 2])
        if rank is not None:
            level[i] = rank * n + i
    tree = level
    while len(level) > 1:
        level = list(map(min, level[::2], level[1::2]))
        tree = level + tree
    tree = [_NO_PAIR, *tree]           # children of node k are 2k and 2k + 1

    def put(i: int, value: int) -> None:
        k = size + i
        if tree[k] == value:
            return
        tree[k] = value
        while k > 1:
            other = tree[k ^ 1]
            least = value if value < other else other
            k >>= 1
            if tree[k] == least:
                return
            tree[k] = value = least

    def pair(i: int) -> int:
        middle = ends[i]
        rank = ranks.get(data[i:ends[middle]]) if middle < n else None
        return _NO_PAIR if rank is None else rank * n + i

    while (least := tree[1]) != _NO_PAIR:
        i = least % n
        gone = ends[i]
        ends[i] = ends[gone]
        if ends[i] < n:
            before[ends[i]] = i
        put(gone, _NO_PAIR)
        put(i, pair(i))
        if i:
            put(before[i], pair(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[data[i:ends[i]]])
        i = ends[i]
    return ids


def _rank_lines(vocabulary: str | None) -> bytes:
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as file:
        return file.read()


def _return_memory() -> None:
    """Give freed memory back to the system, as Spark keeps its Python workers for later tasks (GNU C library only)."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def encode(docs: DataFrame, vocabulary: str | None = None, text: str = "text", to: str = "tokens") -> DataFrame:
    """``docs`` with column ``to``: the whole text's token ids as little-endian 32-bit integers.

    ``vocabulary`` is a rank file the driver can read; by default the one in
    the folder that TOKENIZER_DIR names. NULL and empty texts have no tokens.
    A column already named ``to`` is replaced; all other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_rank_lines(vocabulary))

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Encoder(shared.value)
        for texts in batches:
            yield pd.Series([own.encode(t) for t in texts], dtype="object")
        own = texts = None
        _return_memory()

    return docs.withColumn(to, ids(F.col(text)))


def decode(docs: DataFrame, vocabulary: str | None = None, tokens: str = "tokens", to: str = "decoded") -> DataFrame:
    """``docs`` with column ``to``: the bytes that the ids in ``tokens`` stand for (NULL: none)."""
    shared = docs.sparkSession.sparkContext.broadcast(_rank_lines(vocabulary))

    @F.pandas_udf("binary")
    def content(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Encoder(shared.value)
        for ids in batches:
            yield pd.Series([own.decode(x or b"") for x in ids], dtype="object")
        own = ids = None
        _return_memory()

    return docs.withColumn(to, content(F.col(tokens)))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with checksums of its ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decode(encode(docs)).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
