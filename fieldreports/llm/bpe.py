"""Byte-level BPE encoding and decoding.

Merges are picked by a rank queue made for very long pre-tokens.  There is a bucket for each merge rank,
holding the positions in a linked list of parts where that merge is possible, and a bitmap of two
levels over the buckets.  Finding the first set bit on each level gives the lowest rank without a
heap; entries whose parts have changed since are skipped when they come up.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator
from heapq import heappop, heappush
from types import ModuleType

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreports.llm.text import read_table, utf8

#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank from the text of a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token."""
    get, n = ranks.get, len(piece)
    if piece in ranks:
        return [ranks[piece]]
    end = list(range(1, n + 1))  # where the part that begins here ends
    before = list(range(-1, n - 1))  # where the part before it begins
    pair = [get(piece[at: at + 2], -1) for at in range(n)]  # rank of merging it with the next part, or -1
    pair[-1] = -1
    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}  # 256 ranks each
    top = 0  # which words have a bit
    fresh = range(n)
    while True:
        for at in fresh:
            rank = pair[at]
            if rank >= 0:
                if rank in buckets:
                    heappush(buckets[rank], at)
                else:
                    buckets[rank] = [at]
                    word = rank >> 8
                    words[word] = words.get(word, 0) | 1 << (rank & 255)
                    top |= 1 << word
        if not top:
            break
        word = (top & -top).bit_length() - 1
        bits = words[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        at = heappop(bucket)  # the leftmost of equal ranks
        if not bucket:
            del buckets[rank]
            words[word] = bits & (bits - 1)
            if not words[word]:
                top &= top - 1
        if pair[at] != rank:  # stale: a neighbour was merged meanwhile
            fresh = ()
            continue
        to = end[at]
        far = end[at] = end[to]
        pair[to] = -1
        if far < n:
            before[far] = at
            pair[at] = get(piece[at: end[far]], -1)
        else:
            pair[at] = -1
        left = before[at]
        if left >= 0:
            pair[left] = get(piece[left: far], -1)
            fresh = (left, at)
        else:
            fresh = (at,)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at: end[at]]])
        at = end[at]
    return ids


class KnownPieces(dict):
    """Packed ids of pre-tokens met so far, ``limit`` at most.

    When half of them are new, the others are forgotten unless they were used meanwhile.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int):
        super().__init__()
        self.ranks, self.limit, self.older = ranks, limit, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = np.array(encode_piece(piece.encode(), self.ranks), "<u4").tobytes()
        if len(piece) < 100:
            if len(self) >= self.limit // 2:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


def coder(ranks_file: str, pattern: str = PATTERN, limit: int = 600_000) -> Column:
    """UDF: UTF-8 text to its token ids, packed as little-endian unsigned 32-bit integers, and these decoded again.

    ``ranks_file`` is the name of a rank file added to the session.  A Python worker remembers up to
    ``limit`` pre-tokens from task to task, about 200 bytes each.  A text that repeats the one before it is coded once.
    """
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        path = SparkFiles.get(ranks_file)
        workers = sys.modules.setdefault("_known_pieces", ModuleType("_known_pieces"))  # outlives the task
        if path not in vars(workers):
            with open(path, "rb") as file:
                ranks = load_ranks(file.read())
            tokens = {rank: token for token, rank in ranks.items()}
            vars(workers)[path] = KnownPieces(ranks, limit), tokens
        (known, tokens), pieces = vars(workers)[path], regex.compile(pattern)
        last, ids, decoded = b"", b"", b""
        for texts in (b.slice(k, 1000) for b in batches for k in range(0, max(1, len(b)), 1000)):  # results are held for so many texts
            coded = []
            for text in texts:
                text = text.as_py()
                if text != last:
                    last, ids = text, b"".join(map(known.__getitem__, pieces.findall(text.decode())))
                    decoded = b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                coded.append((ids, decoded))
            yield pa.StructArray.from_arrays([pa.array(c, pa.binary()) for c in zip(*coded)] or [pa.array([], pa.binary())] * 2, ["ids", "decoded"])

    return F.arrow_udf(code, "ids binary, decoded binary").asNondeterministic()


def tokenize(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per input row: the id, ``n_tokens``, ``ids`` (packed, as training files hold them) and
    ``decoded`` (bytes).  Null counts as empty and has no tokens.  Strings of special tokens are ordinary text.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = ranks_path.rstrip("/").rpartition("/")[2]
    coded = docs.select(F.col(id_col), coder(name)(utf8(text_col)).alias("coded"))
    return coded.select(id_col, (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), "coded.ids", "coded.decoded")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the decoded bytes."""
    return tokenize(docs, ranks_path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of every document; the rank file's folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.tiktoken")
