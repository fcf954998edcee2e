"""Byte-level BPE by ranks, each piece of the split text looked up in two tiers.

A minimal perfect hash of the vocabulary resolves pieces that are tokens as they stand: one
slot per token, found for many pieces at once. The rest are merged from single bytes, held
in a linked list, with a heap that always gives the pair of the lowest rank next.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.words import mix, slices

#: How a text splits before merging, for the classes of letters, numbers and white space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?[{L}]++| ?[{N}]++| ?[^{S}{L}{N}]++|[{S}]+(?![^{S}])|[{S}]+"
#: A place where every text splits: between a visible ASCII sign and a space.
SURE_SPLIT = re.compile(r"[!-~](?= )")
#: Characters split at a time, and pieces whose tokens a Python process remembers.
PASSAGE_CHARS, REMEMBERED = 1_000_000, 400_000


class PerfectHash:
    """The place of each of n distinct byte strings in a table of n slots.

    Keys fall into small buckets. Largest first, each bucket takes the first displacement
    that sends all its keys to free slots.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.n, self.keys = len(keys), keys
        self.buckets = self.n // 4 + 1
        for self.seed in count():
            if self._place():
                return

    def _hashes(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        digests = b"".join([xxhash.xxh3_128_digest(k, self.seed) for k in keys])
        high, low = np.frombuffer(digests, ">u8").astype(np.uint64).reshape(-1, 2).T
        return (high % np.uint64(self.buckets)).astype(np.int64), low

    def _slots(self, low: np.ndarray, shift: np.ndarray) -> np.ndarray:
        moved = mix(low + shift.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.n)
        return np.where(shift < 0, -1 - shift, moved.astype(np.int64))

    def _place(self) -> bool:
        bucket, low = self._hashes(self.keys)
        self.shift, self.key_at = np.zeros(self.buckets, np.int64), np.full(self.n, -1)
        sizes = np.bincount(bucket, minlength=self.buckets)
        members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(sizes)[:-1])
        for b in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
            keys = members[b]
            for first in range(0, 4 * self.n + 256, 256):
                shifts = np.arange(first, first + 256)[:, None]
                slots = self._slots(low[keys], shifts)
                free = np.flatnonzero((self.key_at[slots] < 0).all(axis=1))
                fits = next((k for k in free if len(set(slots[k].tolist())) == len(keys)), None)
                if fits is not None:
                    self.shift[b], self.key_at[slots[fits]] = first + fits, keys
                    break
            else:
                return False
        # A key alone in its bucket takes any slot that is left, noted as a negative number.
        alone, left = np.flatnonzero(sizes == 1), np.flatnonzero(self.key_at < 0)
        self.shift[alone] = -1 - left
        self.key_at[left] = [members[b][0] for b in alone]
        return True

    def find(self, keys: list[bytes]) -> list[int]:
        """The place of each key in the list that the table was built from, -1 for strangers."""
        if not keys or not self.n:
            return [-1] * len(keys)
        bucket, low = self._hashes(keys)
        places = self.key_at[self._slots(low, self.shift[bucket])].tolist()
        return [p if self.keys[p] == k else -1 for p, k in zip(places, keys)]


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Tokens of a piece: of all neighbouring pairs the lowest rank merges first, ties leftmost.

    Takes n log n steps for n bytes, so a piece may be as long as a text.
    """
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # starts of the neighbours
    queue = [(ranks[pair], k, k + 2) for k in range(n - 1) if (pair := piece[k:k + 2]) in ranks]
    heapq.heapify(queue)
    while queue:
        _, left, end = heapq.heappop(queue)
        right = after[left]
        if right < 0 or right >= n or after[right] != end:  # one of the two has merged since
            continue
        after[left], after[right] = end, -1
        if end < n:
            before[end] = left
            longer = piece[left:after[end]]
            if longer in ranks:
                heapq.heappush(queue, (ranks[longer], left, after[end]))
        if before[left] >= 0:
            longer = piece[before[left]:end]
            if longer in ranks:
                heapq.heappush(queue, (ranks[longer], before[left], end))
    tokens, at = [], 0
    while at < n:
        tokens.append(piece[at:after[at]])
        at = after[at]
    return tokens


def _class(property_name: str) -> tuple[str, str]:
    """The code points of a Unicode class, from the edition that tiktoken splits by.

    They are given as ranges for a regular expression: those up to U+FFFF, and the rest.
    """
    import tiktoken
    probe = tiktoken.Encoding("probe", pat_str=property_name, special_tokens={},
                              mergeable_ranks={bytes([b]): b for b in range(256)})
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    points = np.array([ord(c) for c in bytes(probe.encode_ordinary(every)).decode()])
    return tuple("".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}"
                         for run in np.split(part, np.flatnonzero(np.diff(part) > 1) + 1) if len(run))
                 for part in (points[points < 0x10000], points[points >= 0x10000]))


class Splitter:
    """Cuts a text into the pieces that are encoded separately."""

    def __init__(self) -> None:
        (letters, self.rare_letters), (numbers, self.rare_numbers), (spaces, _) = map(
            _class, (r"\p{L}", r"\p{N}", r"\s"))
        self.pattern = SPLIT.format(L=letters, N=numbers, S=spaces)

    def _stand_in(self, match: re.Match) -> str:
        return "\u00aa" if match[1] else "\u00b2" if match[2] else "\u00a4"

    def pieces(self, text: str) -> list[str]:
        split = re.compile(self.pattern)  # compiled once per process
        if len(text.encode("utf-16-le")) == 2 * len(text):
            return split.findall(text)
        # Characters beyond U+FFFF make classes slow, so one of the same class stands in for each.
        rare = re.compile(f"([{self.rare_letters}])|([{self.rare_numbers}])|[\U00010000-\U0010ffff]")
        return [text[m.start():m.end()] for m in split.finditer(rare.sub(self._stand_in, text))]


class RankCodec:
    """Encoder and decoder of a vocabulary given as the ranks of its byte strings."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.table, self.splitter = ranks, PerfectHash(list(ranks)), Splitter()
        self.ids = {token: i.to_bytes(4, "little") for token, i in ranks.items()}
        self.tokens = {i: t for t, i in ranks.items()}
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        keys = [p.encode() for p in pieces]
        for piece, key, place in zip(pieces, keys, self.table.find(keys)):
            self.known[piece] = self.ids[key] if place >= 0 else b"".join(
                [self.ids[token] for token in merge_bytes(key, self.ranks)])

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        out, start = [], 0
        while start < len(text):
            cut = SURE_SPLIT.search(text, start + PASSAGE_CHARS)
            end = cut.end() if cut else len(text)
            pieces = self.splitter.pieces(text[start:end])
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self._learn([p for p in set(pieces) if p not in self.known])
            out += map(self.known.__getitem__, pieces)
            start = end
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The ranks in a tiktoken file, by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def encode_texts(docs: DataFrame, codec: RankCodec) -> DataFrame:
    """Token ids of every whole text: `doc_id`, `ids` (little-endian 32-bit binary).

    A null or empty text has no ids. Every row gives one result, repeated and null `doc_id`s
    included. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)  # as large as the vocabulary

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [shared.value.encode(t or "") for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(encoded, f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary")


def digest_ids(encoded: DataFrame, codec: RankCodec) -> DataFrame:
    """Count the ids of each document, decode them, and give the digests of ids and bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(codec)

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(shared.value.decode)

    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(decoded("ids"), 256).alias("decoded_sha256"))


def encode_by_ranks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text of the `documents` table and return the digests."""
    codec = RankCodec(read_ranks())
    return digest_ids(encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), codec), codec)
