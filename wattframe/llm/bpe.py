"""Byte-level BPE encoding of whole texts, with very long texts encoded in parts.

A text longer than `leaf_chars` is halved until its parts fit, the parts are encoded in
parallel as rows of their own, and neighbouring encodings are then concatenated up the
tree. Only a window around each join has to be encoded again: it grows until its ends
fall where the encodings of both sides surely hold, so the result equals that of
encoding the text in one piece.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level BPE splits a text before merging, without backtracking.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Letters and signs whose class is the same in every edition of Unicode in use.
UNSETTLED = re.compile("[^\u0000-ɏΑ-Ρα-ωА-я‐-‧€]")
LEAF_CHARS = 16_384


def _settled(text: str) -> bool:
    try:
        text.encode("latin-1")  # much faster than the search, and true of most texts
        return True
    except UnicodeEncodeError:
        return not UNSETTLED.search(text)


def _byte_letters() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BpeCodec:
    """Encoder and decoder of one tokenizer file, given as its JSON text.

    Common text takes a faster encoder built from the same vocabulary; text that holds a
    special token or rarer letters goes through the tokenizer itself.
    """

    def __init__(self, tokenizer_json: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer
        spec = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t["content"] for t in spec.get("added_tokens", [])]
        letters = _byte_letters()
        vocab = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.specials}
        size = 1 + max([*vocab.values(), *(t["id"] for t in spec.get("added_tokens", []))])
        self.pieces = [b""] * size
        for token, i in vocab.items():
            self.pieces[i] = token
        for t in spec.get("added_tokens", []):
            self.pieces[t["id"]] = t["content"].encode()
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=vocab,
                                      special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if not _settled(text) or any(s in text for s in self.specials):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4")
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        return self.decode_bytes(ids).decode("utf-8", "replace")

    def halve(self, text: str, most: int) -> list[str]:
        """The text in parts of at most about `most` characters, never inside a special token."""
        if len(text) <= most:
            return [text]
        cut = len(text) // 2
        for s in self.specials:
            at = text.find(s, max(0, cut - len(s) + 1), cut + len(s) - 1)
            if 0 <= at < cut:
                cut = at or at + len(s)
        if cut >= len(text):
            return [text]
        return self.halve(text[:cut], most) + self.halve(text[cut:], most)

    def _splits_before(self, ids: np.ndarray, k: int) -> bool:
        """Whether every encoding splits before token k: a space after a visible ASCII sign."""
        before = self.pieces[ids[k - 1]]
        return self.pieces[ids[k]][:1] == b" " and 0x20 < before[-1] < 0x7F

    def _starts_letter(self, ids: np.ndarray, k: int) -> bool:
        return self.pieces[ids[k]][0] & 0xC0 != 0x80

    def join(self, left: np.ndarray, right: np.ndarray, width: int = 16) -> np.ndarray:
        """The encoding of two neighbouring texts from the encodings of each.

        The window ends at a sure split where one is near. Inside an unsplit run it ends
        anywhere between two letters, and must then agree with the old tokens at that end.
        """
        if not len(left) or not len(right):
            return np.concatenate([left, right])
        same = 8
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            near = next((k for k in range(a, max(0, a - width), -1)
                         if self._splits_before(left, k)), None)
            far = next((k for k in range(b, min(len(right), b + width))
                        if k and self._splits_before(right, k)), None)
            sure_a, sure_b = near is not None, far is not None
            a, b = near if sure_a else a, far if sure_b else b
            while a and not self._starts_letter(left, a):
                a -= 1
            while b < len(right) and not self._starts_letter(right, b):
                b += 1
            old = np.concatenate([left[a:], right[:b]])
            new = self.encode(self.decode(old))
            agree_a = a == 0 or sure_a or np.array_equal(old[:same], new[:same])
            agree_b = b == len(right) or sure_b or np.array_equal(old[-same:], new[-same:])
            if agree_a and agree_b:
                return np.concatenate([left[:a], new, right[b:]])
            width *= 2

    def concatenate(self, parts: list[np.ndarray]) -> np.ndarray:
        """Join neighbouring encodings pairwise, level by level, until one is left."""
        while len(parts) > 1:
            parts = [self.join(*parts[k:k + 2]) if k + 1 < len(parts) else parts[k]
                     for k in range(0, len(parts), 2)]
        return parts[0]


_CODECS: dict[str, BpeCodec] = {}


def codec(tokenizer_json: str) -> BpeCodec:
    """The codec of a tokenizer file, built once per Python process."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = BpeCodec(tokenizer_json)
    return _CODECS[key]


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _digests(ids: np.ndarray, bpe: BpeCodec) -> tuple[int, str, str]:
    return (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
            hashlib.sha256(bpe.decode(ids).encode("utf-8")).hexdigest())


def encode_documents(docs: DataFrame, tokenizer_json: str,
                     leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Token ids of every whole text: `doc_id`, `ids` (little-endian 32-bit binary).

    A null or empty text has no ids. Repeated rows give repeated results, repeated
    `doc_id`s included. Other columns are not read.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    @F.pandas_udf("binary")
    def whole(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = codec(shared.value)
        for batch in texts:
            yield pd.Series([bpe.encode(t).tobytes() for t in batch], dtype=object)

    @F.pandas_udf("array<string>")
    def halves(texts: pd.Series) -> pd.Series:
        bpe = codec(shared.value)
        return texts.map(lambda t: bpe.halve(t, leaf_chars))

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = codec(shared.value)
        parts: list[np.ndarray] = []
        for batch in batches:
            done = []
            for doc, last, ids in zip(batch["doc_id"], batch["last"], batch["ids"]):
                parts.append(np.frombuffer(ids, "<u4"))
                if last == len(parts) - 1:
                    done.append((doc, bpe.concatenate(parts).tobytes()))
                    parts = []
            yield pd.DataFrame(done, columns=["doc_id", "ids"])

    short = rows.filter(F.length("text") <= leaf_chars).select("doc_id", whole("text").alias("ids"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    leaves = (rows.filter(F.length("text") > leaf_chars)
              .select("doc_id", F.monotonically_increasing_id().alias("row"),
                      halves("text").alias("parts"))
              .select("doc_id", "row", (F.size("parts") - 1).alias("last"),
                      F.posexplode("parts").alias("part", "text"))
              .repartition(n, "row", "part")
              .select("doc_id", "row", "last", "part", whole("text").alias("ids")))
    long = (leaves.repartition(n, "row").sortWithinPartitions("row", "part")
            .select("doc_id", "last", "ids")
            .mapInPandas(joined, f"doc_id {dict(rows.dtypes)['doc_id']}, ids binary"))
    return short.unionByName(long)


def digest_encodings(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Count, digest and decode the ids of each document.

    Returns `doc_id`, `n_tokens`, `ids_sha256` and `decoded_sha256`, the digest of the text
    that the ids decode to.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(ids: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = codec(shared.value)
        for batch in ids:
            yield pd.DataFrame([_digests(np.frombuffer(x, "<u4"), bpe) for x in batch],
                               columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", digests("ids").alias("d")).select("doc_id", "d.*")


def encode_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text of the `documents` table and return the digests."""
    spec = read_tokenizer()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return digest_encodings(encode_documents(docs, spec), spec)
