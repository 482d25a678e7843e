"""Byte-level BPE encoding in linear time, and decoding.

A text is first split by a pattern; each piece is encoded by itself. One automaton over the whole
vocabulary finds the longest token that starts at a byte. The encoder takes the longest token,
and accepts it only if it may stand after the token before it: two tokens are compatible when
merging their joined bytes by rank gives exactly those two. If not, it tries the next shorter token,
or steps back. The result is the one that merging by rank gives, without carrying out the merges.

Bytes are mapped to the characters of Latin-1, which the automaton reads. Compatibility of token
pairs and the encoding of pieces are remembered, up to fixed numbers of entries.

Defined cases: a null or empty text has no tokens. Repeated rows are each encoded. Texts are encoded
whole, whatever their length.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stitchwork.llm import corpus

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
KEPT_PIECES = 300_000
KEPT_PAIRS = 150_000
TEXT_BYTES = 4 << 20


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: each line has a token in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Encoder:
    """Encodes pieces of text with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ranks:
            self.automaton.add_word(token)
        self.most = max(map(len, self.ranks))
        self.pairs: dict[tuple[int, int], bool] = {}

    def _longest(self, text: str, at: int, most: int) -> int | None:
        """The longest token at a position, of at most so many bytes."""
        part = text[at:at + most]
        size = self.automaton.longest_prefix(part)
        while size:
            token = self.ranks.get(part[:size])
            if token is not None:
                return token
            size -= 1
        return None

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives the same two tokens."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self._merges_to(self.tokens[left], self.tokens[right])
        return known

    def _merges_to(self, left: str, right: str) -> bool:
        parts = list(left + right)
        find, never = self.ranks.get, 1 << 31
        ranks = [find(a + b, never) for a, b in zip(parts, parts[1:])]
        while len(parts) > 2:
            at = ranks.index(min(ranks))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = find(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = find(parts[at] + parts[at + 1], never)
        return parts[0] == left and ranks[0] == never

    def encode(self, piece: bytes) -> list[int]:
        """The piece's tokens."""
        text = piece.decode("latin-1")
        if text in self.ranks:
            return [self.ranks[text]]
        size, lengths = len(text), self.tokens
        out: list[int] = []
        dead = set()  # a position has one valid way to it, so one failed way on rules it out
        at, token = 0, self._longest(text, 0, self.most)
        while at < size:
            if token is None:
                dead.add(at)
                token = out.pop()
                at -= len(lengths[token])
            else:
                following = at + len(lengths[token])
                if following not in dead and (not out or self.compatible(out[-1], token)):
                    out.append(token)
                    at, token = following, self._longest(text, following, self.most)
                    continue
            token = self._longest(text, at, len(lengths[token]) - 1)
        return out


class _Pieces(dict):
    """Remembered pieces: each has a number, and its tokens lie in one common list."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.tokens, self.starts = array("i"), array("q", [0])

    def __missing__(self, piece: str) -> int:
        self.tokens.extend(self.encoder.encode(piece.encode()))
        self.starts.append(len(self.tokens))
        self[piece] = number = len(self)
        return number


@lru_cache(maxsize=1)
def _pieces(content: bytes) -> _Pieces:
    """One worker process keeps its encoder and pieces from task to task."""
    return _Pieces(Encoder(read_ranks(content)))


def encode_documents(docs: DataFrame, ranks: bytes, into: str = "token_ids", pattern: str = SPLIT) -> DataFrame:
    """Add each row's tokens as an array, replacing a column of that name. ``ranks`` is the
    content of a rank file; it travels with the tasks."""
    docs = docs.drop(into)
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, split = _pieces(ranks), regex.compile(pattern).findall
        for batch in corpus.text_blocks(batches, limit=TEXT_BYTES):
            if len(known) > KEPT_PIECES:
                known.forget()
            found, ends = array("q"), [0]
            for text in batch.column("text").to_pylist():
                found.extend(map(known.__getitem__, split(text or "")))
                ends.append(len(found))
            at = np.frombuffer(found, np.int64) if found else np.empty(0, np.int64)
            starts = np.array(known.starts)
            counts = starts[at + 1] - starts[at]
            begins = np.concatenate([[0], np.cumsum(counts)])
            places = np.arange(begins[-1]) + np.repeat(starts[at] - begins[:-1], counts)
            tokens = np.array(known.tokens, np.int32)[places]
            column = pa.ListArray.from_arrays(pa.array(begins[ends], pa.int32()), pa.array(tokens))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, into])

    return docs.mapInArrow(run, schema)


def decoder(ranks: bytes):
    """A column function from arrays of tokens to the bytes that they stand for."""
    @F.arrow_udf("binary")
    def decode(tokens: pa.Array) -> pa.Array:
        find = _vocabulary(ranks).__getitem__
        return pa.array([b"".join(map(find, t.values.to_numpy().tolist())) if t.is_valid else None for t in tokens], pa.binary())
    return decode


@lru_cache(maxsize=1)
def _vocabulary(ranks: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(ranks).items()}


def encode_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token count with digests of its tokens and of the text decoded from them.

    ``tokenizers`` is the folder of the rank file; the environment's TOKENIZER_DIR if not given.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        ranks = file.read()
    ids = F.col("token_ids")
    return (encode_documents(corpus.read_documents(spark, folder).select("doc_id", "text"), ranks)
            .select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
                    F.sha2(decoder(ranks)(ids), 256).alias("decoded_sha256")))
