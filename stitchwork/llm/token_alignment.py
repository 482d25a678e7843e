"""Alignment of two tokenizers' tokens over the same texts, with corpus-wide counts of linked tokens.

The first tokenizer is a byte-level BPE, the second a SentencePiece model that puts a space before every
text; the first gets that space too. Both token lists cover the same bytes. Two dictionaries map the
byte offset where a token ends to its place in each list. The offsets found in both, in order, cut
both lists into groups that cover the same bytes, and the tokens that end a group together are linked.

Neither tokenizer joins text across a single space between two words, and each word is encoded with the
space before it. So texts are cut there. Each different part is aligned once and remembered, up to a fixed
number of them, and a text's alignment is put together from its parts.

How often two tokens are linked in the corpus is counted from each block's distinct pairs. Each block
then gets the figures of its own pairs back, so no task holds the whole table of pairs.

Defined cases: a null or empty text has no tokens, nor does one whose tokens do not stand for exactly its
bytes (such as a text with U+2581, which SentencePiece takes for a space). Repeated rows are each
aligned and counted. What one text yields is held by one task.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stitchwork.llm import corpus

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
SPACE = "▁"
TEXT_BYTES = 4 << 20
# Text of a block that is aligned at once.
PIECE_BYTES = 1 << 20
# Parts that a worker remembers from block to block, and parts aligned at once.
KEPT_PARTS = 200_000
BUNCH = 5_000
_CUT = re.compile(r"(?<=[\w.,;:!?)\"'-]) (?=\w)")
_INNER, _ENDED = re.compile(r"\w"), re.compile(r"[\w.,;:!?)\"'-]\Z")


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable bytes stand for
    themselves, the others for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Aligns texts, and remembers their parts. ``first`` is the content of a byte-level tokenizer's JSON file, ``second`` that of a
    SentencePiece model."""

    def __init__(self, first: bytes, second: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.first = Tokenizer.from_str(first.decode())
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=second)
        of = _byte_characters()
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces) or json.loads(first)["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("the tokenizers may join text across spaces")
        self.first_bytes = {i: bytes(map(of.__getitem__, token)) for token, i in vocabulary.items()}
        self.second_bytes = {i: bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)}
        self.names = [str(i) for i in range(max(*self.first_bytes, *self.second_bytes) + 1)]

        self.forget()

    def forget(self) -> None:
        """Remembered parts: each has a number, its groups as text, and its tokens and groups counted.
        Links lie in one common array."""
        self.places: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = array("q")  # for each part: tokens of both kinds, groups, and 1 if the bytes differ
        self.links = array("q")
        self.starts = array("q", [0])

    def know(self, parts: Iterable[str]) -> None:
        """Align the parts that are not remembered."""
        fresh = {part for part in parts if part not in self.places}
        inner = [part for part in fresh if _INNER.match(part) and _ENDED.search(part)]
        for part in fresh.difference(inner):
            self._learn([part])
        for i in range(0, len(inner), BUNCH):
            self._learn(inner[i:i + BUNCH])

    def _learn(self, parts: list[str]) -> None:
        """Align parts, joined by spaces, in one go."""
        text = " ".join(parts)
        a = self.first.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        b = self.second.encode(text)
        in_a, in_b = list(map(self.first_bytes.__getitem__, a)), list(map(self.second_bytes.__getitem__, b))
        if text and not b"".join(in_a) == b"".join(in_b) == b" " + text.encode():
            if len(parts) > 1:
                self._learn(parts[::2])
                self._learn(parts[1::2])
            else:
                self._keep(parts, [""], np.array([[0, 0, 0, 1]]), np.empty(0, np.int64))
            return
        at_a = dict(zip(accumulate(map(len, in_a)), count(1)))
        at_b = dict(zip(accumulate(map(len, in_b)), count(1)))
        common = sorted(at_a.keys() & at_b.keys())
        to_a, to_b = list(map(at_a.__getitem__, common)), list(map(at_b.__getitem__, common))
        names_a, names_b = list(map(self.names.__getitem__, a)), list(map(self.names.__getitem__, b))
        groups, i, j = [], 0, 0
        for k, m in zip(to_a, to_b):
            groups.append(f"{names_a[i] if k == i + 1 else ','.join(names_a[i:k])}|{names_b[j] if m == j + 1 else ','.join(names_b[j:m])}")
            i, j = k, m
        # Every token has a byte, so only the last ones of a group end where it does.
        to_a, to_b = np.array(to_a), np.array(to_b)
        ends = np.searchsorted(common, list(accumulate(len(part.encode()) + 1 for part in parts))) + 1
        sizes = np.diff(np.column_stack([to_a[ends - 1], to_b[ends - 1], ends, np.zeros(len(ends), np.int64)]), axis=0, prepend=0)
        self._keep(parts, [";".join(groups[x:y]) for x, y in zip([0, *ends], ends)], sizes, np.array(a)[to_a - 1] << 32 | np.array(b)[to_b - 1])

    def _keep(self, parts: list[str], groups: list[str], sizes: np.ndarray, links: np.ndarray) -> None:
        self.places.update(zip(parts, count(len(self.groups))))
        self.groups += groups
        self.sizes.frombytes(sizes.astype(np.int64).tobytes())
        self.starts.frombytes((self.starts[-1] + np.cumsum(sizes[:, 2])).astype(np.int64).tobytes())
        self.links.frombytes(links.astype(np.int64).tobytes())

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For each text the numbers of tokens of both kinds and of groups, and the groups as text; and
        the links of all texts, one for each group."""
        if len(self.places) > KEPT_PARTS:
            self.forget()
        parts = [_CUT.split(text) if text else [] for text in texts]
        self.know(chain.from_iterable(parts))
        sizes = np.array(self.sizes, np.int64).reshape(-1, 4)
        groups, totals, used = [], np.zeros((len(texts), 3), np.int64), []
        for i, text in enumerate(parts):
            at = list(map(self.places.__getitem__, text))
            total = sizes[at].sum(axis=0) if at else np.ones(4)
            if total[3]:
                groups.append("")
                continue
            totals[i] = total[:3]
            groups.append(";".join(map(self.groups.__getitem__, at)))
            used.append(at)
        at = np.fromiter(chain.from_iterable(used), np.int64)
        n = sizes[at, 2]
        begins = np.cumsum(n) - n
        return totals, groups, np.array(self.links, np.int64)[np.arange(n.sum()) + np.repeat(np.array(self.starts)[at] - begins, n)]


@lru_cache(maxsize=1)
def _aligner(first: bytes, second: bytes) -> Aligner:
    """One worker process keeps its tokenizers and parts from task to task."""
    return Aligner(first, second)


def block_pieces(batches: Iterable[pa.RecordBatch], first: int = 0) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows in pieces small enough to align at once, each with the number of its block, from ``first`` on."""
    for block, batch in enumerate(corpus.text_blocks(batches, limit=TEXT_BYTES), first):
        for piece in corpus.text_blocks([batch], limit=PIECE_BYTES):
            yield block, piece


def align_documents(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """Add to each row of ``docs``, which has a column text, its alignment, replacing columns so named:

    n_a, n_b, n_groups: tokens of both kinds and groups; groups: their ids as ``a1,a2|b1;a3|b2,b3``;
    links: for each link the first id times 2^32 plus the second; block: rows counted together.
    """
    new = [T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups")] + [
        T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(T.LongType())), T.StructField("block", T.LongType())]
    docs = docs.drop(*[f.name for f in new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _aligner(first, second).align
        for block, batch in block_pieces(batches, TaskContext.get().partitionId() << 32):
            sizes, groups, links = align(batch.column("text").to_pylist())
            ends = np.concatenate([[0], np.cumsum(sizes[:, 2])])
            columns = [*map(pa.array, sizes.T.copy()), pa.array(groups, pa.string()),
                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(links)), pa.array([block] * len(batch), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *[f.name for f in new]])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *new]))


def count_links(aligned: DataFrame) -> DataFrame:
    """Corpus-wide figures of the links of aligned documents.

    A pair of ids counts as often as the corpus links it. Replaces links and block by n_links; n_best, the
    links whose pair has the highest count of all pairs with that second id; and count_sum, over links.
    """
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1]])[:len(blocks)])
            for a, b in zip(starts, [*starts[1:], len(blocks)]):
                pairs, n = np.unique(batch.column("links").slice(a, b - a).flatten().to_numpy(), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), blocks[a])), pa.array(pairs), pa.array(n)], ["of", "pair", "n"])

    aligned = corpus.keep_table(aligned, "aligned-documents")
    asked = corpus.keep_table(aligned.select("block", "links").mapInArrow(distinct, "of long, pair long, n long"), "linked-tokens")
    counts = corpus.keep_table(asked.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("second", F.col("pair").bitwiseAND((1 << 32) - 1)), "link-counts")
    highest = counts.groupBy("second").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "second").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    figures = asked.join(counts, "pair").select("of", "pair", "count", "best")
    kept = [f for f in aligned.schema.fields if f.name not in ("links", "block", "n_links", "n_best", "count_sum")]

    def add(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        known = pairs.column("pair").to_numpy()
        order = np.argsort(known)
        count, best = pairs.column("count").to_numpy()[order], pairs.column("best").to_numpy()[order]
        links = rows.column("links").combine_chunks()
        at = np.searchsorted(known[order], links.flatten().to_numpy())
        n = pc.list_value_length(links).to_numpy()
        ends = np.cumsum(n)
        out = rows.select([f.name for f in kept]).append_column("n_links", pa.array(n.astype(np.int64)))
        for name, values in (("n_best", best), ("count_sum", count)):
            total = np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])
            out = out.append_column(name, pa.array(total[ends] - total[ends - n]))
        return out

    schema = T.StructType([*kept, *[T.StructField(n, T.LongType()) for n in ("n_links", "n_best", "count_sum")]])
    return aligned.groupBy("block").cogroup(figures.groupBy("of")).applyInArrow(add, schema)


def align_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens by two tokenizers, aligned: counts, and a digest of the groups.

    ``tokenizers`` is the folder of the two models; the environment's TOKENIZER_DIR if not given.
    """
    models = []
    for name in (BYTE_LEVEL, PIECES):
        with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            models.append(file.read())
    aligned = align_documents(corpus.read_documents(spark, folder).select("doc_id", "text"), *models)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return count_links(aligned.withColumn("groups_sha256", digest).drop("text", "groups"))
