"""What the corpus operators share: reading documents, splitting texts into words, and exchanging
packed arrays between blocks of documents and shards of keys.

A word is a maximal run of characters other than the ASCII white space 0x09-0x0D and 0x20, with A-Z
lower-cased. Words are handled as 64-bit codes computed for a whole batch of texts at once. Operators
that need corpus-wide figures send each block's distinct codes, once, to the shard that owns them,
so a word that fills the corpus costs one entry for each block and no task receives its occurrences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchwork.session import scratch_path

# Text handled at once by one task; longer texts are handled alone, whole.
BLOCK_BYTES = 32 << 20
# Corpus bytes for each shard of an exchange, which bounds what one shard holds in memory.
SHARD_BYTES = 16 << 20
# Bytes whose word codes are computed at once.
_STRIDE = 1 << 18

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {}


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back: later steps start from
    files that every executor can read, so a lost executor costs no earlier work."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, name: str) -> str:
    """A name for a new column that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def count_shards(docs: DataFrame, text: str = "text") -> int:
    """Shards for an exchange, in proportion to the corpus."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return int(size // SHARD_BYTES) + 8


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes (a bijection), so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, _STRIDE + 4096), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words in order, and the position of each text's first word (one more at the
    end). A null text has no words.

    A word's code is a polynomial in its bytes modulo 2^64, read off running sums over the batch.
    """
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    solid = ~_SPACE[data]
    joined = np.zeros(len(data) + 1, bool)  # bytes that continue the word before them
    joined[1:-1] = solid[1:] & solid[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(solid & ~joined[:-1])
    ends = np.flatnonzero(solid & ~joined[1:]) + 1
    codes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(starts, low + _STRIDE)))
        part = data[low:ends[last - 1]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * _power_table(_BASE, len(part))[:len(part)], out=total[1:])
        at = starts[first:last] - low
        codes[first:last] = (total[ends[first:last] - low] - total[at]) * _power_table(_INVERSE, len(part))[at]
        first = last
    return mix(codes), np.searchsorted(starts, offsets)


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes of text, or one long text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(total, total[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def shingle_codes(codes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``width`` words of each text, and where each text's runs begin. A text
    with fewer words has one run, its whole sequence; a text without words has none."""
    counts = np.diff(offsets)
    runs = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    begins = np.concatenate([[0], np.cumsum(runs)])
    owner = np.repeat(np.arange(len(runs)), runs)
    at = offsets[owner] + np.arange(begins[-1]) - begins[owner]
    size = np.minimum(counts, width)[owner]
    out = size.astype(np.uint64)
    padded = np.concatenate([codes, np.zeros(width, np.uint64)])
    for k in range(width):
        step = mix(out * np.uint64(3) + np.uint64(_BASE)) ^ padded[at + k]
        out = step if k == 0 else np.where(k < size, step, out)
    return mix(out), begins


def by_shard(codes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that groups codes by shard, and where each shard begins in it."""
    shard = ((codes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    order = np.argsort(shard.astype(np.uint32), kind="stable")
    return order, np.concatenate([[0], np.cumsum(np.bincount(shard.astype(np.int64), minlength=shards))])


def pack(values: np.ndarray) -> bytes:
    """An array in few bytes: the first bytes of all its values, then all second bytes and so on,
    compressed, so that small numbers take little room whatever their type."""
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True) if raw else b""


def unpack(cell: pa.Scalar, kind: type) -> np.ndarray:
    """The array of type ``kind`` that ``pack`` was given."""
    packed = cell.as_buffer()
    if not packed or not packed.size:
        return np.empty(0, kind)
    size = int.from_bytes(packed[:8].to_pybytes(), "little")
    raw = np.frombuffer(pa.decompress(packed[8:], size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_codes(codes: np.ndarray) -> bytes:
    """Ascending codes, as the steps between them."""
    return pack(np.diff(codes, prepend=np.uint64(0)))


def unpack_codes(cell: pa.Scalar) -> np.ndarray:
    return np.cumsum(unpack(cell, np.uint64), dtype=np.uint64)
