"""Exact near-duplicate join: documents whose sets of word runs are similar by Jaccard.

Two sets of similar size and high similarity differ in few elements. Elements are hashed into
segments, more of them than there can be differences, so at least one filled segment is the same in
both sets. Each set is filed under its segments' contents, and only sets that share a file are
compared. How many segments, and whether a segment is also filed with each single element left out
(which lets it differ by one, so fewer segments do), depends on the band of set sizes and is chosen
by estimated cost. A set whose elements leave too many segments empty is filed again under another
hashing, so no pair is missed.

What is wanted is who belongs together, so pairs need not be listed. Equal sets count as one. Every
set is first compared with the leaders of its files that it shares several with, then with the most alike members of files
that still hold several components; only what is open after that is compared pair by pair. A bitmap of each set, whose differing bits cannot exceed
the differing elements, rules most pairs out before their texts are fetched for the exact test.

Defined cases: a text with fewer words than a run has its whole sequence as its one element; a null
text or one without words is linked with nothing. A row without doc_id never names a component in
which another row has one. Repeated rows are equal sets. Very long texts are taken whole. Sets are
told apart by 64-bit digests. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchwork.llm import corpus
from stitchwork.llm.components import connected_components

WORDS = 5
PERCENT = 75
BAND_GROWTH = 1.5
# What a file under a single element costs, in plain files: it is the most likely to be shared by chance.
SINGLE_COST = 2
TEXT_BYTES = 8 << 20
# Members of a file compared with each other in one task.
TILE = 2000
# Pairs of small sets compared at once.
PAIRS = 20_000
FILTER_BITS = 1 << 23
NO_ID = -(1 << 63)


def _bands(size: int) -> list[int]:
    edges = [1]
    while edges[-1] <= size:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_GROWTH)))
    return edges


def _need(sizes, top: int, percent: int):
    """One more than the most elements in which sets of these sizes can differ from a similar one
    of at most ``top`` elements."""
    return (sizes + np.minimum(top, sizes * 100 // percent)) * (100 - percent) // (100 + percent) + 1


@lru_cache(maxsize=None)
def _plan(low: int, top: int, percent: int) -> tuple[int, bool]:
    """For sets of ``low`` to ``top`` elements: the number of segments, and whether these are also
    filed with one element left out."""
    options = []
    for spare in (False, True):
        segments = 1
        for size in (low * percent // 100 + 1, low, top):
            need = _need(size, top, percent)
            while segments < 4 * need:
                x = size / segments
                strength = segments * (1 - exp(-x)) if not spare else segments * (2 - (2 + x) * exp(-x))
                if strength - 2 * sqrt(segments * exp(-x)) >= need:
                    break
                segments += 1 + segments // 50
        x = (low + top) / 2 / segments
        single = segments * x * exp(-x) * (1 + x * spare)
        options.append((segments * (1 - exp(-x)) + spare * x * segments + SINGLE_COST * single, segments, spare))
    return min(options)[1:]


def _sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct runs of words in order of code, where each text begins, and its digest."""
    codes, begins = corpus.shingle_codes(*corpus.word_codes(batch.column("text")), width)
    owner = np.repeat(np.arange(len(batch)), np.diff(begins))
    order = np.lexsort((codes, owner))
    codes, owner = codes[order], owner[order]
    fresh = np.ones(len(codes), bool)
    fresh[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    codes, owner = codes[fresh], owner[fresh]
    begins = np.searchsorted(owner, np.arange(len(batch) + 1))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(corpus.mix(codes + np.uint64(77)), out=total[1:])
    digests = corpus.mix(total[begins[1:]] - total[begins[:-1]] + np.diff(begins).astype(np.uint64))
    return codes, begins, digests


def bitmap(codes: np.ndarray) -> bytes:
    """Twice as many bits as there are elements or more, each telling whether an odd number fall on it."""
    if not len(codes):
        return b""
    bits = 1 << max(8, int(2 * len(codes) - 1).bit_length())
    odd = np.bincount((codes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _profiles(width: int):
    """Each document's set size, digest, and bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.text_blocks(batches, limit=TEXT_BYTES):
            codes, begins, digests = _sets(batch, width)
            maps = [bitmap(codes[a:b]) for a, b in zip(begins[:-1], begins[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(begins)), pa.array(digests.view(np.int64)), pa.array(maps, pa.binary())],
                ["doc_id", "n", "key", "bitmap"])
    return run


def _file_marks(codes: np.ndarray, begins: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All marks under which the sets are filed, and the set of each mark."""
    sizes = np.diff(begins)
    edges = np.array(_bands(int(max(sizes.max(initial=1), 1) * 100 // percent + 1)))
    # A set is filed in its own band and in each band that may hold a larger set similar to it.
    first = np.searchsorted(edges, sizes, "right") - 1
    last = np.searchsorted(edges, sizes * 100 // percent, "right") - 1
    marks, owners = [], []
    for band in range(int(first[sizes > 0].min(initial=len(edges))), int(last.max(initial=0)) + 1):
        chosen = np.flatnonzero((sizes > 0) & (first <= band) & (band <= last))
        if not len(chosen):
            continue
        top = int(edges[band + 1]) - 1
        segments, spare = _plan(int(edges[band]), top, percent)
        seed = 0
        while len(chosen):
            counts = sizes[chosen]
            ends = np.cumsum(counts)
            place = np.repeat(np.arange(len(chosen)), counts)
            x = codes[np.arange(ends[-1]) + np.repeat(begins[chosen] - ends + counts, counts)]
            x = corpus.mix(x + np.uint64(band * 1000 + seed + 1))
            segment = place * segments + ((x >> np.uint64(40)) % np.uint64(segments)).astype(np.int64)
            order = np.argsort(segment, kind="stable")
            segment, x = segment[order], x[order]
            starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
            held = np.diff(np.concatenate([starts, [len(segment)]]))
            content = np.add.reduceat(x, starts)
            filled = segment[starts]
            label = lambda c, s: corpus.mix(c + (s % segments).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            marks.append(label(content, filled))
            owners.append(chosen[filled // segments])
            if spare:
                several = np.repeat(held > 1, held)
                marks.append(label((np.repeat(content, held) - x)[several], segment[several]))
                owners.append(chosen[(segment // segments)[several]])
            strength = np.bincount(filled // segments, np.minimum(held, 1 + spare), len(chosen))
            chosen = chosen[strength < _need(counts, top, percent)]
            seed += 1
    if not marks:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(marks), np.concatenate(owners)


def _filings(width: int, percent: int, shards: int):
    """Every shard's part of a batch's marks, with the digest of the set filed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.text_blocks(batches, limit=TEXT_BYTES):
            codes, begins, digests = _sets(batch, width)
            _, kept = np.unique(digests, return_index=True)  # equal sets are filed once
            counts = np.diff(begins)[kept]
            ends = np.cumsum(counts)
            if not ends[-1]:
                continue
            codes = codes[np.arange(ends[-1]) + np.repeat(begins[kept] - ends + counts, counts)]
            marks, owners = _file_marks(codes, np.concatenate([[0], ends]), percent)
            order = np.argsort(owners, kind="stable")  # in order of digest, so that each is sent once to a shard
            marks, owners = marks[order], owners[order]
            order, parts = corpus.by_shard(marks, shards)
            marks, owners = marks[order].astype(np.uint32), owners[order]
            parts = [slice(a, b) for a, b in zip(parts[:-1], parts[1:])]
            held = [np.unique(owners[x], return_counts=True) for x in parts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(shards, dtype=np.int32)), pa.array([marks[x].tobytes() for x in parts], pa.binary()),
                 pa.array([corpus.pack_codes(digests[kept[own]]) for own, _ in held], pa.binary()),
                 pa.array([corpus.pack(n) for _, n in held], pa.binary())], ["shard", "marks", "keys", "held"])
    return run


def _shared_files(group: pa.Table) -> pa.Table:
    """The files of one shard that hold several sets; the smallest digest leads each.

    Similar sets share many files. Those with the same members are given once, named by these, with their number.
    """
    marks = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in group.column("marks")])
    keys = np.concatenate([np.repeat(corpus.unpack_codes(k), corpus.unpack(n, np.int64))
                           for k, n in zip(group.column("keys"), group.column("held"))]).view(np.int64)
    order = np.lexsort((keys, marks))
    marks, keys = marks[order], keys[order]
    new_mark = np.concatenate([[True], marks[1:] != marks[:-1]])[:len(marks)]
    fresh = new_mark | np.concatenate([[True], keys[1:] != keys[:-1]])[:len(marks)]
    keys, starts = keys[fresh], np.flatnonzero(new_mark[fresh])
    held = np.diff(np.append(starts, len(keys)))
    starts, held = starts[held > 1], held[held > 1]
    at = np.arange(held.sum()) + np.repeat(starts - np.cumsum(held) + held, held)
    total = np.append(np.uint64(0), np.cumsum(corpus.mix(keys[at].view(np.uint64)), dtype=np.uint64))
    ends = np.cumsum(held)
    files, first, times = np.unique(total[ends] - total[ends - held], return_index=True, return_counts=True)
    starts, held = starts[first], held[first]
    at = np.arange(held.sum()) + np.repeat(starts - np.cumsum(held) + held, held)
    return pa.table({"file": np.repeat(files.view(np.int64), held), "key": keys[at], "leader": np.repeat(keys[starts], held),
                     "times": np.repeat(times, held)})


def shared_files(docs: DataFrame, shards: int, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Members of all files that hold several sets (file, key, leader, times), those of equal files once for a shard."""
    filings = docs.mapInArrow(_filings(width, percent, shards), "shard int, marks binary, keys binary, held binary")
    return filings.groupBy("shard").applyInArrow(_shared_files, "file long, key long, leader long, times long")


def _may_link(a: bytes, b: bytes, n: int, m: int, percent: int) -> bool:
    """False only if two sets of n and m elements cannot reach the similarity."""
    if 100 * min(n, m) < percent * max(n, m):
        return False
    if len(a) < len(b):
        a, b = b, a
    x, size = int.from_bytes(a, "little"), 8 * len(a)
    while size > 8 * len(b):
        size //= 2
        x = (x >> size) ^ (x & ((1 << size) - 1))
    differing = (x ^ int.from_bytes(b, "little")).bit_count()
    return differing * (100 + percent) <= (n + m) * (100 - percent)


def _check_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of digests that their bitmaps do not rule out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("map_a", "map_b", "n_a", "n_b")]
            yield batch.select(["a", "b"]).filter(pa.array([_may_link(*x, percent) for x in zip(*columns)], pa.bool_()))

    side = lambda s: sets.select(F.col("key").alias(s), F.col("n").alias(f"n_{s}"), F.col("bitmap").alias(f"map_{s}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def _exact_links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose sets, read again from the texts, reach the similarity."""
    wanted = corpus.keep_table(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
                               .join(sets, "key").select("key", "doc_id"), "sets-to-compare")
    # A bitmap of fixed size, whatever the number of documents, keeps most other texts from the shuffle.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {FILTER_BITS}) % 64 as int))")
    words = wanted.select(F.floor(place / 64).alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    texts = (docs.withColumn("word", F.floor(place / 64)).join(F.broadcast(words), "word")
             .where(F.col("bits").bitwiseAND(bit) != 0).select("doc_id", "text")
             .join(wanted.select("doc_id").distinct(), "doc_id", "left_semi"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.text_blocks(batches, limit=TEXT_BYTES):
            codes, begins, digests = _sets(batch, width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests.view(np.int64)),
                 pa.array([codes[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])], pa.binary())], ["key", "codes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for a, b in zip(batch.column("codes_a"), batch.column("codes_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                alike.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    found = corpus.keep_table(texts.mapInArrow(read, "key long, codes binary")
                              .join(wanted.select("key"), "key", "left_semi").dropDuplicates(["key"]), "compared-sets")
    side = lambda s: found.select(F.col("key").alias(s), F.col("codes").alias(f"codes_{s}"))
    return corpus.keep_table(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a long, b long"), "links")


def _spanning(component_a: np.ndarray, component_b: np.ndarray) -> list[int]:
    """Places of the pairs that would each join two groups, if all of them held; earlier pairs come first."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    kept = []
    for i, (x, y) in enumerate(zip(component_a.tolist(), component_b.tolist())):
        x, y = top(x), top(y)
        if x != y:
            above[x] = y
            kept.append(i)
    return kept


def _merged(part: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``part`` with the groups a and b made one, pair by pair."""
    above = np.arange(part.max(initial=0) + 1)
    for x, y in zip(a.tolist(), b.tolist()):
        while above[x] != x:
            x = above[x]
        while above[y] != y:
            y = above[y]
        above[max(x, y)] = min(x, y)
    while (above != above[above]).any():
        above = above[above]
    return above[part]


def _deal(files: DataFrame, shards: int) -> DataFrame:
    """Members of files (file, key, leader, members, component) by the task that compares them.

    Files with the same leader are handled together. Members of large ones are dealt into tiles,
    and each task compares two tiles, so no task holds a whole large file.
    """
    rows = (files.withColumn("tiles", F.ceil(F.col("members") / TILE).cast("int"))
            .withColumn("tile", F.pmod(F.hash("key"), F.col("tiles")))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("task", F.pmod(F.xxhash64("leader", F.least("tile", "other"), F.greatest("tile", "other")), F.lit(8 * shards)))
            .select("task", F.xxhash64("file", F.least("tile", "other"), F.greatest("tile", "other")).alias("file"), "key", "component"))
    return corpus.keep_table(rows, "open-files")


def _with_members(rows: DataFrame, sets: DataFrame, columns: list[str]):
    """The open files by task, each with these columns of its members."""
    wanted = rows.select(F.col("task").alias("for_task"), F.col("key").alias("member")).distinct()
    profiles = wanted.join(sets.select(F.col("key").alias("member"), *columns), "member")
    return rows.groupBy("task").cogroup(profiles.groupBy("for_task"))


def _apart(maps: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(maps[a] ^ maps[b]).sum(axis=1, dtype=np.int64)


def _close_pairs(file: np.ndarray, at: np.ndarray, part: np.ndarray, sizes: np.ndarray, maps: np.ndarray,
                 percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets that share a file but are not in one part, unless sizes or bitmaps of 256 bits rule them
    out, the most alike first. ``at`` has the members of each file, in order of file."""
    component = part[at]
    seen = np.empty(0, np.int64)
    left, step, fresh = np.arange(len(file)), 1, []
    while len(left := left[left < len(file) - step]) and len(left := left[file[left] == file[left + step]]):
        right = left + step
        a, b = at[left], at[right]
        fits = (component[left] != component[right]) & (
            100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b]))
        a, b = a[fits], b[fits]
        fits = _apart(maps, a, b) * (100 + percent) <= (sizes[a] + sizes[b]) * (100 - percent)
        fresh.append(np.minimum(a, b)[fits] * len(part) + np.maximum(a, b)[fits])
        if sum(map(len, fresh)) > 1_000_000:
            seen, fresh = np.unique(np.concatenate([seen, *fresh])), []
        step += 1
    seen = np.unique(np.concatenate([seen, *fresh]))
    a, b = seen // max(len(part), 1), seen % max(len(part), 1)
    order = np.argsort(_apart(maps, a, b) / (sizes[a] + sizes[b]), kind="stable")
    return a[order], b[order]


def _filed(members: pa.Table, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Files in order, the place in ``known`` of each member, and the component of each place."""
    file, key, component = (members.column(c).to_numpy() for c in ("file", "key", "component"))
    order = np.lexsort((key, file))
    at, part = np.searchsorted(known, key[order]), np.zeros(len(known), np.int64)
    part[at] = component[order]
    return file[order], at, part


def open_pairs(files: DataFrame, labels: DataFrame, sets: DataFrame, shards: int, percent: int, likely: bool = False) -> DataFrame:
    """Pairs that share a file but not yet a component, unless their bitmaps rule them out. If
    ``likely``, only the most alike by their bitmaps that would join all components if they held: in each
    task, fewer pairs than there are members. The members of pairs left out follow, each with a null ``b``.
    """
    def compare(members: pa.Table, profiles: pa.Table) -> pa.Table:
        known = profiles.column("member").to_numpy()
        order = np.argsort(known)
        known, sizes = known[order], profiles.column("n").to_numpy()[order]
        bitmaps = profiles.column("bitmap").take(pa.array(order)).to_pylist()
        # Folded to 256 bits, bitmaps are compared many at once.
        folded = np.array([np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, 4)) for b in bitmaps], np.uint64).reshape(-1, 4)
        file, at, part = _filed(members, known)
        a, b = _close_pairs(file, at, part, sizes, folded, percent)
        kept = np.array([_may_link(bitmaps[i], bitmaps[j], int(sizes[i]), int(sizes[j]), percent)
                         for i, j in zip(a.tolist(), b.tolist())], bool)
        a, b = a[kept], b[kept]
        if not likely:
            return pa.table({"a": known[a], "b": known[b]})
        chosen = np.zeros(len(a), bool)
        chosen[_spanning(part[a], part[b])] = True
        rest = known[np.unique(np.concatenate([a[~chosen], b[~chosen]]))]
        return pa.table({"a": np.concatenate([known[a[chosen]], rest]),
                         "b": pa.chunked_array([pa.array(known[b[chosen]]), pa.nulls(len(rest), pa.int64())])})

    joined = files.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    several = joined.groupBy("file").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.min("key").alias("leader"), F.count("*").alias("members")).where("low <> high")
    rows = _deal(joined.join(several, "file"), shards)
    return _with_members(rows, sets, ["n", "bitmap"]).applyInArrow(compare, "a long, b long").distinct()


def _common(codes: np.ndarray, begins: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many codes the sets at ``a`` and ``b`` have in common, pair by pair."""
    sets = np.concatenate([a, b])
    counts = begins[sets + 1] - begins[sets]
    pair = np.repeat(np.tile(np.arange(len(a)), 2), counts)
    x = codes[np.arange(counts.sum()) + np.repeat(begins[sets] - np.cumsum(counts) + counts, counts)]
    order = np.lexsort((x, pair))
    x, pair = x[order], pair[order]
    return np.bincount(pair[1:][(x[1:] == x[:-1]) & (pair[1:] == pair[:-1])], minlength=len(a))


def link_small(files: DataFrame, sets: DataFrame, shards: int, percent: int) -> DataFrame:
    """Links (a, b) that join all similar sets that share a file (file, key); in each task fewer than there
    are members. The sets (key, runs) are compared in place, so they should be small.

    Each member is first compared with the first and the last of its file, which settles files of copies.
    """
    def compare(members: pa.Table, profiles: pa.Table) -> pa.Table:
        known = profiles.column("member").to_numpy()
        order = np.argsort(known)
        known = known[order]
        held = [np.frombuffer(x.as_buffer(), np.uint64) for x in profiles.column("runs").take(pa.array(order))]
        sizes = np.array([len(x) for x in held], np.int64)
        codes, begins = np.concatenate([np.empty(0, np.uint64), *held]), np.concatenate([[0], np.cumsum(sizes)])

        def parity(codes: np.ndarray) -> np.ndarray:
            maps = np.zeros(4 * len(known), np.uint64)
            word = (codes >> np.uint64(6) & np.uint64(3)).astype(np.int64)
            np.bitwise_xor.at(maps, 4 * np.repeat(np.arange(len(known)), sizes) + word, np.uint64(1) << (codes & np.uint64(63)))
            return maps.reshape(-1, 4)

        maps = parity(codes), parity(codes >> np.uint64(8))
        file, at, part = _filed(members, known)
        part = np.unique(part, return_inverse=True)[1]
        links = [np.empty((2, 0), np.int64)]

        def link(a: np.ndarray, b: np.ndarray, part: np.ndarray) -> np.ndarray:
            for bits in maps:
                fits = _apart(bits, a, b) * (100 + percent) <= (sizes[a] + sizes[b]) * (100 - percent)
                a, b = a[fits], b[fits]
            for first in range(0, len(a), PAIRS):
                x, y = a[first:first + PAIRS], b[first:first + PAIRS]
                open_still = part[x] != part[y]
                x, y = x[open_still], y[open_still]
                common = _common(codes, begins, x, y)
                alike = 100 * common >= percent * (sizes[x] + sizes[y] - common)
                x, y = x[alike], y[alike]
                chosen = _spanning(part[x], part[y])
                links.append(np.stack([x[chosen], y[chosen]]))
                part = _merged(part, part[x[chosen]], part[y[chosen]])
            return part

        starts = np.flatnonzero(np.append(True, file[1:] != file[:-1])[:len(file)])
        held = np.diff(np.append(starts, len(file)))
        for leader in (starts, starts + held - 1):
            part = link(at, np.repeat(at[leader], held), part)
        several = np.repeat(np.minimum.reduceat(part[at], starts) != np.maximum.reduceat(part[at], starts), held)
        link(*_close_pairs(file[several], at[several], part, sizes, maps[0], percent), part)
        a, b = np.concatenate(links, axis=1)
        return pa.table({"a": known[a], "b": known[b]})

    several = (files.groupBy("file").agg(F.min("key").alias("leader"), F.max("key").alias("last"), F.count("*").alias("members"))
               .where("leader <> last"))
    rows = _deal(files.join(several, "file").withColumn("component", F.col("key")), shards)
    return _with_members(rows, sets, ["runs"]).applyInArrow(compare, "a long, b long")


def join_open(files: DataFrame, links: DataFrame, sets: DataFrame, shards: int, percent: int,
              alike: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components (node, component) once ``links`` are completed by all that the files (file, key) still
    hide. ``alike`` keeps the pairs (a, b) that are similar.

    First come the few pairs that are likely to join what is open. Only members of pairs left out then are
    looked at again, as every other pair is decided.
    """
    pairs = corpus.keep_table(open_pairs(files, connected_components(links), sets, shards, percent, likely=True), "open-pairs")
    links = links.unionByName(alike(pairs.where("b is not null")))
    undecided = pairs.where("b is null").select(F.col("a").alias("key")).distinct()
    pairs = open_pairs(files.join(undecided, "key", "left_semi"), connected_components(links), sets, shards, percent)
    return connected_components(links.unionByName(alike(corpus.keep_table(pairs, "open-pairs"))))


def near_duplicates(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles (its set's size) and
    component_id, the smallest doc_id that links lead to."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    shards = corpus.count_shards(docs)
    profiles = corpus.keep_table(docs.mapInArrow(_profiles(width), "doc_id long, n long, key long, bitmap binary"), "set-profiles")
    sets = corpus.keep_table(profiles.where("n > 0").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bitmap").alias("bitmap")), "distinct-sets")
    shared = corpus.keep_table(shared_files(docs, shards, width, percent), "shared-files")
    files = corpus.keep_table(shared.select("file", "key").distinct(), "file-members")

    # Sets that share a single file mostly do so by a common phrase; they are left to the comparison of open files.
    led = (shared.where("key <> leader").groupBy(F.col("key").alias("a"), F.col("leader").alias("b"))
           .agg(F.sum("times").alias("times")).where("times > 1").select("a", "b"))
    led = corpus.keep_table(_check_pairs(led, sets, percent), "led-pairs")
    links = _exact_links(led, sets, docs, width, percent)
    labels = join_open(files, links, sets, shards, percent, lambda pairs: _exact_links(pairs, sets, docs, width, percent))

    rows = (profiles.select("doc_id", "n", "key").join(labels.withColumnRenamed("node", "key"), "key", "left")
            .withColumn("component", F.when(F.col("n") > 0, F.coalesce("component", "key"))))
    own = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    first = rows.where("n > 0").groupBy("component").agg(F.min(own("doc_id")).alias("component_id"))
    return (rows.join(first, "component", "left")
            .select(own("doc_id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", own("doc_id")).alias("component_id")))


def join_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents, on runs of five words at 75 percent similarity."""
    return near_duplicates(corpus.read_documents(spark, folder))
