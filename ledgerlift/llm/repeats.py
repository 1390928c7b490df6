"""Remove long byte strings that occur more than once, found by distributed suffix sorting.

Sorting every suffix of a corpus in one order would shuffle each byte many
times over. Here a suffix counts only as far as the wanted length, so equal
prefixes need to meet in one task, not in one global order:

1. Every start of a ``length``-byte string takes the least hash of the shorter
   strings inside it as its mark. Equal strings have equal marks, and
   neighbouring starts mostly share theirs, so a text becomes a few runs.
2. Runs whose mark occurs once are done. Of the others each different piece of
   text is cut out once and dealt to tasks by its mark.
3. Each task sorts the suffixes of its pieces by a difference cover: sampled
   triples are sorted and named, the names are sorted by recursion, the
   remaining suffixes are merged in, and neighbours are compared on their first
   ``length`` bytes.

A mark with more different pieces than a task should hold is compared start by
start in an aggregation instead, which Spark can spread.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.staging import joined_by_shuffle, stage, without
from ledgerlift.llm.words import mix, text_bytes

LENGTH = 400
#: Text sorted by one task.
BUCKET_BYTES = 1 << 20
#: Different pieces with one mark that a task may get.
MAX_PIECES = 1000
#: Starts handled at once; longer texts are read block by block.
BLOCK = 1 << 20

_BYTE_VALUES = np.random.Generator(np.random.PCG64(3)).integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
RUNS = "key long, start long, count int, mark long, piece long, twice boolean"


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(factor), dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Hashes:
    """Hashes of all windows of a width in one pass over an array of up to ``size`` values."""

    def __init__(self, size: int):
        self.up, self.down = _powers(_FACTOR, size), _powers(pow(_FACTOR, -1, 2**64), size)

    def sums(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.up[: len(values)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
        return mix((sums[after] - sums[first]) * self.down[first])

    def windows(self, values: np.ndarray, width: int) -> np.ndarray:
        sums = self.sums(values)
        return mix((sums[width:] - sums[:-width]) * self.down[: len(values) - width + 1])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: size - width], values[width - size :]) if width > size else values


def marked_runs(data: np.ndarray, length: int, hashes: _Hashes) -> tuple[np.ndarray, ...]:
    """Runs of starts with one mark: first start, number, mark, a digest of their bytes, whether the mark occurs twice."""
    inner = length // 2 + 1
    grams = hashes.windows(_BYTE_VALUES[data], inner)
    marks = sliding_min(grams, length - inner + 1)
    first = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))
    after = np.append(first[1:], len(marks))
    digest = hashes.between(hashes.sums(grams), first, after + length - inner)
    ordered = np.sort(grams)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    twice = np.isin(marks[first], again) if len(again) else np.zeros(len(first), dtype=bool)
    return first, after - first, marks[first], digest, twice


def text_key(text: str = "text") -> Column:
    """What equal texts share; they are searched once."""
    return F.xxhash64(text)


def run_table(docs: DataFrame, length: int) -> DataFrame:
    """The marked runs of every text of at least ``length`` bytes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes(BLOCK + length)
        for batch in batches:
            parts, n = [], 0
            keys = batch.column(0).to_pylist()
            copies = Counter(keys)
            for key, text in dict(zip(keys, batch.column(1))).items():
                data = text_bytes(text.as_py())
                for at in range(0, len(data) - length + 1, BLOCK):
                    first, *rest, twice = marked_runs(data[at : at + BLOCK + length - 1], length, hashes)
                    # Copies in a batch are read once, but all their strings occur again.
                    parts.append((np.full(len(first), key), first + at, *rest, twice | (copies[key] > 1)))
                    n += len(first)
                    if n > 1 << 18:
                        yield _runs(parts)
                        parts, n = [], 0
            if parts:
                yield _runs(parts)

    def _runs(parts: list[tuple]) -> pa.RecordBatch:
        key, start, count, mark, piece, twice = (np.concatenate(p) for p in zip(*parts))
        columns = [key, start, count.astype(np.int32), mark.view(np.int64), piece.view(np.int64), twice]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "start", "count", "mark", "piece", "twice"])

    long_enough = docs.where(F.octet_length("text") >= length)
    return long_enough.select(text_key().alias("key"), "text").mapInArrow(find, RUNS)


def _named(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Ranks of tuples from 1 on, equal for equal tuples."""
    packed, values = first, int(first.max()) + 1
    for other in others:
        n = int(other.max()) + 1
        if values * n >= 1 << 63:
            _, packed = np.unique(packed, return_inverse=True)
            values = len(packed)
        packed, values = packed * n + other, values * n
    return np.unique(packed, return_inverse=True)[1] + 1


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` (integers from 1 on) in lexical order, by the difference cover {1, 2} modulo 3."""
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), dtype=np.int64)
    text = np.concatenate([symbols, [0, 0, 0]]).astype(np.int64)
    ones, twos, zeros = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sampled = np.concatenate([ones, twos])
    names = _named(text[sampled], text[sampled + 1], text[sampled + 2])
    if names.max() < len(sampled):
        order = suffix_order(names)
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 3, dtype=np.int64)
    rank[sampled[order]] = np.arange(1, len(sampled) + 1)
    ordered = sampled[order]
    ordered = ordered[ordered < n]
    # The remaining suffixes are one symbol and a sampled suffix.
    top = len(sampled) + 2
    single = text[:n] * top + rank[1 : n + 1]
    zeros = zeros[np.argsort(single[zeros])]
    # A suffix at 1 modulo 3 is compared after one symbol, one at 2 modulo 3 after two.
    values = int(text.max()) + 1
    two = text[:n] * values + text[1 : n + 1]
    pair = (two if values * values * top < 1 << 63 else _named(two)) * top + rank[2 : n + 2]
    is_one = ordered % 3 == 1
    before = np.searchsorted(single[ordered[is_one]], single[zeros]) + np.searchsorted(pair[ordered[~is_one]], pair[zeros])
    out = np.empty(n, dtype=np.int64)
    places = before + np.arange(len(zeros))
    free = np.ones(n, dtype=bool)
    free[places] = False
    out[places], out[free] = zeros, ordered
    return out


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, which of its starts have a ``length``-byte string that another start of any piece has too."""
    sizes = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(data))
    # A zero after each piece keeps suffixes from running on in the next one.
    order = suffix_order(np.insert(data.astype(np.int64) + 2, ends, 1))
    owner = np.repeat(np.arange(len(pieces)), sizes + 1)
    inside = np.ones(len(owner), dtype=bool)
    inside[ends + np.arange(len(pieces))] = False
    order = order[inside[order]]
    order -= owner[order]
    order = order[left[order] >= length]
    prefix = _Hashes(len(data) + 1).windows(_BYTE_VALUES[data], length)[order]
    same = prefix[1:] == prefix[:-1]
    found = np.zeros(len(data), dtype=bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return [found[a : b - length + 1] for a, b in zip(ends - sizes, ends)]


def _ranges(found: np.ndarray) -> list[dict]:
    steps = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
    return [{"low": int(a), "high": int(b)} for a, b in zip(np.flatnonzero(steps == 1), np.flatnonzero(steps == -1))]


def _cut(length: int):
    """Cut the listed pieces out of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for text, wanted in zip(batch.column(0), batch.column(1)):
                data = text_bytes(text.as_py()).tobytes()
                for w in wanted.as_py():
                    rows.append((w["mark"], w["piece"], w["hot"], data[w["start"] : w["start"] + w["count"] + length - 1]))
                    size += len(rows[-1][3])
                    if size > 8 << 20:
                        yield _pieces(rows)
                        rows, size = [], 0
            if rows:
                yield _pieces(rows)

    def _pieces(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["mark", "piece", "hot", "data"])

    return cut


def _sort_bucket(length: int):
    def search(table: pa.Table) -> pa.Table:
        found = repeated_starts(table["data"].to_pylist(), length)
        ranges = pa.array([_ranges(f) for f in found], pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())])))
        return pa.table({"mark": table["mark"], "piece": table["piece"], "ranges": ranges})

    return search


def _start_names(length: int):
    """Name every start of a piece by two hashes of its string."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes(BLOCK + length)
        for batch in batches:
            for mark, piece, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                data = np.frombuffer(data.as_py(), dtype=np.uint8)
                for at in range(0, len(data) - length + 1, BLOCK):
                    part = data[at : at + BLOCK + length - 1]
                    one, two = hashes.windows(_BYTE_VALUES[part], length), hashes.windows(_BYTE_VALUES[part ^ 0x55], length)
                    columns = [np.full(len(one), mark), np.full(len(one), piece), np.arange(at, at + len(one), dtype=np.int32), one.view(np.int64), two.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["mark", "piece", "low", "one", "two"])

    return name


def repeated_ranges(docs: DataFrame, length: int = LENGTH, max_pieces: int = MAX_PIECES) -> DataFrame:
    """``(key, ranges)``: for each text with repeated strings the byte ranges they cover, in order; ranges may touch."""
    runs = stage(run_table(docs, length), "marked_runs")
    copies = docs.where(F.octet_length("text") >= length).groupBy(text_key().alias("key")).count().where("count > 1").select("key")
    marks = runs.groupBy("mark").agg(F.sum(F.when(F.col("twice"), 2).otherwise(1)).alias("n")).where("n > 1")
    again = stage(
        runs.withColumn("mark", F.col("mark") + 0).join(joined_by_shuffle(marks.select("mark")), "mark", "left_semi")
        .groupBy("key", "start", "count", "mark", "piece").agg(F.count(F.lit(1)).alias("n")),
        "repeated_marks",
    )
    # Every different piece once, taken from one of its texts.
    pieces = again.groupBy("mark", "piece").agg(F.min(F.struct("key", "start", "count")).alias("at"), F.count(F.lit(1)).alias("n"))
    pieces = stage(pieces, "pieces")
    hot = pieces.groupBy("mark").count().where(F.col("count") > max_pieces).select("mark", F.lit(True).alias("hot"))
    wanted = pieces.join(hot, "mark", "left").select(
        "at.key", F.struct("at.start", "at.count", "mark", "piece", F.coalesce("hot", F.lit(False)).alias("hot")).alias("w")
    )
    # The pieces of a text are at most its bytes.
    by_text = wanted.groupBy("key").agg(F.collect_list("w").alias("wanted"))
    texts = docs.where(F.octet_length("text") >= length).select(text_key().alias("key"), "text")
    cut = texts.join(joined_by_shuffle(by_text), "key").select("text", "wanted").mapInArrow(
        _cut(length), "mark long, piece long, hot boolean, data binary"
    )
    cut = stage(cut.dropDuplicates(["mark", "piece"]), "cut_pieces")
    total = cut.where(~F.col("hot")).agg(F.coalesce(F.sum(F.octet_length("data")), F.lit(0))).first()[0]
    dealt = cut.where(~F.col("hot")).withColumn("bucket", F.pmod(F.xxhash64("mark"), F.lit(int(total // BUCKET_BYTES) + 1)))
    kind = "mark long, piece long, ranges array<struct<low:int,high:int>>"
    sorted_ = dealt.groupBy("bucket").applyInArrow(_sort_bucket(length), kind)
    names = cut.where("hot").select("mark", "piece", "data").mapInArrow(_start_names(length), "mark long, piece long, low int, one long, two long")
    shared = names.groupBy("one", "two").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        (F.col("one") + 0).alias("one"), (F.col("two") + 0).alias("two")
    )
    spread = names.join(shared, ["one", "two"], "left_semi").groupBy("mark", "piece").agg(
        F.sort_array(F.collect_list(F.struct("low", (F.col("low") + 1).alias("high")))).alias("ranges")
    )
    found = stage(sorted_.unionByName(spread), "repeated_starts")
    whole = F.array(F.struct(F.lit(0).alias("low"), F.col("count").alias("high")))
    counts = pieces.select("mark", "piece", F.col("n").alias("texts")).join(found, ["mark", "piece"], "left")
    placed = again.join(counts.select((F.col("mark") + 0).alias("mark"), "piece", "texts", "ranges"), ["mark", "piece"])
    placed = placed.join(copies.withColumn("copied", F.lit(True)), "key", "left")
    ranges = F.when(F.col("copied") | (F.col("texts") > 1), whole).otherwise(F.col("ranges"))
    each = placed.select("key", "start", F.explode(ranges).alias("r"))
    return each.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct((F.col("start") + F.col("r.low")).alias("first"), (F.col("start") + F.col("r.high") + length - 1).alias("after")))).alias("ranges")
    )


def remove_repeats(docs: DataFrame, length: int = LENGTH, max_pieces: int = MAX_PIECES) -> DataFrame:
    """``docs`` with ``removed`` (byte ranges, disjoint and in order) and ``kept`` (the remaining UTF-8 bytes).

    A byte goes if a ``length``-byte string over it starts anywhere else too,
    in the same text or another one, all copies included. Every row of ``docs``
    stays, rows that share a ``doc_id`` or have none as well; a NULL text has
    no bytes. Cuts may fall inside a character, so ``kept`` is binary. Input
    columns named ``removed`` or ``kept`` are replaced.
    """
    found = stage(repeated_ranges(docs.select("text"), length, max_pieces), "repeated_ranges")
    rows = without(docs, "removed", "kept")
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    rows = rows.select(whole.alias("row"), text_key().alias("key")).select("row", "key").join(joined_by_shuffle(found), "key", "left")
    ranges = F.col("ranges")
    begins = F.filter(ranges, lambda r, i: (i == 0) | (r["first"] > F.try_element_at(ranges, i)["after"]))
    ends = F.filter(ranges, lambda r, i: (i == F.size(ranges) - 1) | (F.try_element_at(ranges, i + 2)["first"] > r["after"]))
    spans = F.zip_with(begins, ends, lambda b, e: F.struct(b["first"].alias("first"), e["after"].alias("after")))
    rows = rows.select("row", F.coalesce(spans, F.array().cast("array<struct<first:bigint,after:bigint>>")).alias("removed"))
    data = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    last = F.struct(F.octet_length(data).cast("long").alias("first"), F.lit(0).cast("long").alias("after"))
    start = F.struct(F.lit(0).cast("long").alias("first"), F.lit(0).cast("long").alias("after"))
    gaps = F.zip_with(
        F.concat(F.array(start), F.col("removed")), F.concat(F.col("removed"), F.array(last)),
        lambda a, b: F.hex(F.substring(data, (a["after"] + 1).cast("int"), (b["first"] - a["after"]).cast("int"))),
    )
    kept = F.when(F.size("removed") == 0, data).otherwise(F.unhex(F.array_join(gaps, "")))
    return rows.select("row", "removed", kept.alias("kept")).select("row.*", "removed", "kept")
