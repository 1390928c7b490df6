"""Mix sources to target weights by systematic sampling.

Every source gets a target amount of text, a document's expected number of
copies is its source's target divided by the source's size, and systematic
sampling turns expectations into whole copies: the expected copies are summed
along a fixed order of the source's documents, one random offset is added, and
a document is emitted once for each integer the running sum crosses. Documents
are ordered by size, so neighbours are alike and the words taken stay within
about one long document of the target. The offset is the best of a few evenly
spaced turns of one random draw: the one whose words come nearest the target.

The running sum needs no window over a source. One range sort numbers the
rows inside each partition; two numbers for each partition and source go to
the driver, which turns them into the partition's first rank.
"""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.staging import stage, without

MIX_COLUMNS = ("size", "source_size", "target", "copies")
OFFSET_TURNS = 16
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in these bits, the partition above them


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: dict[str | None, int], weights: tuple[int, ...], max_copies: int) -> dict[str | None, float]:
    """Target size of each source.

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    the total of all sizes. No target exceeds ``max_copies`` times its source;
    what is cut off is shared again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    rest, open_sources, targets = Fraction(sum(sizes.values())), list(order), {}
    while open_sources:
        unit = rest / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * unit > max_copies * sizes[s]]
        if not full:
            targets |= {s: float(weight[s] * unit) for s in open_sources}
            break
        for s in full:
            targets[s] = float(max_copies * sizes[s])
            rest -= max_copies * sizes[s]
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def _placed(numbered: DataFrame, plan: list[tuple]) -> DataFrame:
    """Every numbered row with its rank in its source and the source's sampling plan."""
    schema = "source string, block long, zero long, rate double, offset double, source_size long, target double"
    joined = numbered.alias("n").join(
        numbered.sparkSession.createDataFrame(plan, schema).alias("p"),
        F.col("n.source").eqNullSafe(F.col("p.source")) & (F.col("n.block") == F.col("p.block")),
    )
    return joined.select("n.*", (F.col("row_id") - F.col("zero")).alias("rank"), "rate", "offset", "source_size", "target")


def _crossings(turn: float, max_copies: int) -> Column:
    """Integers that the running sum of expected copies crosses at this row."""
    offset = F.col("offset") + turn
    crossed = F.floor(offset + (F.col("rank") + 1) * F.col("rate")) - F.floor(offset + F.col("rank") * F.col("rate"))
    return F.least(crossed, F.lit(max_copies)).cast("long")


def mix_sources(
    docs: DataFrame,
    size: Column | None = None,
    weights: tuple[int, ...] = (5, 2, 1),
    max_copies: int = 3,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes the row).

    ``size`` defaults to the words of ``text``; a NULL text or size counts 0.
    NULL is a source of its own. Equal rows are separate documents. The result
    depends on the rows and ``seed`` alone, not on their partitioning. Input
    columns named like an added column are replaced; other extra columns stay.
    """
    spark = docs.sparkSession
    size = word_count() if size is None else F.coalesce(size, F.lit(0)).cast("long")
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("source").alias("source"), size.alias("size"))
    # Maps have no hash of their own.
    content = F.to_json("doc") if "map<" in named.schema["doc"].dataType.simpleString() else F.col("doc")
    numbered = stage(
        named.withColumn("tie", F.xxhash64(content))
        .repartitionByRange("source", "size", "tie")
        .sortWithinPartitions("source", "size", "tie")
        .select("doc", "source", "size", F.monotonically_increasing_id().alias("row_id")),
        "mix",
    ).withColumn("block", F.shiftright("row_id", _ROW_BITS))
    # One row for each partition and source: their number follows the partitions, not the documents.
    blocks = numbered.groupBy("source", "block").agg(F.min("row_id"), F.count(F.lit(1)), F.sum("size")).collect()
    sizes: dict[str | None, int] = defaultdict(int)
    for source, _, _, _, total in blocks:
        sizes[source] += total
    targets = share_targets(sizes, weights, max_copies)
    ranks: dict[str | None, int] = defaultdict(int)
    plan = []
    for source, block, first, count, _ in sorted(blocks, key=lambda b: b[1]):
        rate = targets[source] / sizes[source] if sizes[source] else 0.0
        offset = random.Random(f"{seed}:{source!r}").random()
        plan.append((source, block, first - ranks[source], rate, offset, sizes[source], targets[source]))
        ranks[source] += count
    turns = [k / OFFSET_TURNS for k in range(OFFSET_TURNS)]
    tried = _placed(numbered, plan).groupBy("source").agg(*[F.sum(F.col("size") * _crossings(t, max_copies)) for t in turns]).collect()
    nearest = {row[0]: min(turns, key=lambda t: abs(row[1 + turns.index(t)] - targets[row[0]])) for row in tried}
    plan = [(*p[:4], p[4] + nearest[p[0]], *p[5:]) for p in plan]
    result = _placed(numbered, plan).withColumn("copies", _crossings(0.0, max_copies))
    kept = [c for c in docs.columns if c.lower() not in MIX_COLUMNS]
    return result.select(*[F.col("doc").getField(c).alias(c) for c in kept], *MIX_COLUMNS)


def expand_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy the mix takes, numbered from 1 in ``copy``; documents it leaves out go."""
    taken = without(mixed, "copy").where(F.col("copies") > 0)
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
