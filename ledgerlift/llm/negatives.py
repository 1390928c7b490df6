"""Mine hard negatives: rows of another label that score close to, but below, an anchor's positives.

Each positive allows negatives up to a share of its own score, so an anchor has
several overlapping windows of scores. The windows' upper limits cut the scores
into disjoint slots. Tasks keep only the best few rows of each slot, partial
results are combined slot by slot, and every window is then answered from its
own slot and those below it. No row is compared with another one twice, and
what a task holds doesn't grow with the rows that it reads.

Anchors are handled in blocks of a fixed size that every task gets whole, while
the other rows stay where they are stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlift.llm.staging import stage
from ledgerlift.llm.vectors import matrix, usable, usual_size, whole_numbers
from ledgerlift.session import new_work_dir

POSITIVES = 5
NEGATIVES = 3
#: Percent of a positive's score that a negative's has to reach and may reach.
LOWEST, HIGHEST = 50, 95
#: Components of the anchors sent to every task at once.
BLOCK_VALUES = 1 << 20
#: Scores computed at once in a task.
CHUNK = 1 << 21

_NONE = -np.inf
_PARTIAL = "anchor_id long, slot int, score long, vec_id long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class _Best:
    """The ``k`` best rows for every anchor and slot: higher scores first, then smaller ids."""

    def __init__(self, anchors: int, slots: int, k: int):
        self.k = k
        self.scores = np.full((anchors, slots, k), _NONE)
        self.ids = np.zeros((anchors, slots, k), dtype=np.int64)

    def add(self, slot: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer ``scores`` (anchors x rows, overwritten) of rows in the order of their ids."""
        every = np.arange(len(scores))
        for _ in range(self.k):
            at = scores.argmax(1)
            best = scores[every, at]
            worst = self.scores[:, slot, -1]
            better = (best > _NONE) & ((best > worst) | ((best == worst) & (ids[at] < self.ids[:, slot, -1])))
            if not better.any():
                return
            self.scores[better, slot, -1], self.ids[better, slot, -1] = best[better], ids[at[better]]
            order = np.lexsort((self.ids[:, slot], -self.scores[:, slot]), axis=-1)
            self.scores[:, slot] = np.take_along_axis(self.scores[:, slot], order, -1)
            self.ids[:, slot] = np.take_along_axis(self.ids[:, slot], order, -1)
            scores[every, at] = _NONE

    def batch(self, anchor_ids: np.ndarray) -> pa.RecordBatch:
        anchor, slot, place = np.nonzero(self.scores > _NONE)
        columns = [anchor_ids[anchor], slot.astype(np.int32), self.scores[anchor, slot, place].astype(np.int64), self.ids[anchor, slot, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "slot", "score", "vec_id"])


def _scan(rows: DataFrame, anchors: pa.Table, k: int, same_label: bool, limits: np.ndarray | None = None) -> DataFrame:
    """Partial results ``(anchor_id, slot, score, vec_id)`` of every task over ``rows(vec_id, label, x)``.

    ``limits`` has the falling upper limits of each anchor's slots; without it there is one slot.
    """
    anchor_ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    values = matrix(anchors["x"].combine_chunks()).astype(np.float64)
    slots = 1 if limits is None else limits.shape[1]
    step = max(1, CHUNK // len(anchor_ids))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(anchor_ids), slots, k)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            order = np.argsort(ids)
            ids, own, x = ids[order], batch.column(1).to_numpy()[order], matrix(batch.column(2))[order].astype(np.float64)
            for at in range(0, len(ids), step):
                part = slice(at, at + step)
                scores = values @ x[part].T
                same = labels[:, None] == own[part]
                if same_label:
                    same &= anchor_ids[:, None] != ids[part]
                scores[same != same_label] = _NONE
                if limits is None:
                    best.add(0, scores, ids[part])
                    continue
                for slot in range(slots):
                    inside = scores <= limits[:, slot, None]
                    if slot + 1 < slots:
                        inside &= scores > limits[:, slot + 1, None]
                    best.add(slot, np.where(inside, scores, _NONE), ids[part])
        yield best.batch(anchor_ids)

    return rows.select("vec_id", "label", "x").mapInArrow(scan, _PARTIAL)


def _combined(partial: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and slot over all tasks, with their ``place``."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _limits(positives: pa.Table, anchor_ids: np.ndarray, highest: int) -> np.ndarray:
    """Upper score limits of each anchor's slots, in the order of its positives; no slot without a positive."""
    limits = np.full((len(anchor_ids), int(positives["place"].to_numpy().max())), _NONE)
    where = np.searchsorted(anchor_ids, positives["anchor_id"].to_numpy())
    limits[where, positives["place"].to_numpy() - 1] = positives["score"].to_numpy() * highest // 100
    return limits


def _windows(positives: DataFrame, slotted: DataFrame, k: int, lowest: int) -> DataFrame:
    """Answer each positive's window from its slot and the lower ones, best rows first."""
    # At most `k` rows in each of an anchor's slots.
    by_anchor = slotted.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("slot", "place", "vec_id", "score"))).alias("found"))
    own = positives.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("place") - 1).alias("own_slot"))
    joined = own.join(by_anchor, "anchor_id")
    below = F.slice(F.filter("found", lambda f: f["slot"] >= F.col("own_slot")), 1, k)
    reached = F.filter(below, lambda f: f["score"] * 100 >= F.col("positive_score") * lowest)
    each = joined.select("anchor_id", "positive_id", "positive_score", F.posexplode(reached).alias("at", "n"))
    return each.select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("n.vec_id").alias("negative_id"), "positive_score", F.col("n.score").alias("negative_score")
    )


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Hard negatives of the anchors among all rows of ``embeddings(vec_id, embedding, label)``.

    Scores are inner products of the vectors as whole numbers. An anchor's
    positives are the best other rows of its label. A negative has another
    label and ``lowest`` to ``highest`` percent of the positive's score; the
    best ones are returned with their rank, ties in the order of ``vec_id``.
    Anchors without a positive, and positives without a negative, have no row.
    Rows take no part when their id or label is NULL or their vector is NULL,
    empty, not finite or of another length than most. Of rows with one
    ``vec_id`` the one with the smallest label, then vector, counts.
    """
    spark = embeddings.sparkSession
    valid = embeddings.where(usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = valid.select(F.col("vec_id").cast("long").alias("vec_id"), is_anchor.alias("anchor"), F.col("label").cast("long").alias("label"), whole_numbers().alias("x"))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "x", "anchor")).alias("r")).select("vec_id", "r.*")
    rows = stage(rows, "whole_vectors")
    size = usual_size(rows)
    rows = rows.where(F.size("x") == size)
    anchors = rows.where("anchor")
    blocks = anchors.count() * size // block_values + 1
    path = new_work_dir(spark, "hard_negatives")
    spark.createDataFrame([], _RESULT).write.parquet(f"{path}/block=-1")
    for block in range(blocks):
        # A block has about `block_values` numbers, however many rows there are.
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "label", "x").toArrow().sort_by("vec_id")
        if not len(chosen):
            continue
        near = stage(_combined(_scan(rows, chosen, positives, True), positives), "positives")
        best = near.select("anchor_id", "score", "place").toArrow()
        if not len(best):
            continue
        limits = _limits(best, chosen["vec_id"].to_numpy(), highest)
        slotted = _combined(_scan(rows, chosen, negatives, False, limits), negatives)
        _windows(near, slotted, negatives, lowest).write.parquet(f"{path}/block={block}")
    return spark.read.schema(_RESULT).parquet(path).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
