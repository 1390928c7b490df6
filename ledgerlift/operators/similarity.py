"""Exact set-similarity self-join with prefix filtering.

Two token sets with Jaccard similarity at least ``t`` must share a token among
the first ``|s| - ceil(t * |s|) + 1`` tokens of each set, when every set is
sorted by one global token order (Chaudhuri et al., ICDE 2006; Bayardo et
al., WWW 2007). Ordering tokens from rarest to most common keeps those
prefixes selective, so candidate pairs come only from rows that share a rare
token within a blocking key, never from all pairs of a block. Candidates are
then verified exactly, so every returned pair qualifies and none is missed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.session import new_work_dir, store


def similar_pairs(
    rows: DataFrame,
    id_col: str,
    block_col: str,
    tokens_col: str,
    threshold: float,
) -> DataFrame:
    """Pairs of rows with the same ``block_col``, different ``id_col`` and Jaccard >= ``threshold``.

    ``tokens_col`` holds a distinct-token array per row. Returns
    ``(id_a, id_b, block, similarity)`` with ``id_a < id_b``, one row per
    pair of matching token sets (callers aggregate per id pair).
    """
    t = float(threshold)
    work = new_work_dir(rows.sparkSession, "similar_pairs")
    block, tokens = F.col(block_col).alias("_block"), F.sort_array(tokens_col).alias("_tokens")
    # Rows with equal token sets in one block are compared once, as one set.
    keyed = rows.select(F.md5(F.to_json(F.struct(block, tokens))).alias("_set"), F.col(id_col).alias("_id"), block, tokens)
    members = store(keyed.dropDuplicates(["_set", "_id"]), f"{work}/members")
    base = store(members.drop("_id").dropDuplicates(["_set"]), f"{work}/sets")
    members = members.select("_set", "_id", "_block")
    exploded = base.select("_set", "_block", F.size("_tokens").alias("_size"), F.explode("_tokens").alias("_tok"))
    freq = exploded.groupBy("_tok").agg(F.count(F.lit(1)).alias("_df"))
    # Global token order: rarest first, ties by the token itself.
    ranked = exploded.join(freq, "_tok").withColumn("_rank", F.struct(F.col("_df"), F.col("_tok")))
    size = F.col("_size")
    prefix_len = size - F.ceil(F.lit(t) * size - F.lit(1e-9)) + 1
    ordered = ranked.groupBy("_set", "_block", "_size").agg(F.sort_array(F.collect_list("_rank")).alias("_ordered"))
    prefixes = ordered.select("_set", "_block", F.explode(F.slice("_ordered", 1, prefix_len.cast("int"))).alias("_p")).select(
        "_set", "_block", F.col("_p._tok").alias("_tok")
    )
    a = prefixes.alias("a")
    b = prefixes.alias("b")
    cand = (
        a.join(b, (F.col("a._block") == F.col("b._block")) & (F.col("a._tok") == F.col("b._tok")) & (F.col("a._set") < F.col("b._set")))
        .select(F.col("a._set").alias("_sa"), F.col("b._set").alias("_sb"))
        .distinct()
    )
    left = base.select(F.col("_set").alias("_sa"), F.col("_tokens").alias("_ta"))
    right = base.select(F.col("_set").alias("_sb"), F.col("_tokens").alias("_tb"))
    similarity = F.size(F.array_intersect("_ta", "_tb")) / F.size(F.array_union("_ta", "_tb"))
    near = cand.join(left, "_sa").join(right, "_sb").select("_sa", "_sb", similarity.alias("similarity")).where(F.col("similarity") >= t)
    first = members.select(F.col("_set").alias("_sa"), F.col("_id").alias("_ia"), "_block")
    second = members.select(F.col("_set").alias("_sb"), F.col("_id").alias("_ib"))
    different = near.join(first, "_sa").join(second, "_sb").where(F.col("_ia") != F.col("_ib"))
    equal = first.join(second, (F.col("_sa") == F.col("_sb")) & (F.col("_ia") < F.col("_ib"))).withColumn("similarity", F.lit(1.0))
    pairs = different.select("_ia", "_ib", "_block", "similarity").unionByName(equal.select("_ia", "_ib", "_block", "similarity"))
    return pairs.select(F.least("_ia", "_ib").alias("id_a"), F.greatest("_ia", "_ib").alias("id_b"), F.col("_block").alias("block"), "similarity")


def prefix_length(size: int, threshold: float) -> int:
    """Number of leading tokens that two qualifying sets must overlap in."""
    return size - math.ceil(threshold * size - 1e-9) + 1
