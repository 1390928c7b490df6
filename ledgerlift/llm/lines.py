"""Remove boilerplate lines that many sites share.

How far a line spreads is the number of distinct sites that show it. One
HyperLogLog sketch per line hash estimates it for all lines in a single
aggregation whose partial sketches merge; only lines whose estimate is near
the threshold are then counted exactly. The document with the smallest
``doc_id`` keeps a spread line, so no content leaves the corpus altogether.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.staging import joined_by_shuffle, packed, row_id, stage, without

MIN_SITES = 3
SKETCH_ERROR = 0.1


def line_table(docs: DataFrame, site: str = "source") -> DataFrame:
    """``(doc, text_key, position, line, site)``: the hash of every line that is not blank, trimmed."""
    lines = docs.select(
        row_id(docs).alias("doc"), F.xxhash64("text").alias("text_key"), F.coalesce(F.col(site), F.lit("")).alias("site"),
        F.posexplode_outer(F.split("text", "\n")).alias("position", "value"),
    )
    return lines.where(F.col("value").rlike(r"[^\s\p{Z}]")).select("doc", "text_key", "position", F.xxhash64(F.trim("value")).alias("line"), "site")


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES, error: float = SKETCH_ERROR) -> DataFrame:
    """``(line, keeper)``: lines on at least ``min_sites`` distinct sites and the smallest ``doc`` that has them.

    A sketch can take two or three sites for one. Lines whose first and last
    site differ are therefore counted exactly whatever the sketch says.
    """
    site_hash = F.xxhash64("site")
    sketched = lines.groupBy("line").agg(
        F.approx_count_distinct("site", error).alias("about"), F.min("doc").alias("keeper"), (F.min(site_hash) < F.max(site_hash)).alias("several")
    )
    high = min_sites * (1 + 4 * error) + 1
    candidates = stage(sketched.where(F.col("several") | (F.lit(min_sites) < 2)), "line_spread")
    near = candidates.where(F.col("about") <= high).select("line")
    exact = lines.join(near, "line", "left_semi").select("line", "site").distinct().groupBy("line").agg(F.count("site").alias("sites"))
    sure = candidates.where(F.col("about") > high).select("line", "keeper")
    return sure.unionByName(candidates.join(exact.where(F.col("sites") >= min_sites), "line").select("line", "keeper"))


def remove_spread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with the shared lines cut from ``text`` and their number in ``n_removed``.

    Every row stays, also one whose text becomes empty. A NULL text stays NULL
    and a NULL site is a site of its own. Lines of any length count, as notices
    often end in a short one; blank lines stay. Lines are compared without
    outer spaces; a line repeated inside one document only is no boilerplate.
    Rows that share a ``doc_id`` count as one document and keep or lose a line
    together, each in its own text; a row without one is a document of its own.
    An input column named ``n_removed`` is replaced, all others stay.
    """
    lines = stage(line_table(docs, site), "lines")
    spread = stage(spread_lines(lines, min_sites), "spread_lines")
    hits = lines.join(spread, "line").where(F.col("doc") != F.col("keeper"))
    # A text's removed positions are at most its lines; equal rows have the same ones.
    cuts = stage(hits.groupBy("doc", "text_key").agg(F.sort_array(F.collect_set("position")).alias("cuts")), "line_cuts")
    columns = without(docs, "n_removed").columns
    rows = docs.select(packed(docs).alias("row"), row_id(docs).alias("doc"), F.xxhash64("text").alias("text_key"))
    rows = rows.join(joined_by_shuffle(cuts), ["doc", "text_key"], "left").withColumn("parts", F.when(F.col("cuts").isNotNull(), F.split("row.text", "\n")))
    ends = F.concat("cuts", F.array(F.size("parts")))
    begins = F.concat(F.array(F.lit(-1)), "cuts")
    kept = F.flatten(F.zip_with(begins, ends, lambda a, b: F.slice("parts", a + 2, b - a - 1)))  # the stretches between removed lines
    text = F.when(F.col("cuts").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("row.text"))
    count = F.when(F.col("cuts").isNull(), 0).otherwise(F.size("cuts")).cast("long")
    cut = rows.select("row", text.alias("new_text"), count.alias("n"))
    return cut.select(*[(F.col("new_text") if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in columns], F.col("n").alias("n_removed"))
