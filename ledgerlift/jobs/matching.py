"""Recognise what was written or named differently: misspelt account numbers and columns under unknown headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlift.catalog import read_table
from ledgerlift.functions.text import is_blank, normalize_code
from ledgerlift.operators.lookups import splittable_key
from ledgerlift.plans.migration import RECORD_REQUIRED, standardize_records
from ledgerlift.session import new_work_dir, store

MAX_DISTANCE = 2
#: Characters at the start of a value whose deletions are compared; keeps their number small for long values.
PREFIX = 12


def deletions(value: Column, count: int) -> Column:
    """``value`` with up to ``count`` characters left out, all ways, each once."""
    out = F.array(value)
    for _ in range(count):
        shorter = F.transform(
            out,
            lambda v: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(v), F.lit(1))), lambda i: F.concat(F.substring(v, F.lit(1), i - 1), F.substring(v, i + 1, F.length(v)))
            ),
        )
        out = F.array_distinct(F.concat(out, F.flatten(shorter)))
    return out


def nearest_keys(values: DataFrame, known: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(value, distance, key)``: for each of ``values(value, form)`` the nearest of ``known(key, form)``, all of a tie.

    Two forms within a distance of n edits have a common form after leaving out
    at most n characters of each, so only forms that share one are compared.
    Small distances are searched first, and a value found there isn't searched
    further. Values without a key within ``max_distance`` have no row.
    """
    work = new_work_dir(values.sparkSession, "nearest_keys")
    rest, found = values, None
    for distance in range(max_distance + 1):
        keys = lambda df: df.withColumn("part", F.explode(deletions(F.substring("form", 1, PREFIX), distance)))
        index = keys(known.withColumnRenamed("form", "known_form").withColumn("form", F.col("known_form"))).select("key", "known_form", "part")
        pairs = keys(rest).select("value", "form", splittable_key("part").alias("part")).join(index, "part")
        near = pairs.where(F.levenshtein("form", "known_form", distance) == distance).select("value", F.lit(distance).alias("distance"), "key").distinct()
        near = store(near, f"{work}/distance_{distance}")
        found = near if found is None else found.unionByName(near)
        rest = rest.join(near.select("value").distinct(), "value", "left_anti")
    return found


def match_misspelt_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account numbers that match no account, with the one account they may be a misspelling of.

    Numbers are compared trimmed and in upper case. Where several accounts are
    equally near, their number is given but none is chosen.
    """
    records = read_table(spark, base_dir, "legacy_records").where(~is_blank("System_ID")).groupBy("System_ID").agg(F.count(F.lit(1)).alias("rows"))
    accounts = read_table(spark, base_dir, "crm_accounts").select("Account_ID").distinct()
    missing = records.join(accounts, F.col("System_ID") == F.col("Account_ID"), "left_anti")
    missing = store(missing, new_work_dir(spark, "unmatched_accounts"))
    near = nearest_keys(
        missing.select(F.col("System_ID").alias("value"), normalize_code("System_ID").alias("form")),
        accounts.select(F.col("Account_ID").alias("key"), normalize_code("Account_ID").alias("form")),
    )
    best = near.groupBy("value").agg(F.min("distance").cast("bigint").alias("distance"), F.count(F.lit(1)).alias("candidates"), F.min("key").alias("key"))
    return missing.join(best, F.col("System_ID") == F.col("value"), "left").select(
        "System_ID", "rows", "distance", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("key")).alias("Account_ID"),
    )


# ------------------------------------------------------------ columns by content

#: A column needs this likeness to a field, and this much more than to any other.
LEAST_LIKENESS, LEAST_LEAD = 0.3, 0.1


def value_profile(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``(name, value, shape, share)``: every distinct non-blank value of each column with its share of the rows.

    The shape has 9 for a digit and A for a letter; beyond 24 characters only the length in tens counts.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])
    counted = rows.select(F.explode(pairs).alias("p")).select("p.*").where(~is_blank("value")).groupBy("name", "value").count()
    totals = counted.groupBy(F.col("name").alias("of")).agg(F.sum("count").alias("all"))
    shape = F.regexp_replace(F.regexp_replace("value", r"\p{Nd}", "9"), r"\p{L}", "A")
    shape = F.when(F.length("value") > 24, F.concat(F.lit("length "), (F.length("value") / 10).cast("int"))).otherwise(shape)
    return counted.join(F.broadcast(totals), F.col("name") == F.col("of")).select("name", "value", shape.alias("shape"), (F.col("count") / F.col("all")).alias("share"))


def column_likeness(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """``(name, field, likeness)`` of two value profiles, from 0 to 1.

    Half of it is the share of a column's rows with a value that the field has
    too, half how much the shapes of all values agree.
    """
    fields = known.select(F.col("name").alias("field"), splittable_key("value").alias("value"))
    values = unknown.join(fields, "value").groupBy("name", "field").agg((F.sum("share") / 2).alias("part"))
    shapes = lambda df, name: df.groupBy(F.col("name").alias(name), "shape").agg(F.sum("share").alias(f"{name}_share"))
    agreeing = shapes(unknown, "name").join(shapes(known, "field"), "shape")
    forms = agreeing.groupBy("name", "field").agg((F.sum(F.least("name_share", "field_share")) / 2).alias("part"))
    return values.unionByName(forms).groupBy("name", "field").agg(F.sum("part").alias("likeness"))


def match_columns(extract: DataFrame, known: DataFrame) -> DataFrame:
    """``(column_name, matched_field, likeness, doubt)`` for every column of ``extract``, judged by values alone.

    A column gets the field of ``known`` that it is most like, if that field is
    most like it as well and both lead clearly; otherwise the field is NULL and
    ``doubt`` names the nearest one. So no field is given twice.
    """
    spark = extract.sparkSession
    work = new_work_dir(spark, "column_profiles")
    alike = column_likeness(store(value_profile(extract, extract.columns), f"{work}/extract"), store(value_profile(known, known.columns), f"{work}/known"))
    # One row for each column and field from here on.
    by = lambda name: Window.partitionBy(name).orderBy(F.desc("likeness"), "name", "field")
    ranked = alike.withColumns({
        "rank": F.row_number().over(by("name")), "back": F.row_number().over(by("field")),
        "next": F.lead("likeness", 1, 0.0).over(by("name")), "rival": F.lead("likeness", 1, 0.0).over(by("field")),
    })
    lead = F.col("likeness") - F.greatest("next", "rival")
    sure = (F.col("back") == 1) & (F.col("likeness") >= LEAST_LIKENESS) & (lead >= LEAST_LEAD)
    best = ranked.where("rank = 1").select("name", F.when(sure, F.col("field")).alias("matched_field"), "likeness", F.when(~sure, F.col("field")).alias("doubt"))
    names = spark.createDataFrame([(c,) for c in extract.columns], "column_name string")
    return names.join(best, F.col("column_name") == F.col("name"), "left").select("column_name", "matched_field", "likeness", "doubt")


def match_extract_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which record field each column of the second extract holds, judged by its values and not by its header."""
    known = standardize_records(read_table(spark, base_dir, "legacy_records")).select(*RECORD_REQUIRED)
    return match_columns(read_table(spark, base_dir, "erp_extract"), known)
