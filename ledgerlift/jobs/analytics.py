"""Profiling and suggestion jobs: sketches, clusters, near duplicates, rule suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.catalog import read_table
from ledgerlift.functions.address import UNICODE_WHITESPACE_CLASS
from ledgerlift.functions.text import ascii_digits, is_blank, map_values, normalize_code, upsert_key
from ledgerlift.jobs.migration import migration_run
from ledgerlift.jobs.reports import aligned_sources
from ledgerlift.operators.graph import connected_components
from ledgerlift.operators.lookups import splittable_key
from ledgerlift.operators.similarity import similar_pairs
from ledgerlift.plans.migration import status_columns
from ledgerlift.plans.upsert import latest_per_key
from ledgerlift.spec import DEFAULT_SPEC, MigrationSpec


def approx_distinct_customers_by_region(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cleaned customer IDs per normalised region."""
    legacy = read_table(spark, base_dir, "legacy_records").select(
        normalize_code("Region_Code").alias("Region_Code"), ascii_digits("National_ID").alias("_clean")
    )
    counted = F.when(F.col("_clean") != "", F.col("_clean"))
    return legacy.groupBy("Region_Code").agg(F.approx_count_distinct(counted, rsd).cast("bigint").alias("est_customers"))


def approx_heavy_keys(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """System IDs holding at least ``share`` of all legacy rows (NULL is one key), with their row counts.

    Counts are exact: a grouped count is combined map-side, so even a key
    holding a third of the rows costs one partial row per task.
    """
    legacy = read_table(spark, base_dir, "legacy_records").select("System_ID")
    total = legacy.count()
    counts = legacy.groupBy("System_ID").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(share * total))


def approx_street_length_quantiles(
    spark: SparkSession, base_dir: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna) of billing street length in code points."""
    accounts = read_table(spark, base_dir, "crm_accounts").where(F.col("BillingStreet").isNotNull())
    lengths = accounts.select(F.length("BillingStreet").alias("_len"))
    q = F.array(*[F.lit(x) for x in quantiles])
    est = lengths.agg(F.percentile_approx("_len", q, accuracy).alias("_v"))
    return est.select(F.inline(F.arrays_zip(q.alias("q"), F.col("_v").alias("length")))).select(
        F.col("q").cast("double"), F.col("length").cast("bigint")
    )


def customer_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers connected through shared legacy accounts, grouped into components.

    Nodes are cleaned customer IDs and legacy system IDs (tagged so that
    customers sort first); each record holding both links them. The cluster
    ID is the smallest customer ID of the component. A customer without any
    account is a cluster of its own.
    """
    legacy = read_table(spark, base_dir, "legacy_records").select(
        ascii_digits("National_ID").alias("_c"), F.col("System_ID").alias("_a")
    )
    linked = legacy.where(
        F.col("_c").isNotNull() & (F.col("_c") != "") & F.col("_a").isNotNull() & (F.col("_a") != "")
    )
    edges = linked.select(F.concat(F.lit("0"), "_c").alias("src"), F.concat(F.lit("1"), "_a").alias("dst")).distinct()
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(
        F.count_if(F.col("node").startswith("0")).cast("bigint").alias("cluster_customers"),
        F.count_if(F.col("node").startswith("1")).cast("bigint").alias("cluster_accounts"),
    )
    customers = comps.where(F.col("node").startswith("0")).join(
        sizes.withColumn("component", splittable_key("component")), "component"
    )
    has_account = F.col("_a").isNotNull() & (F.col("_a") != "")
    per_customer = legacy.where(F.col("_c").isNotNull() & (F.col("_c") != "")).groupBy("_c").agg(F.max(has_account).alias("_linked"))
    alone = per_customer.where(~F.col("_linked")).select(
        F.col("_c").alias("Clean_Customer_ID"),
        F.col("_c").alias("cluster_id"),
        F.lit(1).cast("bigint").alias("cluster_customers"),
        F.lit(0).cast("bigint").alias("cluster_accounts"),
    )
    linked_customers = customers.select(
        F.expr("substring(node, 2)").alias("Clean_Customer_ID"),
        F.expr("substring(component, 2)").alias("cluster_id"),
        "cluster_customers",
        "cluster_accounts",
    )
    return linked_customers.unionByName(alone)


def near_duplicate_accounts(spark: SparkSession, base_dir: str, threshold: float = 0.8, min_words: int = 3) -> DataFrame:
    """Account pairs at the same postal code whose street word sets are nearly equal (Jaccard)."""
    accounts = read_table(spark, base_dir, "crm_accounts")
    words = F.array_distinct(
        F.filter(F.split(F.lower(F.col("BillingStreet")), UNICODE_WHITESPACE_CLASS + "+"), lambda w: w != "")
    )
    rows = accounts.select("Account_ID", "BillingPostalCode", words.alias("_words")).where(
        ~is_blank("BillingPostalCode") & (F.size("_words") >= min_words)
    )
    pairs = similar_pairs(rows, "Account_ID", "BillingPostalCode", "_words", threshold)
    return pairs.groupBy(F.col("id_a").alias("account_a"), F.col("id_b").alias("account_b")).agg(
        F.min("block").alias("BillingPostalCode"), F.max("similarity").alias("similarity")
    )


def suggest_region_for_rejects(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """A region for each record rejected for a missing region mapping, learned from matched records.

    Matched records vote for their region by the postal code and by the city
    of their billing account. A rejected record takes the most voted region
    for its account's postal code, else for its city. ``support`` is the vote
    count and ``confidence`` its share of all votes for that code or city.
    """
    billing = ("BillingPostalCode", "BillingCity")
    enriched = migration_run(spark, base_dir, spec).stage_enriched(columns=billing).enriched
    matched = enriched.where(F.col("City_Code").isNotNull() & F.col("Region_Code").isNotNull())

    def votes(key: str) -> DataFrame:
        per = matched.where(F.col(key).isNotNull() & (F.col(key) != "")).groupBy(key, "Region_Code").agg(
            F.count(F.lit(1)).alias("_n")
        )
        best = latest_per_key(per, ["_n", "Region_Code"], key=key, carry=["_n", "Region_Code"])
        totals = per.groupBy(key).agg(F.sum("_n").alias("_total"))
        return best.join(totals, key).select(
            splittable_key(key).alias(f"_{key}"),
            F.col("Region_Code").alias(f"_region_{key}"),
            F.col("_n").alias(f"_n_{key}"),
            (F.col("_n") / F.col("_total")).alias(f"_conf_{key}"),
        )

    rejected = enriched.where(F.col("City_Code").isNull())
    by_postal = votes("BillingPostalCode")
    by_city = votes("BillingCity")
    out = rejected.join(by_postal, rejected["BillingPostalCode"] == by_postal["_BillingPostalCode"], "left").join(
        by_city, rejected["BillingCity"] == by_city["_BillingCity"], "left"
    )
    use_postal = F.col("_region_BillingPostalCode").isNotNull()
    return out.select(
        "Target_External_ID",
        "External_ID",
        "Legacy_System_ID",
        "Region_Code",
        "BillingPostalCode",
        "BillingCity",
        F.coalesce("_region_BillingPostalCode", "_region_BillingCity").alias("suggested_region"),
        F.when(use_postal, F.lit("postal_code")).when(F.col("_region_BillingCity").isNotNull(), F.lit("city")).alias("evidence"),
        F.when(use_postal, F.col("_n_BillingPostalCode")).otherwise(F.col("_n_BillingCity")).cast("bigint").alias("support"),
        F.when(use_postal, F.col("_conf_BillingPostalCode")).otherwise(F.col("_conf_BillingCity")).alias("confidence"),
    )


def suggest_status_mapping(spark: SparkSession, base_dir: str, spec: MigrationSpec = DEFAULT_SPEC) -> DataFrame:
    """A target status for each unmapped normalised status value, with the evidence behind it.

    Two kinds of evidence, strongest first:

    * ``lexical``: the value, with every whitespace character removed, equals a
      mapped code (``INACTIVE`` + NBSP), or is the start of exactly one mapped
      code (``I``, ``B``), or shares its first four letters with exactly one
      (``ACTIF``).
    * ``co_occurrence``: rows with a legacy ID under the same upsert key (the same record
      delivered twice, or present in both source systems) that do map vote
      for their status; the most voted status wins.

    ``support`` counts votes (0 for lexical evidence), ``confidence`` is the
    winning share of votes (1.0 for lexical evidence) and ``occurrences``
    counts the rows carrying the unmapped value.
    """
    rows = aligned_sources(spark, base_dir, spec).select(
        is_blank("External_ID").alias("_no_id"),
        upsert_key([normalize_code("Region_Code"), F.col("External_ID")], spec.key_prefix, spec.key_separator).alias("_key"),
        *status_columns(F.col("Source_Status"), spec),
    )
    unmapped = rows.where(F.col("Target_Status").isNull())
    mapped = rows.where(F.col("Target_Status").isNotNull() & ~F.col("_no_id")).groupBy("_key", F.col("Target_Status").alias("_to")).agg(
        F.count(F.lit(1)).alias("_w")
    )
    occurrences = unmapped.groupBy("Normalized_Source_Status").agg(F.count(F.lit(1)).alias("occurrences"))
    pairs = unmapped.where(~F.col("_no_id")).select("_key", "Normalized_Source_Status").join(mapped, "_key")
    votes = pairs.groupBy("Normalized_Source_Status", "_to").agg(F.sum("_w").alias("_n"))
    best = latest_per_key(votes, ["_n", "_to"], key="Normalized_Source_Status", carry=["_n", "_to"])
    totals = votes.groupBy("Normalized_Source_Status").agg(F.sum("_n").alias("_total"))

    codes = F.array(*[F.lit(k) for k in spec.status_map])
    squeezed = F.regexp_replace(F.coalesce(F.col("Normalized_Source_Status"), F.lit("")), UNICODE_WHITESPACE_CLASS, "")
    exact = F.filter(codes, lambda k: k == squeezed)
    prefix = F.filter(codes, lambda k: (squeezed != "") & k.startswith(squeezed))
    stem = F.filter(codes, lambda k: (F.length(squeezed) >= 4) & k.startswith(F.substring(squeezed, 1, 4)))
    lexical_code = (
        F.when(F.size(exact) == 1, exact[0])
        .when(F.size(prefix) == 1, prefix[0])
        .when(F.size(stem) == 1, stem[0])
    )
    lexical = map_values(lexical_code, spec.status_map)

    winners = best.join(totals, best["Normalized_Source_Status"].eqNullSafe(totals["Normalized_Source_Status"])).select(
        best["Normalized_Source_Status"].alias("_status"), "_to", "_n", "_total"
    )
    out = occurrences.join(winners, F.col("Normalized_Source_Status").eqNullSafe(F.col("_status")), "left")
    use_lexical = lexical.isNotNull()
    return out.select(
        "Normalized_Source_Status",
        F.coalesce(lexical, F.col("_to")).alias("suggested_status"),
        F.when(use_lexical, F.lit("lexical")).when(F.col("_to").isNotNull(), F.lit("co_occurrence")).alias("evidence"),
        F.when(use_lexical, F.lit(0)).otherwise(F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("support"),
        "occurrences",
        F.when(use_lexical, F.lit(1.0)).otherwise(F.col("_n") / F.col("_total")).alias("confidence"),
    )
