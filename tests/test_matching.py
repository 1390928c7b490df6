"""Misspelt keys against comparing all pairs, and columns under unknown headers; values are made up."""

import random

from pyspark.sql import functions as F

from ledgerlift.catalog import read_table
from ledgerlift.jobs import matching


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_keys_equal_comparing_all_pairs(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("ABé1") for _ in range(draw.choice([0, 1, 3, 5, 6, 18])))
    known, values = sorted({word() for _ in range(150)}), sorted({word() for _ in range(150)})
    values += [k[:9] + "x" + k[9:-1] for k in known if len(k) == 18][:20]
    found = matching.nearest_keys(
        spark.createDataFrame([(v, v) for v in values], "value string, form string"),
        spark.createDataFrame([(k, k) for k in known], "key string, form string"),
    )
    want = set()
    for v in values:
        near = {k: edits(v, k) for k in known}
        least = min(near.values())
        want |= {(v, least, k) for k, d in near.items() if d == least <= 2}
    assert {tuple(r) for r in found.collect()} == want


def test_each_unmatched_account_has_one_row(spark, odd_dir):
    found = matching.match_misspelt_accounts(spark, odd_dir)
    records, accounts = read_table(spark, odd_dir, "legacy_records"), read_table(spark, odd_dir, "crm_accounts")
    known = {r[0] for r in accounts.select("Account_ID").collect()}
    missing = {r[0] for r in records.select("System_ID").collect() if (r[0] or "").strip(" ") and r[0] not in known}
    rows = found.collect()
    assert {r["System_ID"] for r in rows} == missing and len(rows) == len(missing)
    assert all((r["candidates"] == 1) == (r["Account_ID"] is not None) for r in rows)


def test_columns_are_matched_by_value_alone(spark, sf_small):
    extract = read_table(spark, sf_small, "erp_extract")
    truth = {"ID_migration": "External_ID", "Status": "Source_Status", "Account_ID": "Legacy_System_ID", "National_ID": "Customer_ID", "Region_Code": "Region_Code", "Legacy_Comment": None}
    assert {r[0]: r[1] for r in matching.match_extract_columns(spark, sf_small).collect()} == truth
    known = read_table(spark, sf_small, "legacy_records").select(F.col("ID_migration").alias("id"), F.col("Region_Code").alias("region"))
    hidden = extract.select(F.col("Region_Code").alias("id"), F.col("ID_migration").alias("k.1"), F.col("ID_migration").alias("copy"))
    found = {r["column_name"]: (r["matched_field"], r["doubt"]) for r in matching.match_columns(hidden, known).collect()}
    # Two columns with the same values leave doubt.
    assert found == {"id": ("region", None), "k.1": (None, "id"), "copy": (None, "id")}
