import itertools
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerlift.jobs import analytics


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def digits(s):
    return None if s is None else "".join(ch for ch in s if "0" <= ch <= "9")


def test_near_duplicate_accounts_match_all_pairs_search(spark, odd_dir):
    accounts = [
        (r["Account_ID"], r["BillingPostalCode"], frozenset((r["BillingStreet"] or "").lower().split()))
        for r in table(odd_dir, "crm_accounts")
        if r["BillingPostalCode"] is not None and r["BillingPostalCode"].strip(" ") != ""
    ]
    by_code = defaultdict(list)
    for a in accounts:
        if len(a[2]) >= 3:
            by_code[a[1]].append(a)
    expected = {}
    for code, group in by_code.items():
        for x, y in itertools.combinations(group, 2):
            if x[0] == y[0]:
                continue
            sim = len(x[2] & y[2]) / len(x[2] | y[2])
            if sim >= 0.8:
                key = tuple(sorted((x[0], y[0])))
                best = expected.get(key, (None, 0.0))
                expected[key] = (min(code, best[0]) if best[0] else code, max(sim, best[1]))
    got = {(r[0], r[1]): (r[2], r[3]) for r in analytics.near_duplicate_accounts(spark, odd_dir).collect()}
    assert len(expected) > 0
    assert set(got) == set(expected)
    for key, (code, sim) in got.items():
        assert code == expected[key][0] and sim == pytest.approx(expected[key][1])


def test_equal_token_sets_are_compared_once_and_pair_all_their_rows(spark):
    from ledgerlift.operators.similarity import similar_pairs

    rows = [("a", "1", ["x", "y"]), ("b", "1", ["y", "x"]), ("b", "1", ["x", "y"]), ("c", "1", ["x", "y"]), ("d", "2", ["x", "y"]), ("c", "1", ["x", "z"])]
    pairs = similar_pairs(spark.createDataFrame(rows, "id string, block string, tokens array<string>"), "id", "block", "tokens", 0.3)
    found = sorted((r.id_a, r.id_b, r.block, round(r.similarity, 2)) for r in pairs.collect())
    assert found == [("a", "b", "1", 1.0), ("a", "c", "1", 0.33), ("a", "c", "1", 1.0), ("b", "c", "1", 0.33), ("b", "c", "1", 1.0)]


def test_customer_clusters_match_union_find(spark, sf_small):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in table(sf_small, "legacy_records"):
        c, a = digits(r["National_ID"]), r["System_ID"]
        if c:
            find(("c", c))
        if c and a:
            parent[find(("c", c))] = find(("a", a))
    comps = defaultdict(list)
    for node in list(parent):
        comps[find(node)].append(node)
    expected = {}
    for members in comps.values():
        customers = sorted(n[1] for n in members if n[0] == "c")
        accounts = [n for n in members if n[0] == "a"]
        for c in customers:
            expected[c] = (customers[0], len(customers), len(accounts))
    got = {r[0]: (r[1], r[2], r[3]) for r in analytics.customer_clusters(spark, sf_small).collect()}
    assert got == expected


def test_sketches_within_their_bounds(spark, sf_mid):
    legacy = table(sf_mid, "legacy_records")
    exact = defaultdict(set)
    for r in legacy:
        region = None if r["Region_Code"] is None else r["Region_Code"].strip(" ").upper()
        c = digits(r["National_ID"])
        exact[region]
        if c:
            exact[region].add(c)
    est = {r[0]: r[1] for r in analytics.approx_distinct_customers_by_region(spark, sf_mid).collect()}
    assert set(est) == set(exact)
    for region, ids in exact.items():
        assert abs(est[region] - len(ids)) <= 0.05 * len(ids)

    counts = defaultdict(int)
    for r in legacy:
        counts[r["System_ID"]] += 1
    heavy = {r[0]: r[1] for r in analytics.approx_heavy_keys(spark, sf_mid).collect()}
    total = len(legacy)
    assert all(k in heavy for k, n in counts.items() if n >= 0.01 * total)
    assert all(counts[k] >= 0.005 * total and abs(n - counts[k]) <= 0.001 * total for k, n in heavy.items())

    lengths = sorted(len(r["BillingStreet"]) for r in table(sf_mid, "crm_accounts") if r["BillingStreet"] is not None)
    for q, value in analytics.approx_street_length_quantiles(spark, sf_mid).collect():
        lo, hi = lengths[max(0, int((q - 0.01) * len(lengths)))], lengths[min(len(lengths) - 1, int((q + 0.01) * len(lengths)))]
        assert lo <= value <= hi


def test_suggestions_have_evidence(spark, sf_small):
    regions = analytics.suggest_region_for_rejects(spark, sf_small)
    assert regions.where("suggested_region IS NOT NULL AND evidence IS NULL").count() == 0
    assert regions.where("City_Code IS NOT NULL").count() == 0 if "City_Code" in regions.columns else True
    statuses = analytics.suggest_status_mapping(spark, sf_small).collect()
    assert statuses and all(r["suggested_status"] in (None, "Active", "Inactive", "Blocked", "Archived") for r in statuses)


def test_status_suggestions_use_lexical_evidence(spark, sf_small):
    got = {r[0]: (r[1], r[2]) for r in analytics.suggest_status_mapping(spark, sf_small).collect()}
    for value, (status, evidence) in got.items():
        if value in ("I", "INACTIVE\u00a0"):
            assert (status, evidence) == ("Inactive", "lexical")
        if value == "ACTIF":
            assert (status, evidence) == ("Active", "lexical")


def test_prefix_bound_never_misses_a_qualifying_pair():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from ledgerlift.operators.similarity import prefix_length

    order = {w: i for i, w in enumerate("abcdefghijklmnop")}

    @settings(max_examples=300, deadline=None)
    @given(st.sets(st.sampled_from(list(order)), min_size=1), st.sets(st.sampled_from(list(order)), min_size=1))
    def check(x, y):
        if len(x & y) / len(x | y) >= 0.8:
            px = sorted(x, key=order.get)[: prefix_length(len(x), 0.8)]
            py = sorted(y, key=order.get)[: prefix_length(len(y), 0.8)]
            assert set(px) & set(py)

    check()
