"""Properties on generated sheets, checked against brute-force Python.

The generated labels and values are made up; padded labels, NULLs, zeros,
negative corrections and World lines are all in the mix.
"""

import itertools
import math
import uuid
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradeflow.plans import drilldown, overview, partners
from tradeflow.sources.sheets import EXPORT, IMPORT, sheet_schema

YEARS = list(range(2013, 2023))
PARTNERS = ["Aland", "Aland ", "\tBland", "World", " World", "WORLD", None, "Cland"]
PRODUCTS = ["Bark", "Bark ", "Oil", None]
cell = st.one_of(st.none(), st.just(0), st.integers(-5, 400))
row = st.tuples(st.sampled_from(PARTNERS), st.sampled_from(PRODUCTS), st.sampled_from(["R1", "R2"]),
                st.lists(cell, min_size=10, max_size=10))
sheets = st.lists(row, min_size=1, max_size=14)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def write(spark, folder, rows):
    import datetime as dt

    def tuples(rs):
        return [("f.xlsx", i + 2, rep, p, "0906", q, *[None if v is None else Decimal(v) for v in vals],
                 dt.datetime(2024, 1, 1)) for i, (p, q, rep, vals) in enumerate(rs)]

    spark.createDataFrame(tuples(rows), sheet_schema(EXPORT)).write.parquet(f"{folder}/{EXPORT.table}.parquet")
    spark.createDataFrame(tuples(rows[::2]), sheet_schema(IMPORT)).write.parquet(f"{folder}/{IMPORT.table}.parquet")
    return folder


def aggregate(partner):
    return partner is not None and partner.strip() == "World"


def brute_growth(values, carry):
    out, cur_prev, prev_raw = [], None, None
    last = None
    for i, v in enumerate(values):
        if carry:
            last = v if v is not None else last
            cur, prev = last, cur_prev
            cur_prev = last
        else:
            cur, prev = v, prev_raw
            prev_raw = v
        if i == 0 or prev is None or cur is None:
            out.append(0.0)
        elif prev == 0:
            out.append(0.0 if cur == 0 else (math.inf if cur > 0 else -math.inf))
        else:
            out.append((float(cur) / float(prev) - 1) * 100)
    return out


def series_sums(rows):
    sums = defaultdict(lambda: [None] * 10)
    for p, q, rep, vals in rows:
        if p is None or q is None or aggregate(p):
            continue
        acc = sums[(rep, p, q)]
        for i, v in enumerate(vals):
            if v is not None:
                acc[i] = (acc[i] or 0) + v
    return sums


def close(a, b):
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(rows=sheets)
def test_growth_matches_brute_force(spark, scratch, rows):
    folder = write(spark, f"{scratch}/{uuid.uuid4().hex}", rows)
    sums = series_sums(rows)
    for carry, report in ((True, drilldown.growth_rates), (False, drilldown.growth_rates_no_carry)):
        got = defaultdict(dict)
        for r in report(spark, folder).where("flow = 'export'").collect():
            got[(r["reporter"], r["partner"], r["product"])][r["year"]] = r["growth_pct"]
        assert set(got) == set(sums)
        for key, values in sums.items():
            want = brute_growth(values, carry)
            assert all(close(got[key][y], w) for y, w in zip(YEARS, want)), (key, values, carry)


@SETTINGS
@given(rows=sheets)
def test_shares_and_totals_agree(spark, scratch, rows):
    folder = write(spark, f"{scratch}/{uuid.uuid4().hex}", rows)
    shares = overview.share_by_year(spark, folder).collect()
    groups = defaultdict(list)
    for r in shares:
        groups[(r["flow"], r["reporter"])].append(r)
    for rs in groups.values():
        whole = sum(r["total"] for r in rs)
        if whole == 0:
            assert all(r["share_pct"] is None for r in rs)
        else:
            assert math.isclose(sum(r["share_pct"] for r in rs), 100.0, rel_tol=1e-9)
    by_year = sum(r["total"] for r in overview.total_by_year(spark, folder).collect())
    by_partner = sum(r["total"] for r in partners.total_by_partner(spark, folder).collect())
    no_partner = sum(v for p, q, rep, vals in rows for v in vals if p is None and v is not None)
    no_partner += sum(v for p, q, rep, vals in rows[::2] for v in vals if p is None and v is not None)
    assert by_year == by_partner + no_partner
    long = sorted(tuple(r) for r in drilldown.unpivot_product_matrix(spark, folder).collect())
    want = sorted((r["flow"], r["reporter"], r["year"], r["product"], r["total"])
                  for r in overview.total_by_year_product(spark, folder).collect())
    assert long == want


@SETTINGS
@given(rows=sheets)
def test_top_partners_and_classes_match_brute_force(spark, scratch, rows):
    folder = write(spark, f"{scratch}/{uuid.uuid4().hex}", rows)
    totals = defaultdict(int)
    countries = defaultdict(int)
    for p, q, rep, vals in rows:
        if p is None:
            continue
        s = sum(v for v in vals if v is not None)
        if not aggregate(p):
            totals[(rep, p)] += s
        if p.strip() != "World":
            countries[(rep, p.strip())] += s
    want = []
    for rep, group in itertools.groupby(sorted(totals.items(), key=lambda kv: (kv[0][0], -kv[1], kv[0][1])),
                                        key=lambda kv: kv[0][0]):
        for rank, ((_, p), t) in enumerate(list(group)[:10], start=1):
            want.append((rep, rank, p, t))
    got = [(r["reporter"], r["rank"], r["partner"], int(r["total"]))
           for r in partners.top_partners(spark, folder).where("flow = 'export'").collect()]
    assert sorted(got) == sorted(want)
    lo = defaultdict(lambda: math.inf)
    hi = defaultdict(lambda: -math.inf)
    for (rep, c), t in countries.items():
        lo[rep], hi[rep] = min(lo[rep], t), max(hi[rep], t)
    for r in partners.value_classes(spark, folder).where("flow = 'export'").collect():
        t, a, b = Fraction(int(r["total"])), Fraction(lo[r["reporter"]]), Fraction(hi[r["reporter"]])
        want_class = 1 if a == b else min(6, math.floor((t - a) * 6 / (b - a)) + 1)
        assert r["value_class"] == want_class


def test_partitioning_does_not_change_results(spark, small_dir):
    before = sorted(tuple(r) for r in overview.growth_of_yearly_totals(spark, small_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(tuple(r) for r in overview.growth_of_yearly_totals(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
