"""The reports on late deliveries, outlet mix and profile stability, with values worked out by hand."""

from __future__ import annotations

import hashlib
import statistics
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from fullyear.operators import reports, seasonality
from fullyear.plans import queries
from fullyear.sources.tables import ExtractTables


def test_late_lines_are_those_after_the_first_extract(spark):
    def day(n: int) -> datetime:
        return datetime(2023, 2, n, tzinfo=timezone.utc)

    names = {"2301_1.gz": day(1), "2301_2.gz": day(15), "2301_3.gz": day(16), "2301_1_b.csv.gz": day(2), "2302_b.gz": day(1)}
    files = [(f"inbox/{name}", "inbox", name, at, 1) for name, at in names.items()]
    # Units per file: 10 and 20 in time, 4 and 1 late; the last period has second extracts only.
    units = dict(zip(names, (10, 20, 4, 1, 7)))
    rows = [(f"inbox/{name}", 5, 1, "012", "tx", n, Decimal(2 * n), None) for name, n in units.items()]
    tables = ExtractTables(
        spark.createDataFrame(files, "file_path string, folder string, file_name string, delivered_at timestamp, size_bytes long"),
        spark.createDataFrame(
            rows,
            "file_path string, outlet_id long, receipt_id long, product_code string, source string,"
            " units int, revenue decimal(18,2), note string",
        ),
        spark.createDataFrame([("012", "E")], "product_code string, product_class string"),
    )
    got = {r["month"]: r for r in reports.late_line_impact(tables).collect()}
    assert (got[1]["units_first"], got[1]["units_late"], got[1]["revenue_late"]) == (30, 5, 10)
    assert got[1]["units_late_share"] == pytest.approx(5 / 30)
    assert (got[2]["units_first"], got[2]["units_late"], got[2]["units_late_share"]) == (0, 7, None)


def test_group_shares_and_the_usual_share(spark):
    series = [
        (1, "E", 12, 30.0, 1.0), (1, "X", 12, 10.0, 1.0),
        (2, "E", 12, 50.0, 1.0), (2, "X", 12, 50.0, None),
        (3, "E", 12, 8.0, 2.0),
        (4, "E", 9, None, None),
    ]
    columns = "outlet_id long, product_group string, outlet_months int, units_annual double, revenue_annual double"
    got = {(r["outlet_id"], r["product_group"]): r for r in reports.outlet_group_share(spark.createDataFrame(series, columns)).collect()}
    assert len(got) == 5
    assert [got[k]["units_share"] for k in ((1, "E"), (2, "E"), (3, "E"), (1, "X"))] == [0.75, 0.5, 1.0, 0.25]
    assert got[1, "E"]["units_usual"] == 0.75 and got[2, "E"]["units_ratio"] == pytest.approx(2 / 3)
    assert got[2, "E"]["revenue_share"] is None and got[1, "X"]["revenue_usual"] == 0.5


def test_each_half_has_its_own_profile(spark):
    halves: dict[bool, list[int]] = {True: [], False: []}
    for outlet in range(1, 40):
        halves[hashlib.md5(str(outlet).encode()).hexdigest()[0] < "8"].append(outlet)
    # Half a sells evenly; half b sells twice as much in month 1.
    rows = [
        (outlet, "E", "23", month, 1, 2 if month == 1 and not in_a else 1, Decimal(1))
        for in_a, outlets in halves.items()
        for outlet in outlets[:3]
        for month in range(1, 13)
    ]
    columns = (
        "outlet_id long, product_group string, year string, month int, n_rows long, units long, revenue decimal(28,2)"
    )
    got = {r["month"]: r for r in reports.profile_stability(spark.createDataFrame(rows, columns)).collect()}
    assert len(got) == 12
    assert got[1]["units_index_a"] == pytest.approx(1) and got[1]["units_index_b"] == pytest.approx(24 / 13)
    assert got[2]["units_difference"] == pytest.approx(1 - 12 / 13) and got[2]["revenue_difference"] == pytest.approx(0)
    assert (got[1]["n_values_a"], got[1]["n_values_b"]) == (3, 3)


def test_the_reports_hold_their_laws_on_the_tables(spark, small_dir):
    late = queries.late_line_impact(spark, small_dir).selectExpr("sum(units_first + units_late) as n").first()["n"]
    assert late == queries.monthly_fact_build(spark, small_dir).selectExpr("sum(units) as n").first()["n"]
    shares = queries.outlet_group_share(spark, small_dir).groupBy("outlet_id").agg({"units_share": "sum"})
    assert all(r[1] is None or r[1] == pytest.approx(1) for r in shares.collect())
    sums = queries.profile_stability(spark, small_dir).groupBy("product_group").agg({"units_index_a": "sum"})
    assert all(r[1] is None or r[1] == pytest.approx(12) for r in sums.collect())


def learn_profile(rows: list[dict], measure: str) -> dict:
    """The profile by its definition: (group, month) to index, from monthly rows in memory."""
    series = defaultdict(list)
    for r in rows:
        series[r["outlet_id"], r["product_group"]].append(r)
    values = defaultdict(list)
    for (_, group), own in series.items():
        totals = [float(sum(r[m] for r in own)) for m in ("units", "revenue")]
        if len(own) == 12 and all(totals):
            for r in own:
                values[group, r["month"]].append(12 * float(r[measure]) / float(sum(x[measure] for x in own)))
    medians = {key: statistics.median(v) for key, v in values.items()}
    sums = defaultdict(float)
    for (group, _), value in medians.items():
        sums[group] += value
    return {key: 12 * value / sums[key[0]] for key, value in medians.items() if sums[key[0]]}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_influence_equals_learning_the_profile_again(spark, request, folder):
    fact = queries.monthly_fact_build(spark, request.getfixturevalue(folder))
    rows = [r.asDict() for r in fact.collect()]
    # One outlet with a group of its own, and one whose months repeat over two years.
    rows += [dict(rows[0], outlet_id=-1, product_group="alone", year="23", month=m, units=m, revenue=m) for m in range(1, 13)]
    rows += [
        dict(rows[0], outlet_id=-2, product_group="E", year=year, month=m, units=m * m, revenue=50 - m)
        for year in ("22", "23")
        for m in range(1, 7)
    ]
    rows = [dict(r, revenue=Decimal(r["revenue"])) for r in rows]
    found = reports.profile_influence(spark.createDataFrame(rows, fact.schema)).collect()
    entered = seasonality.panel_series(spark.createDataFrame(rows, fact.schema)).where("in_median")
    assert {r[:2] for r in found} == {r[:2] for r in entered.collect()} and len(found) > 10
    for measure in ("units", "revenue"):
        whole = learn_profile(rows, measure)
        for r in found:
            left = learn_profile([x for x in rows if x["outlet_id"] != r.outlet_id], measure)
            shifts = [abs(whole[key] - left[key]) for key in whole if key[0] == r.product_group and key in left]
            want = max(shifts) if shifts else None
            assert r[f"{measure}_shift"] == (want if want is None else pytest.approx(want, abs=2e-9))


def test_backtest_by_hand(spark):
    # Two outlets, one in each half, with made-up sales.
    ids = {reports_half(i): i for i in range(40)}
    flat = [(ids[True], "E", "23", m, 1, 10, Decimal(5)) for m in range(1, 13)]
    rising = [(ids[False], "E", "23", m, 1, m, Decimal(m)) for m in range(1, 13)]
    schema = "outlet_id long, product_group string, year string, month int, n_rows long, units long, revenue decimal(28,2)"
    found = {r.known_months: r for r in reports.estimate_backtest(spark.createDataFrame(flat + rising, schema)).collect()}
    assert sorted(found) == list(range(1, 12)) and {r.n_series for r in found.values()} == {2}
    for n, r in found.items():
        # The flat outlet is estimated with the rising profile, and the other way round.
        flat_error = abs(12 * 10 * n / sum(12 * m / 78 for m in range(1, n + 1)) - 120) / 120
        rising_error = abs(12 * sum(range(1, n + 1)) / n - 78) / 78
        assert r.units_error_median == pytest.approx((flat_error + rising_error) / 2)
        assert r.units_error_p90 == pytest.approx(max(flat_error, rising_error))


def reports_half(outlet: int) -> bool:
    return hashlib.md5(str(outlet).encode()).hexdigest()[0] < "8"
