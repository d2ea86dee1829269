"""Small hand-made tables whose results are worked out by hand.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from kauri.operators import classes, cleaning, exports, quality, summaries, trends
from kauri.schemas import COUNTRY_CLASSES, GOODS_CLASSES, RAW_TRADE, SERVICE_CLASSES

AT = dt.datetime(2021, 6, 1, 12, 0, 0)

TRADE = [
    (202003, "Exports", "401", "CN", "Goods", "100"),
    (202003, "Exports", "4403", "CN", "Goods", "50"),
    (202003, "Imports", "8703", "AU", "Goods", "40"),
    (202006, "Exports", "401", "CN", "Goods", "150"),
    (202006, "Exports", "2204", "AU", "Goods", "30"),
    (202006, "Imports", "A1204", "AU", "Services", "20"),
    (202009, "Exports", "4403", "CN", "Goods", "90"),
    (202009, "Exports", "2204", "AU", "Goods", "70"),
    (202009, "Exports", "2204", "AU", "Goods", "70"),
    (202012, "Exports", "4403", "CN", "Goods", "90"),
    (202103, "Exports", "401", "CN", "Goods", "60"),
    (202103, "Exports", "4403", "CN", "Goods", "60"),
    (202103, "Exports", "00", "AU", "Goods", "200"),
    (202103, "Exports", "2204", "AU", "Goods", "10"),
    (202003, "Exports", "401", "NA", "Goods", None),
    (202006, "Exports", "7601", "US", "Goods", "25"),
    (202003, "Exports", "00", "TOT", "Goods", "999"),
    (202003, "Exports", "00", "TOT (BoP basis)", "Goods", "999"),
    (202003, "Exports", "00", "TOT (OMT FOB)", "Goods", "999"),
    (202003, "Imports", "00", "TOT (OMT CIF)", "Goods", "999"),
    (202003, "Imports", "00", "TOT (OMT VFD)", "Goods", "999"),
    (202003, "Exports", "401", None, "Goods", "999"),
]

GOODS = [
    (4, "Dairy", None, None),
    (4, "Dairy", None, None),
    (22, "Beverages", None, None),
    (44, "Wood", None, None),
    (76, "Metals", None, None),
    (78, "Metals", None, None),
    (87, "Vehicles", None, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(t, a, c, cc, p, None if v is None else D(v), AT) for t, a, c, cc, p, v in TRADE]
    return spark.createDataFrame(rows, RAW_TRADE)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_trade(raw)


@pytest.fixture(scope="module")
def goods(spark):
    return spark.createDataFrame(GOODS, GOODS_CLASSES)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cleaning_keeps_sixteen_rows(clean):
    assert clean.count() == 16


def test_pair_trend_fanout(clean):
    got = _rows(
        trends.pair_trend_fanout(clean),
        "year", "month", "total_a", "total_b", "prev_a", "prev_b", "diff_a", "diff_b", "trend_a", "trend_b",
    )
    assert got == [
        (2020, 6, 300, 50, 150, 80, 150, -30, "Increase", "Decrease"),
        (2020, 9, 180, 140, 300, 50, -120, 90, "Decrease", "Increase"),
        (2021, 3, 240, 420, 180, 140, 60, 280, "Increase", "Increase"),
    ]


def test_top_partner_trend(clean):
    got = _rows(
        trends.top_partner_trend(clean),
        "country_code", "year", "quarter", "total_value", "prev_value", "difference", "trend",
    )
    assert got == [
        ("AU", 2020, 2, 50, 40, 10, "Increase"),
        ("AU", 2020, 3, 140, 50, 90, "Increase"),
        ("AU", 2021, 1, 210, 140, 70, "Increase"),
        ("CN", 2020, 2, 150, 150, 0, "Decrease"),
        ("CN", 2020, 3, 90, 150, -60, "Decrease"),
        ("CN", 2020, 4, 90, 90, 0, "Decrease"),
        ("CN", 2021, 1, 120, 90, 30, "Increase"),
    ]


def test_export_deviation_with_percent(clean, goods):
    task2 = exports.export_deviation_pct(exports.deviation_task(cleaning.goods_exports(clean), goods))
    got = _rows(
        task2, "year", "country_code", "code", "value", "mean_value", "goods_category", "deviation", "deviation_pct"
    )
    assert got == [
        (2020, "AU", "22", D("70.00"), 45.0, "Beverages", 25.0, 55.56),
        (2020, "CN", "4", D("150.00"), 103.33, "Dairy", 46.67, 45.17),
        (2021, "CN", "4", D("60.00"), 103.33, "Dairy", -43.33, -41.93),
        (2021, "CN", "44", D("60.00"), 72.5, "Wood", -12.5, -17.24),
    ]


def test_best_selling_goods(clean):
    got = _rows(exports.best_selling_goods(cleaning.goods_exports(clean)), "year", "country_code", "code", "total_value")
    assert got == [
        (2020, "AU", "22", 170),
        (2020, "CN", "4", 250),
        (2020, "US", "76", 25),
        (2021, "AU", "22", 10),
        (2021, "CN", "4", 60),
        (2021, "CN", "44", 60),
    ]


def test_zero_code_winner_leaves_no_runner_up(clean):
    winners = exports.largest_export_rows(cleaning.goods_exports(clean))
    assert not [r for r in winners.collect() if r.country_code == "AU" and r.year == 2021]


def test_period_edge_cases(spark):
    rows = [(p, "Exports", "401", "CN", "Goods", D("1"), AT) for p in (202003, 202002, 202013, None, 20201, 202000)]
    got = [r.time_ref for r in cleaning.parse_period(spark.createDataFrame(rows, RAW_TRADE)).collect()]
    assert got == [dt.date(2020, 3, 30), None, None, None, None, None]


def test_roll_up_edge_cases(spark):
    codes = ["0401", "401", "44", "44031", " 04", "A12", None]
    rows = [(202003, "Exports", c, "CN", "Goods", D("1"), AT) for c in codes]
    rows.append((202003, "Exports", "A1204", "CN", "Services", D("1"), AT))
    got = [r.code for r in cleaning.roll_up_codes(spark.createDataFrame(rows, RAW_TRADE)).collect()]
    assert got == ["04", "4", "44", "44031", " ", "A", None, "A1204"]


def test_subtotal_match_is_exact(spark):
    labels = ["TOT", "TOT (other)", "TO", " TOT", "tot", None, "NA"]
    rows = [(202003, "Exports", "401", c, "Goods", D("1"), AT) for c in labels]
    got = [r.country_code for r in cleaning.drop_totals(spark.createDataFrame(rows, RAW_TRADE)).collect()]
    assert got == ["TOT (other)", "TO", " TOT", "tot", "NA"]


def test_whole_dollar_text_rounds_half_even(spark):
    from pyspark.sql import functions as F

    from kauri.functions import whole_dollars_text

    df = spark.createDataFrame([(D("2.50"),), (D("3.50"),), (D("-2.50"),), (D("-0.40"),), (D("1234567.50"),)], "x DECIMAL(38,2)")
    got = [r.t for r in df.select(whole_dollars_text(F.col("x")).alias("t")).collect()]
    assert got == ["2", "4", "-2", "0", "1,234,568"]


def test_half_up_division_is_exact(spark):
    from pyspark.sql import functions as F

    from kauri.functions import divide_half_up

    df = spark.createDataFrame(
        [(5, 2), (-5, 2), (7, 3), (1_000_001, 2_000_000), (999_999, 2_000_000), (5, -2), (1, 0)], "n LONG, d LONG"
    )
    got = [r.q for r in df.select(divide_half_up(F.col("n"), F.col("d")).alias("q")).collect()]
    assert [None if q is None else int(q) for q in got] == [3, -3, 2, 1, 0, -3, None]


def test_product_code_test_holds_for_long_numbers(spark):
    from pyspark.sql import functions as F

    from kauri.functions import is_product_code

    codes = ["04", " 4 ", "+4", "-0", "00", "0", "X1", "0401.0", "44-03", None, "9" * 45, "0" * 45, ""]
    df = spark.createDataFrame([(c,) for c in codes], "code STRING")
    got = [r.ok for r in df.select(is_product_code(F.col("code")).alias("ok")).collect()]
    assert got == [True, True, True, False, False, False, False, False, False, False, True, False, False]


def test_year_over_year_change(clean):
    got = _rows(
        trends.year_over_year_change(clean),
        "country_code", "account", "year", "total_value", "prev_value", "difference", "pct_change", "trend",
    )
    assert got == [
        ("AU", "Exports", 2020, 170, None, None, None, None), ("AU", "Exports", 2021, 210, 170, 40, 23.53, "Increase"),
        ("AU", "Imports", 2020, 60, None, None, None, None),
        ("CN", "Exports", 2020, 480, None, None, None, None), ("CN", "Exports", 2021, 120, 480, -360, -75.0, "Decrease"),
        ("NA", "Exports", 2020, None, None, None, None, None), ("US", "Exports", 2020, 25, None, None, None, None),
    ]


def test_calendar_quarter_trend_keeps_quarters_after_a_gap(clean):
    got = _rows(trends.calendar_quarter_trend(clean), "country_code", "year", "quarter", "total_value", "prev_value", "difference", "trend")
    assert got == [
        ("AU", 2020, 1, 40, None, None, None), ("AU", 2020, 2, 50, 40, 10, "Increase"), ("AU", 2020, 3, 140, 50, 90, "Increase"),
        ("AU", 2021, 1, 210, None, None, None), ("CN", 2020, 1, 150, None, None, None), ("CN", 2020, 2, 150, 150, 0, "Decrease"),
        ("CN", 2020, 3, 90, 150, -60, "Decrease"), ("CN", 2020, 4, 90, 90, 0, "Decrease"), ("CN", 2021, 1, 120, 90, 30, "Increase"),
        ("NA", 2020, 1, None, None, None, None), ("US", 2020, 2, 25, None, None, None),
    ]


def test_quarter_gaps_and_slopes(clean):
    assert _rows(trends.partner_quarter_gaps(clean), "country_code", "year", "quarter") == [("AU", 2020, 4)]
    slopes = {r.country_code: (r.n_quarters, r.mean_value, r.slope) for r in trends.partner_trend_slope(clean).collect()}
    assert slopes["CN"] == (5, 120.0, pytest.approx(-12.0)) and slopes["AU"] == (4, 110.0, pytest.approx(400 / 8.75))
    assert slopes["US"] == (1, 25.0, None) and "NA" not in slopes


def test_category_reports(clean, goods):
    exported = cleaning.goods_exports(clean)
    assert _rows(classes.goods_category_exports(exported, goods), "year", "goods_category", "total_value", "n_rows") == [
        (2020, "Beverages", 170, 3), (2020, "Dairy", 250, 2), (2020, "Metals", 25, 1), (2020, "Wood", 230, 3),
        (2021, "Beverages", 10, 1), (2021, "Dairy", 60, 1), (2021, "Wood", 60, 1),
    ]
    assert _rows(summaries.partner_category_mix(exported, goods), "country_code", "year", "goods_category", "total_value", "share") == [
        ("AU", 2020, "Beverages", 170, 1.0), ("AU", 2021, "Beverages", 10, 1.0), ("CN", 2020, "Dairy", 250, 250 / 480),
        ("CN", 2020, "Wood", 230, 230 / 480), ("CN", 2021, "Dairy", 60, 0.5), ("CN", 2021, "Wood", 60, 0.5), ("US", 2020, "Metals", 25, 1.0),
    ]


def test_delivered_subtotals_meet_the_partners_rows(raw):
    got = {r.subtotal_label: (r.account, r.code, r.subtotal_value, r.partner_value, r.difference) for r in summaries.reconcile_subtotals(raw).collect()}
    assert len(got) == 5 and got["TOT"] == ("Exports", "00", 999, 0, 999)


def test_summary_levels_add_up(clean):
    rows = summaries.trade_summary(clean).collect()
    top = {r.year: (r.total_value, r.n_rows, r.n_partners) for r in rows if r.all_accounts and r.all_product_types and r.all_partners}
    assert top == {2020: (735, 12, 4), 2021: (330, 4, 2)}
    levels = {}
    for r in rows:
        key = (r.year, r.all_accounts, r.all_product_types, r.all_partners)
        levels[key] = levels.get(key, 0) + r.n_rows
    assert len(levels) == 16 and all(n == top[key[0]][1] for key, n in levels.items())


def test_late_rows_can_overturn_a_first_trend(spark):
    day = lambda *ymd: dt.datetime(*ymd, tzinfo=dt.timezone.utc)
    rows = [  # made up: the first quarter grows after the second was reported
        (dt.date(2021, 3, 30), "XA", D("10"), day(2021, 5, 1)), (dt.date(2021, 6, 30), "XA", D("20"), day(2021, 8, 1)),
        (dt.date(2021, 3, 30), "XA", D("50"), day(2022, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "time_ref date, country_code string, value decimal(18,2), received_at timestamp")
    assert [tuple(r) for r in summaries.trend_revisions(df).orderBy("quarter").collect()] == [
        ("XA", 2021, 1, None, None, None, None, None), ("XA", 2021, 2, 10, "Increase", -40, "Decrease", True),
    ]


@pytest.fixture(scope="module")
def countries(spark):
    return spark.createDataFrame([("CN", "China"), ("AU", "Australia")], COUNTRY_CLASSES)


@pytest.fixture(scope="module")
def services(spark):
    return spark.createDataFrame([("A", "Services"), ("A12", "Transport"), ("A1204", "Air freight")], SERVICE_CLASSES)


def test_every_record_is_labelled_once(clean, goods, countries, services):
    rows = classes.labeled_trade(clean, goods, countries, services).collect()
    assert len(rows) == 16
    labels = {(r.country_code, r.country_label, r.goods_category, r.service_label) for r in rows}
    assert labels == {
        ("CN", "China", "Dairy", None),
        ("CN", "China", "Wood", None),
        ("AU", "Australia", "Vehicles", None),
        ("AU", "Australia", "Beverages", None),
        ("AU", "Australia", None, None),
        ("AU", "Australia", None, "Air freight"),
        ("NA", None, "Dairy", None),
        ("US", None, "Metals", None),
    }


def test_unclassified_codes_carry_their_rows_and_value(clean, goods, countries, services):
    few_goods, few_services = goods.where("Level_1 <> 22"), services.where("code <> 'A1204'")
    rows = classes.unclassified_trade(clean, few_goods, countries, few_services).collect()
    assert {tuple(r) for r in rows} == {
        ("unknown_country", "NA", 1, None),
        ("unknown_country", "US", 1, D("25.00")),
        ("unknown_goods", "22", 4, D("180.00")),
        ("unknown_service", "A1204", 1, D("20.00")),
    }


def test_services_stand_below_their_longest_prefix(clean, services):
    rows = classes.services_by_class(clean, services).collect()
    assert [tuple(r) for r in rows] == [("A1204", 2020, "Imports", "Air freight", 3, "A12", D("20.00"), 1)]


def test_one_value_far_from_its_codes_mean_is_an_outlier(spark):
    """Fifteen values of 10 and one of 26: mean 11, squared deviations 15 + 225 over 15, so 4 from the mean is one deviation."""
    values = [("4403", 10)] * 15 + [("4403", 26), ("2204", 1), ("2204", 1000), ("401", 5), ("401", 5), ("7601", 9)]
    raw = spark.createDataFrame([(202003, "Exports", code, "CN", "Goods", D(v), AT) for code, v in values], RAW_TRADE)
    found = exports.export_value_outliers(cleaning.goods_exports(cleaning.clean_trade(raw))).collect()
    assert [(r.value, r.mean_value, r.stddev_value, r.z_score) for r in found] == [(D("26.00"), 11.0, pytest.approx(4.0), pytest.approx(3.75))]


def test_records_are_kept_or_set_aside_with_every_reason(spark, raw):
    broken = spark.createDataFrame([(202013, "Re-exports", None, None, "Other", None, AT)], RAW_TRADE)
    valid, rejected = quality.split_valid(raw.unionByName(broken))
    assert valid.count() == 15
    reasons = sorted(tuple(r.reasons) for r in rejected.collect())
    everything = ("no_partner", "bad_period", "no_value", "bad_flow", "bad_product", "no_code")
    assert reasons == sorted([("subtotal",)] * 5 + [("no_partner",), ("no_value",), everything])
