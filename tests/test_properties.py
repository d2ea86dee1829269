"""Laws: row order and partitioning never change a result, and merged parts equal the whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kauri.operators import cleaning, exports, trends
from kauri.sources.tables import read_table


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_pair_sums_merge_like_the_whole(spark, odd):
    clean = cleaning.clean_trade(read_table(spark, odd, "trade_records"))
    early, late = clean.where(F.col("received_at") < "2019-01-01"), clean.where(F.col("received_at") >= "2019-01-01")
    merged = trends.pair_totals_from_sums(trends.merge_pair_sums(trends.pair_sums(early), trends.pair_sums(late)))
    assert _bag(merged) == _bag(trends.pair_totals_fanout(clean))


def test_winners_and_means_merge_like_the_whole(spark, odd):
    goods = read_table(spark, odd, "goods_classes")
    ge = cleaning.goods_exports(cleaning.clean_trade(read_table(spark, odd, "trade_records")))
    parts = [ge.where(F.col("received_at") < "2018-01-01"), ge.where(F.col("received_at") >= "2018-01-01")]
    winners = exports.export_winners(parts[0]).unionByName(exports.export_winners(parts[1]))
    sums = exports.merge_code_sums(*[exports.code_sums(p) for p in parts])
    merged = exports.deviation_from_parts(exports.export_winners(winners), exports.means_from_sums(sums), goods)
    assert _bag(merged) == _bag(exports.deviation_task(ge, goods))


def test_quarantine_and_valid_rows_partition_the_input(spark, odd):
    from kauri.operators import quality

    raw = read_table(spark, odd, "trade_records")
    valid, rejected = quality.split_valid(raw)
    assert valid.count() + rejected.count() == raw.count()
    assert rejected.where(F.size("reasons") == 0).count() == 0


def test_half_up_division_matches_decimal_rounding(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from kauri.functions import divide_half_up

    pairs = st.lists(
        st.tuples(st.integers(-10**15, 10**15), st.integers(-10**7, 10**7).filter(lambda d: d != 0)),
        min_size=50,
        max_size=200,
    )

    @settings(max_examples=5, deadline=None)
    @given(pairs)
    def check(rows):
        df = spark.createDataFrame(rows, "n LONG, d LONG")
        got = [int(r.q) for r in df.select(divide_half_up(F.col("n"), F.col("d")).alias("q")).collect()]
        want = [int((Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for n, d in rows]
        assert got == want

    check()


def test_whole_dollar_text_and_period_dates_match_python(spark):
    import datetime as dt
    from decimal import ROUND_HALF_EVEN, Decimal

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from kauri.functions import period_to_date, whole_dollars_text

    cents = st.lists(st.integers(-10**14, 10**14), min_size=50, max_size=200)
    periods = st.lists(st.one_of(st.integers(-999999, 9999999), st.integers(199001, 203012)), min_size=50, max_size=200)

    def expected_date(p):
        if not 100000 <= p <= 999999:
            return None
        year, month = divmod(p, 100)
        return dt.date(year, month, 30) if 1 <= month <= 12 and month != 2 else None

    @settings(max_examples=5, deadline=None)
    @given(cents, periods)
    def check(amounts, stamps):
        money = spark.createDataFrame([(Decimal(c) / 100,) for c in amounts], "x DECIMAL(38,2)")
        got = [r.t for r in money.select(whole_dollars_text(F.col("x")).alias("t")).collect()]
        want = []
        for c in amounts:
            whole = int((Decimal(c) / 100).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
            want.append(f"{whole:,}")
        assert got == want
        dates = spark.createDataFrame([(p,) for p in stamps], "p INT")
        got_dates = [r.d for r in dates.select(period_to_date(F.col("p")).alias("d")).collect()]
        assert got_dates == [expected_date(p) for p in stamps]

    check()
