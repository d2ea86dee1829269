"""Physical plans: no Python on the row path, no row pairing, filters and columns pushed into scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from kauri.plans import classes, cleaning, exports, partners, trends
from tests.test_sql_statements import CASES

PYTHON_OR_PAIRS = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(CASES))
def test_no_python_and_no_pairing(spark, small, name):
    job, _ = CASES[name]
    text = plan_text(job(spark, small))
    for marker in PYTHON_OR_PAIRS:
        assert marker not in text, (name, marker)


def test_fanout_totals_join_nothing(spark, small):
    assert "Join" not in plan_text(trends.pair_totals_fanout(spark, small))


def test_partner_filter_and_columns_reach_the_scan(spark, small):
    text = plan_text(partners.partner_totals(spark, small))
    assert "PushedFilters: [IsNotNull(country_code), Not(In(country_code" in text
    assert "ReadSchema: struct<country_code:string,value:decimal(18,2)>" in text


def test_flow_filter_reaches_the_scan(spark, small):
    text = plan_text(cleaning.goods_exports(spark, small))
    assert "EqualTo(account,Exports)" in text and "EqualTo(product_type,Goods)" in text


def test_winners_are_limited_before_the_shuffle(spark, small):
    text = plan_text(exports.largest_export_rows(spark, small))
    partial = text.index("WindowGroupLimit")
    assert "Partial" in text[partial:] and text.count("Exchange") >= 1


def test_top_partner_trend_scans_once(spark, small):
    scans = re.findall(r"^\(\d+\) Scan parquet", plan_text(trends.top_partner_trend(spark, small)), re.M)
    assert len(scans) == 1


def test_labels_are_broadcast(spark, small):
    text = plan_text(classes.labeled_trade(spark, small))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", text, re.M)) == 3 and "SortMergeJoin" not in text
