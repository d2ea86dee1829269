"""Every report that SQL can state exactly, checked against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from kauri.plans import classes, cleaning, exports, markets, models, partners, summaries, trends
from tests.sql_check import assert_same

CASES = {
    "parse_period": (cleaning.parse_period, cleaning.PARSE_PERIOD_SQL),
    "drop_totals": (cleaning.drop_totals, cleaning.DROP_TOTALS_SQL),
    "roll_up_codes": (cleaning.roll_up_codes, cleaning.ROLL_UP_CODES_SQL),
    "clean_goods": (cleaning.clean_goods, cleaning.CLEAN_GOODS_SQL),
    "cleaned_trade": (cleaning.cleaned_trade, cleaning.CLEANED_TRADE_RESULT_SQL),
    "goods_exports": (cleaning.goods_exports, cleaning.GOODS_EXPORTS_RESULT_SQL),
    "dedupe_trade_records": (cleaning.dedupe_trade_records, cleaning.DEDUPE_TRADE_RECORDS_SQL),
    "repeated_rows_report": (cleaning.repeated_rows_report, cleaning.REPEATED_ROWS_REPORT_SQL),
    "profile_table": (cleaning.profile_table, cleaning.PROFILE_TABLE_SQL),
    "validate_and_quarantine": (cleaning.validate_and_quarantine, cleaning.VALIDATE_AND_QUARANTINE_SQL),
    "late_deliveries": (cleaning.late_deliveries, cleaning.LATE_DELIVERIES_SQL),
    "partner_totals": (partners.partner_totals, partners.PARTNER_TOTALS_SQL),
    "top_partners": (partners.top_partners, partners.TOP_PARTNERS_SQL),
    "top_partners_by_count": (partners.top_partners_by_count, partners.TOP_PARTNERS_BY_COUNT_SQL),
    "top_partners_per_year": (partners.top_partners_per_year, partners.TOP_PARTNERS_PER_YEAR_SQL),
    "partner_share_of_trade": (partners.partner_share_of_trade, partners.PARTNER_SHARE_OF_TRADE_SQL),
    "trade_balance": (partners.trade_balance, partners.TRADE_BALANCE_SQL),
    "partner_balance_trend": (partners.partner_balance_trend, partners.PARTNER_BALANCE_TREND_SQL),
    "export_concentration": (partners.export_concentration, partners.EXPORT_CONCENTRATION_SQL),
    "goods_heading_exports": (exports.goods_heading_exports, exports.GOODS_HEADING_EXPORTS_SQL),
    "period_change": (trends.period_change, trends.PERIOD_CHANGE_SQL),
    "partner_trend_all": (trends.partner_trend_all, trends.PARTNER_TREND_ALL_SQL),
    "top_partner_trend": (trends.top_partner_trend, trends.TOP_PARTNER_TREND_SQL),
    "calendar_quarter_trend": (trends.calendar_quarter_trend, trends.CALENDAR_QUARTER_TREND_SQL),
    "year_over_year_change": (trends.year_over_year_change, trends.YEAR_OVER_YEAR_CHANGE_SQL),
    "pair_totals_fanout": (trends.pair_totals_fanout, trends.PAIR_TOTALS_FANOUT_SQL),
    "trend_rows": (trends.trend_rows, trends.TREND_TASK_SQL),
    "format_measures": (trends.format_measures, trends.FORMAT_MEASURES_SQL),
    "partner_quarter_gaps": (trends.partner_quarter_gaps, trends.PARTNER_QUARTER_GAPS_SQL),
    "partner_trend_slope": (trends.partner_trend_slope, trends.PARTNER_TREND_SLOPE_SQL),
    "export_row_max": (exports.export_row_max, exports.EXPORT_ROW_MAX_SQL),
    "largest_export_rows": (exports.largest_export_rows, exports.LARGEST_EXPORT_ROWS_SQL),
    "category_codes": (exports.category_codes, exports.CATEGORY_CODES_SQL),
    "category_baseline": (exports.category_baseline, exports.CATEGORY_BASELINE_SQL),
    "deviation_rows": (exports.deviation_rows, exports.DEVIATION_TASK_SQL),
    "export_deviation_pct": (exports.export_deviation_pct, exports.EXPORT_DEVIATION_PCT_SQL),
    "best_selling_goods": (exports.best_selling_goods, exports.BEST_SELLING_GOODS_SQL),
    "top_k_goods_per_partner": (exports.top_k_goods_per_partner, exports.TOP_K_GOODS_PER_PARTNER_SQL),
    "export_row_deviation": (exports.export_row_deviation, exports.EXPORT_ROW_DEVIATION_SQL),
    "export_value_outliers": (exports.export_value_outliers, exports.EXPORT_VALUE_OUTLIERS_SQL),
    "goods_category_exports": (exports.goods_category_exports, exports.GOODS_CATEGORY_EXPORTS_SQL),
    "labeled_trade": (classes.labeled_trade, classes.LABELED_TRADE_SQL),
    "unclassified_trade": (classes.unclassified_trade, classes.UNCLASSIFIED_TRADE_SQL),
    "services_by_class": (classes.services_by_class, classes.SERVICES_BY_CLASS_SQL),
    "repair_trade_records": (markets.repair_trade_records, markets.REPAIR_TRADE_RECORDS_SQL),
    "export_spells": (markets.export_spells, markets.EXPORT_SPELLS_SQL),
    "seasonally_adjusted_trend": (markets.seasonally_adjusted_trend, markets.SEASONALLY_ADJUSTED_TREND_SQL),
    "partner_fact_sheets": (markets.partner_fact_sheets, markets.PARTNER_FACT_SHEETS_SQL),
    "trade_still_to_arrive": (models.trade_still_to_arrive, models.TRADE_STILL_TO_ARRIVE_SQL),
    "trade_summary": (summaries.trade_summary, summaries.TRADE_SUMMARY_SQL),
    "reconcile_subtotals": (summaries.reconcile_subtotals, summaries.RECONCILE_SUBTOTALS_SQL),
    "partner_category_mix": (summaries.partner_category_mix, summaries.PARTNER_CATEGORY_MIX_SQL),
    "trend_revisions": (summaries.trend_revisions, summaries.TREND_REVISIONS_SQL),
    "services_trend_by_level": (classes.services_trend_by_level, classes.SERVICES_TREND_BY_LEVEL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_small(spark, small, name):
    job, sql = CASES[name]
    assert_same(job(spark, small), small, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)


def test_report_order_matches_sql(spark, small):
    assert_same(
        exports.export_deviation_report(spark, small), small, exports.EXPORT_DEVIATION_REPORT_SQL, ordered=True
    )
