"""Small made-up rows for odd inputs: quotes in CSV files, line breaks in codes, deadlines, database settings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kauri import schemas
from kauri.functions.codes import is_product_code, whole_number
from kauri.operators import models, quality, trends
from kauri.sources import jdbc

UTC = dt.timezone.utc


def test_codes_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("5\n",)], "code string").select(whole_number(F.col("code")), is_product_code(F.col("code"))).first()
    assert tuple(row) == (None, False)


def test_deadlines_are_whole_days_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        deadline = dt.datetime(2021, 2, 1, tzinfo=UTC) + dt.timedelta(days=90)
        rows = [(dt.date(2021, 1, 30), 1, deadline + dt.timedelta(minutes=m)) for m in (-30, 30)]
        clean = spark.createDataFrame(rows, "time_ref date, value int, received_at timestamp")
        assert quality.late_deliveries(clean).first().n_late == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_mix_counts_lines_and_high_chapters(spark):
    exports = spark.createDataFrame([("XA", "040110", 30), ("XA", "120", 10)], "country_code string, code string, value int").withColumn("value", F.col("value").cast("decimal(18,2)"))
    goods = spark.createDataFrame([(4, "Dairy"), (120, "New")], "Level_1 int, Level_1_desc string")
    assert models.mix_vectors(exports, goods).first().features.toArray().tolist() == [0.75, 0.25]


def test_quarter_gaps_scan_once(spark, small):
    clean = spark.createDataFrame([("XA", dt.date(2020, 3, 30)), ("XA", dt.date(2020, 12, 30)), ("XB", dt.date(2020, 3, 30))], "country_code string, time_ref date")
    assert sorted(map(tuple, trends.partner_quarter_gaps(clean).collect())) == [("XA", 2020, 2), ("XA", 2020, 3)]
    stored = spark.read.schema(schemas.TABLES["trade_records"]).parquet(f"{small}/trade_records.parquet")
    plan = trends.partner_quarter_gaps(stored.withColumn("time_ref", F.lit(dt.date(2020, 3, 30))))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_database_is_named_outside_local_mode(spark):
    assert jdbc.session_connection(spark).url == jdbc.EMBEDDED_URL
    assert jdbc.is_local("local[4]") and not jdbc.is_local("local-cluster[3,2,1024]") and not jdbc.is_local("yarn")
    spark.conf.set(jdbc.URL_SETTING, "jdbc:postgresql://db.example/trade")
    try:
        assert jdbc.session_connection(spark).url == "jdbc:postgresql://db.example/trade"
    finally:
        spark.conf.unset(jdbc.URL_SETTING)
