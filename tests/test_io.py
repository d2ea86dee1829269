"""Round trips through Parquet versions and the database, and the full refresh."""

from __future__ import annotations
from kauri.plans import cleaning, exports, refresh, trends
from kauri.session import new_run_dir
from kauri.sources import jdbc
from tests.sql_check import assert_same


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_parquet_archive_reads_back_cleaned_rows(spark, odd):
    back = refresh.parquet_archive(spark, odd)
    assert_same(back, odd, cleaning.CLEANED_TRADE_RESULT_SQL)


def test_partitioned_archive_keeps_text_partition_values(spark, odd):
    back = refresh.parquet_archive(spark, odd, partition_by=["account"])
    assert_same(back, odd, cleaning.CLEANED_TRADE_RESULT_SQL)


def test_single_file_dimensions(spark, small):
    out = {r.table_name: r for r in refresh.parquet_single_file_dims(spark, small).collect()}
    assert set(out) == {"cleaned_goods", "cleaned_countries", "cleaned_services"}
    assert all(r.n_files == 1 for r in out.values())
    assert out["cleaned_goods"].n_rows == spark.read.parquet(f"{small}/goods_classes.parquet").count()


def test_jdbc_stage_reload_round_trip(spark, odd):
    back = refresh.jdbc_stage_reload(spark, odd)
    assert_same(back, odd, cleaning.CLEANED_TRADE_RESULT_SQL)
    conn = jdbc.session_connection(spark)
    goods = jdbc.read_table(spark, conn, "cleaned_goods")
    assert_same(goods.select("code", "goods_category", "Level_2", "Level_2_desc"), odd, cleaning.CLEAN_GOODS_SQL)


def test_jdbc_partitioned_read_loses_and_repeats_nothing(spark, odd):
    back = refresh.jdbc_partitioned_read(spark, odd)
    assert back.rdd.getNumPartitions() == 8
    assert_same(back, odd, cleaning.CLEANED_TRADE_RESULT_SQL)
    conn = jdbc.session_connection(spark)
    narrow = jdbc.read_table(
        spark, conn, "cleaned_data", split_column="time_ref",
        lower_bound="2019-01-01", upper_bound="2019-06-30", num_partitions=3,
    )
    assert narrow.count() == back.count()


def test_jdbc_publish_results_counts(spark, small):
    out = {r.table_name: r.n_rows for r in refresh.jdbc_publish_results(spark, small).collect()}
    assert out["task1"] == trends.trend_rows(spark, small).count()
    assert out["task2"] == exports.deviation_rows(spark, small).count()


def test_task_results_read_back_numeric(spark, small):
    task1 = refresh.trend_task(spark, small, display=False)
    assert_same(task1, small, trends.TREND_TASK_SQL)
    task2 = refresh.deviation_task(spark, small, display=False)
    assert_same(task2, small, exports.DEVIATION_TASK_SQL)


def test_partitioned_ingest_stages_exact_rows(spark, odd):
    root = new_run_dir(spark, "ingest-partitioned")
    conn = jdbc.session_connection(spark)
    refresh.ingest(spark, odd, root, conn, partition_by=["account"])
    staged = jdbc.read_table(spark, conn, "cleaned_data", schema=refresh.CLEANED_SCHEMAS["cleaned_data"])
    assert_same(staged, odd, cleaning.CLEANED_TRADE_RESULT_SQL)
