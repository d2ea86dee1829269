"""The refresh jobs: ingest, archive, stage, analyse and publish.

A refresh reads the four sources with declared schemas, cleans the trade
records, archives them as Parquet, writes each classification as a single
Parquet file, stages the four cleaned tables in the database, computes both
tasks from the staged tables and publishes them. Parquet outputs are new
versions under a published root (see :mod:`kauri.sources.published`);
database tables are replaced. Every step is a Spark job over the whole input,
and a run that stops part-way leaves the previous outputs current, so a rerun
rebuilds everything.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from kauri import schemas
from kauri.operators import cleaning, exports as ex, partners, trends
from kauri.operators.task_state import state_of, tasks_of
from kauri.plans.common import CLEANED_TRADE_SQL
from kauri.plans.csv_ingest import read_tables_csv
from kauri.plans.exports import DEVIATION_TASK_SQL
from kauri.plans.trends import TREND_TASK_SQL
from kauri.session import shared_dir
from kauri.sources import jdbc, published
from kauri.sources.parquet import data_files, read_archive
from kauri.sources.tables import Tables, read_tables

CLEANED_TABLES = ("cleaned_data", "cleaned_goods", "cleaned_countries", "cleaned_services")
TASKS = ("task1", "task2")
DIMENSIONS = ("cleaned_goods", "cleaned_countries", "cleaned_services")
CLEANED_SCHEMAS = {
    "cleaned_data": schemas.CLEAN_TRADE,
    "cleaned_goods": schemas.CLEAN_GOODS,
    "cleaned_countries": schemas.COUNTRY_CLASSES,
    "cleaned_services": schemas.SERVICE_CLASSES,
}


def published_root(spark: SparkSession) -> str:
    """Where refreshes publish their Parquet outputs: a fixed folder in the shared folder."""
    return f"{shared_dir(spark)}/kauri/published"


def archive_root(spark: SparkSession) -> str:
    """Where tables are archived without a refresh: another fixed folder, so that a refresh's tables stay in step."""
    return f"{shared_dir(spark)}/kauri/archive"


def cleaned_tables(spark: SparkSession, source: str | Tables) -> dict[str, DataFrame]:
    """The four cleaned tables, by their staged names, from a table folder or from tables read otherwise."""
    t = source if isinstance(source, Tables) else read_tables(spark, source)
    return {
        "cleaned_data": cleaning.clean_trade(t.trade_records),
        "cleaned_goods": cleaning.clean_goods(t.goods_classes),
        "cleaned_countries": t.country_classes,
        "cleaned_services": t.service_classes,
    }


def ingest(
    spark: SparkSession,
    source: str | Tables,
    root: str,
    conn: jdbc.Connection | None,
    partition_by: Sequence[str] = (),
) -> dict[str, int]:
    """Clean, archive and stage; returns the row count of each cleaned table.

    The cleaned trade records become a Parquet archive (optionally partitioned),
    each classification one Parquet file. With a connection, the archived
    tables are then staged in the database, each replacing its table; staging
    reads the archive, so the sources are cleaned only once.
    """
    counts = published.publish(
        spark,
        root,
        cleaned_tables(spark, source),
        single_file=DIMENSIONS,
        partition_by={"cleaned_data": partition_by},
    )
    if conn is not None:
        paths = published.current_paths(spark, root)

        def stage(name: str) -> None:
            stored = read_archive(spark, paths[name], CLEANED_SCHEMAS[name])
            jdbc.write_table(stored, conn, name)

        # Each table goes over its own connections; the four loads run side by side.
        with ThreadPoolExecutor(max_workers=len(CLEANED_TABLES)) as pool:
            list(pool.map(stage, CLEANED_TABLES))
    return counts


def staged_trade(spark: SparkSession, conn: jdbc.Connection, num_partitions: int | None = None) -> DataFrame:
    """The staged cleaned trade records, read back in parallel ranges of the period.

    The ranges split the table's own period span, which the database reports;
    rows with no period are read with the first range. Their number is the session's
    ``spark.kauri.jdbc.ranges`` unless given.
    """
    if num_partitions is None:
        num_partitions = int(spark.conf.get(jdbc.RANGES_SETTING, str(jdbc.DEFAULT_RANGES)))
    lower, upper = jdbc.column_bounds(spark, conn, "cleaned_data", "time_ref")
    if lower is None:
        return jdbc.read_table(spark, conn, "cleaned_data", schema=schemas.CLEAN_TRADE)
    return jdbc.read_table(
        spark,
        conn,
        "cleaned_data",
        schema=schemas.CLEAN_TRADE,
        split_column="time_ref",
        lower_bound=lower.isoformat(),
        upper_bound=upper.isoformat(),
        num_partitions=num_partitions,
    )


def ingest_and_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the four sources, archive and stage them; returns the cleaned trade records.

    The rows are read back from the new archive, so the result is what was stored.
    """
    root = published_root(spark)
    ingest(spark, folder, root, jdbc.session_connection(spark))
    return published.read_published(spark, root, "cleaned_data", schemas.CLEAN_TRADE)


def raw_goods(clean_goods: DataFrame) -> DataFrame:
    """The cleaned goods classification with its chapter columns named as delivered."""
    return clean_goods.withColumnsRenamed({"code": "Level_1", "goods_category": "Level_1_desc"})


def trend_task(spark: SparkSession, folder: str, display: bool = True) -> DataFrame:
    """Task 1 with fan-out totals, published to the database table ``task1``.

    Shows the top two partners and a formatted copy; returns the published rows.
    """
    conn = jdbc.session_connection(spark)
    clean = cleaning.clean_trade(read_tables(spark, folder).trade_records)
    rows = trends.pair_trend_fanout(clean, "CN", "AU")
    jdbc.write_table(rows, conn, "task1")
    published_rows = jdbc.read_table(spark, conn, "task1", schema=rows.schema)
    if display:
        partners.top_partners(clean, 2).show()
        trends.format_measures(published_rows).show()
    return published_rows


def deviation_task(spark: SparkSession, folder: str, display: bool = True) -> DataFrame:
    """Task 2 by largest single row, published to the database table ``task2``.

    Shows the report in year order; returns the published rows.
    """
    conn = jdbc.session_connection(spark)
    t = read_tables(spark, folder)
    rows = ex.deviation_task(cleaning.goods_exports(cleaning.clean_trade(t.trade_records)), t.goods_classes)
    jdbc.write_table(rows, conn, "task2")
    published_rows = jdbc.read_table(spark, conn, "task2", schema=rows.schema)
    if display:
        ex.export_deviation_report(published_rows).show()
    return published_rows


def refresh(
    spark: SparkSession,
    source: str | Tables,
    root: str,
    conn: jdbc.Connection,
    display: bool = False,
    analysis_source: str = "database",
) -> dict[str, int]:
    """One full run: ingest, stage, compute both tasks from the staged tables, publish.

    The analysis starts only after staging has completed and reads the staged
    tables: from the database by default, or with ``analysis_source="archive"``
    from the Parquet archive, which is the choice for data too large to pass
    through a database. ``task1`` and ``task2`` replace their database tables
    and are also published as Parquet versions, with the state that
    :mod:`kauri.operators.task_state` derives them from. Returns the row count of
    the four cleaned tables and both tasks.
    """
    counts = ingest(spark, source, root, conn)
    if analysis_source == "archive":
        clean = published.read_published(spark, root, "cleaned_data", schemas.CLEAN_TRADE)
        goods = raw_goods(published.read_published(spark, root, "cleaned_goods", schemas.CLEAN_GOODS))
    else:
        # Both tasks read the staged records; keeping them once saves a second
        # read through the database connection.
        clean = staged_trade(spark, conn).persist(StorageLevel.MEMORY_AND_DISK)
        goods = raw_goods(jdbc.read_table(spark, conn, "cleaned_goods", schema=schemas.CLEAN_GOODS))
    state = {name: table.persist() for name, table in state_of(clean).items()}
    tasks = tasks_of(state, goods)
    if display:
        partners.top_partners(clean, 2).show()
        trends.format_measures(tasks["task1"]).show()
        ex.export_deviation_report(tasks["task2"]).show()
    results = published.publish(spark, root, {**state, **tasks})
    for table in (clean, *state.values()):
        table.unpersist()
    for name in TASKS:
        jdbc.write_table(published.read_published(spark, root, name), conn, name)
    return {**counts, **{name: results[name] for name in TASKS}}


def _counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(
        [(name, int(n)) for name, n in counts.items()], "table_name STRING, n_rows BIGINT"
    )


def scheduled_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run one full refresh and report each published table with its row count."""
    counts = refresh(spark, folder, published_root(spark), jdbc.session_connection(spark))
    return _counts(spark, counts)


def refresh_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Run one full refresh from CSV files, ``{folder}/{table}.csv`` for each input table.

    Lines that do not fit are published beside the other tables, as ``bad_`` and the table's name.
    """
    root = published_root(spark)
    counts = refresh(spark, read_tables_csv(spark, folder, root), root, jdbc.session_connection(spark))
    return _counts(spark, counts)


REFRESH_COUNTS_SQL = f"""
SELECT 'cleaned_data' AS table_name, count(*) AS n_rows FROM ({CLEANED_TRADE_SQL}) AS c
UNION ALL SELECT 'cleaned_goods', count(*) FROM goods_classes
UNION ALL SELECT 'cleaned_countries', count(*) FROM country_classes
UNION ALL SELECT 'cleaned_services', count(*) FROM service_classes
UNION ALL SELECT 'task1', count(*) FROM ({TREND_TASK_SQL}) AS t1
UNION ALL SELECT 'task2', count(*) FROM ({DEVIATION_TASK_SQL}) AS t2
"""


def jdbc_stage_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the four cleaned tables in the database and read the trade records back."""
    conn = jdbc.session_connection(spark)
    for name, df in cleaned_tables(spark, folder).items():
        jdbc.write_table(df, conn, name)
    return staged_trade(spark, conn)


def jdbc_partitioned_read(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the cleaned trade records, then read them back in parallel period ranges."""
    conn = jdbc.session_connection(spark)
    jdbc.write_table(cleaning.clean_trade(read_tables(spark, folder).trade_records), conn, "cleaned_data")
    return staged_trade(spark, conn)


def jdbc_publish_results(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both task results to the database tables task1 and task2 and count them back."""
    conn = jdbc.session_connection(spark)
    t = read_tables(spark, folder)
    clean = cleaning.clean_trade(t.trade_records)
    tasks = {
        "task1": trends.pair_trend_fanout(clean, "CN", "AU"),
        "task2": ex.deviation_task(cleaning.goods_exports(clean), t.goods_classes),
    }
    counts = {}
    for name, rows in tasks.items():
        jdbc.write_table(rows, conn, name)
        counts[name] = jdbc.read_table(spark, conn, name).count()
    return _counts(spark, counts)


PUBLISH_RESULTS_SQL = f"""
SELECT 'task1' AS table_name, count(*) AS n_rows FROM ({TREND_TASK_SQL}) AS t1
UNION ALL SELECT 'task2', count(*) FROM ({DEVIATION_TASK_SQL}) AS t2
"""


def parquet_archive(spark: SparkSession, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Archive the cleaned trade records as Parquet, in place of the earlier archive, and read the archive back."""
    root = archive_root(spark)
    clean = cleaning.clean_trade(read_tables(spark, folder).trade_records)
    published.publish(spark, root, {"cleaned_data": clean}, partition_by={"cleaned_data": partition_by})
    return published.read_published(spark, root, "cleaned_data", schemas.CLEAN_TRADE)


def parquet_single_file_dims(spark: SparkSession, folder: str) -> DataFrame:
    """Write each cleaned classification as one Parquet file, in place of the earlier ones; report files and rows per folder."""
    root = archive_root(spark)
    tables = {k: v for k, v in cleaned_tables(spark, folder).items() if k in DIMENSIONS}
    counts = published.publish(spark, root, tables, single_file=DIMENSIONS)
    rows = [
        (name, len(published_files(spark, root, name)), counts[name]) for name in DIMENSIONS
    ]
    return spark.createDataFrame(rows, "table_name STRING, n_files INT, n_rows BIGINT")


SINGLE_FILE_DIMS_SQL = """
SELECT 'cleaned_goods' AS table_name, CAST(1 AS INTEGER) AS n_files, count(*) AS n_rows FROM goods_classes
UNION ALL SELECT 'cleaned_countries', 1, count(*) FROM country_classes
UNION ALL SELECT 'cleaned_services', 1, count(*) FROM service_classes
"""


def published_files(spark: SparkSession, root: str, table: str) -> list[str]:
    """The data files of a table's current version."""
    return data_files(spark, published.current_path(spark, root, table))

