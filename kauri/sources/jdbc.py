"""JDBC tables: staging the cleaned inputs and publishing results.

One :class:`Connection` supplies the URL and credentials for every read and
write. Reads can be split into parallel ranges of a numeric, date or
timestamp column; Spark gives the first range the rows below the lower bound
and the nulls, and the last range the rows above the upper bound, so every row
is read exactly once whatever bounds are chosen.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Session settings that name the database, so that credentials stay out of code.
URL_SETTING = "spark.kauri.jdbc.url"
USER_SETTING = "spark.kauri.jdbc.user"
PASSWORD_SETTING = "spark.kauri.jdbc.password"
DRIVER_SETTING = "spark.kauri.jdbc.driver"

# Parallel ranges of a large read, and connections that write at the same time.
RANGES_SETTING = "spark.kauri.jdbc.ranges"
WRITERS_SETTING = "spark.kauri.jdbc.writers"
DEFAULT_RANGES = 8
DEFAULT_WRITERS = 16

# Rows fetched per round trip; some drivers would load a whole range at once otherwise.
FETCH_SIZE = 10_000

# Used when the session names no database: an embedded, in-memory Derby
# database inside the driver JVM. It opens no port and only this process sees
# it, so it suits local runs and tests; clusters name a real database.
EMBEDDED_URL = "jdbc:derby:memory:kauri;create=true"

# Derby caps decimal precision at 31 digits; wider decimals are created there with that precision and their own scale so no cents are lost.
MAX_DECIMAL_PRECISION = 31


@dataclass(frozen=True)
class Connection:
    """Where and as whom to connect."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.properties}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


def is_local(master: str) -> bool:
    """True if all tasks run inside the driver's own process."""
    return master == "local" or master.startswith("local[")


def session_connection(spark: SparkSession) -> Connection:
    """The connection named by the session's ``spark.kauri.jdbc.*`` settings.

    Without a configured URL this is the embedded in-memory database, in local mode only: on a
    cluster every executor would open an empty one of its own, so there a URL is required.
    """
    url = spark.conf.get(URL_SETTING, None)
    if not url:
        if not is_local(spark.sparkContext.master):
            raise RuntimeError(f"{URL_SETTING} is not set; name the database that all executors reach")
        url = EMBEDDED_URL
    return Connection(
        url=url,
        user=spark.conf.get(USER_SETTING, None),
        password=spark.conf.get(PASSWORD_SETTING, None),
        driver=spark.conf.get(DRIVER_SETTING, None),
    )


def _column_types(schema: T.StructType, conn: Connection) -> str | None:
    if not conn.is_derby:
        return None
    wide = [
        f"{f.name} DECIMAL({MAX_DECIMAL_PRECISION},{f.dataType.scale})"
        for f in schema.fields
        if isinstance(f.dataType, T.DecimalType) and f.dataType.precision > MAX_DECIMAL_PRECISION
    ]
    return ", ".join(wide) or None


def write_table(
    df: DataFrame,
    conn: Connection,
    table: str,
    mode: str = "overwrite",
    batch_size: int = 10_000,
    max_connections: int | None = None,
) -> None:
    """Write a DataFrame as a database table, replacing the table by default.

    Each partition is written over its own connection, in batches of
    ``batch_size`` rows; ``max_connections`` (by default the session's ``spark.kauri.jdbc.writers``)
    caps the number of concurrent writers so that a large table cannot overwhelm the database.
    """
    writer = (
        df.write.format("jdbc")
        .options(**conn.options())
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .mode(mode)
    )
    if max_connections is None:
        max_connections = int(df.sparkSession.conf.get(WRITERS_SETTING, str(DEFAULT_WRITERS)))
    writer = writer.option("numPartitions", max_connections)
    types = _column_types(df.schema, conn)
    if types:
        writer = writer.option("createTableColumnTypes", types)
    writer.save()


def read_table(
    spark: SparkSession,
    conn: Connection,
    table: str,
    schema: T.StructType | None = None,
    split_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read a database table, optionally in ``num_partitions`` parallel ranges.

    With ``schema`` the columns are cast back to their declared types and
    order. Filters are pushed into the database, except into Derby, which cannot
    compare its long-text columns.
    """
    reader = (
        spark.read.format("jdbc")
        .options(**conn.options())
        .option("dbtable", table)
        .option("pushDownPredicate", not conn.is_derby)
        .option("fetchsize", FETCH_SIZE)
    )
    if split_column is not None:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def column_bounds(spark: SparkSession, conn: Connection, table: str, column: str):
    """The smallest and largest non-null value of ``column``, computed by the database."""
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(conn.url)
    name = dialect.quoteIdentifier(column)
    bounds = (
        spark.read.format("jdbc")
        .options(**conn.options())
        .option("query", f"SELECT MIN({name}) AS lo, MAX({name}) AS hi FROM {table}")
        .load()
        .first()
    )
    return bounds[0], bounds[1]
