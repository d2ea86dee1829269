"""Partners whose usual delivery does not come.

A partner's figures for a new period arrive at a rhythm of its own: quarterly for most, once in a few years
for some. This stream learns each partner's usual wait between new periods and reports the partner once
its next new period is well overdue. Records of periods already known are corrections and prove nothing.

The records shrink to one row per partner and day before they reach the state, which holds one row per partner.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from kauri.operators.cleaning import clean_trade
from kauri.streaming.jobs import apply_trigger

#: Waits seen before a partner has a usual one, and the percentage of it after which a delivery is overdue.
LEAST_WAITS, PATIENCE = 4, 150

OVERDUE = "country_code string, newest_period date, received_on date, usual_days double, due_on date"

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DAY_MS = 86_400_000
EPOCH = dt.date(1970, 1, 1)


def timer_session(spark: SparkSession) -> SparkSession:
    """A session of the same application whose streams keep state in RocksDB, as timers need; ``spark`` keeps its settings."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.session.timeZone", "UTC")
    return session


def due_day(received: int, waits: int, waited: int) -> int | None:
    """The last day on which the next new period is not overdue; None while the usual wait is unknown."""
    return received - (-PATIENCE * waited // (100 * waits)) if waits >= LEAST_WAITS else None


class OverduePartners(StatefulProcessor):
    """Follows each partner's new periods; days are numbered from 1970-01-01.

    The reports do not depend on how deliveries fall into batches: a new period that comes after the due day
    reports the wait before it, unless the timer already has.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "period date, received int, waits int, waited int, reported boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known = self.last.get() if self.last.exists() else None
        period, received, waits, waited, reported = known or (None, None, 0, 0, False)
        timer = None if known is None or reported else due_day(received, waits, waited)
        for day, newest in sorted(((row.at.date() - EPOCH).days, row.newest_period) for row in rows):
            if period is not None and newest <= period:
                continue
            if period is not None:
                due = due_day(received, waits, waited)
                if due is not None and day > due and not reported:
                    yield self._report(key[0], period, received, waits, waited)
                waits, waited = waits + 1, waited + day - received
            period, received, reported = newest, day, False
        self.last.update((period, received, waits, waited, reported))
        due = None if reported else due_day(received, waits, waited)
        if due != timer:
            if timer is not None:
                self.handle.deleteTimer((timer + 1) * DAY_MS)
            if due is not None:
                self.handle.registerTimer((due + 1) * DAY_MS)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        period, received, waits, waited, _ = self.last.get()
        self.last.update((period, received, waits, waited, True))
        yield self._report(key[0], period, received, waits, waited)

    def close(self) -> None:
        pass

    @staticmethod
    def _report(partner: str, period: dt.date, received: int, waits: int, waited: int) -> Row:
        day = lambda number: EPOCH + dt.timedelta(days=number)
        return Row(country_code=partner, newest_period=period, received_on=day(received), usual_days=waited / waits, due_on=day(due_day(received, waits, waited)))


def overdue_partners(raw: DataFrame) -> DataFrame:
    """One row for each time a partner's next new period was overdue, from a stream of raw records.

    ``newest_period`` is the last one that came, on ``received_on``; ``usual_days`` the mean wait between new
    periods until then; ``due_on`` the last day on which the next would have been in time. Time passes as
    deliveries arrive, from whichever partner. Records without a partner, valid period or arrival do not count.
    """
    rows = clean_trade(raw).where(F.col("country_code").isNotNull() & F.col("time_ref").isNotNull() & F.col("received_at").isNotNull())
    daily = (
        rows.withWatermark("received_at", "0 seconds")
        .groupBy("country_code", F.window("received_at", "1 day"))
        .agg(F.max("time_ref").alias("newest_period"))
        .select("country_code", F.window_time("window").alias("at"), "newest_period")
    )
    return daily.groupBy("country_code").transformWithState(OverduePartners(), OVERDUE, "Append", "EventTime")


def start_overdue_partners(raw: DataFrame, archive: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each overdue partner to the Parquet archive ``archive`` once, also across restarts.

    ``raw`` comes from a :func:`timer_session`.
    """
    writer = overdue_partners(raw).writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return apply_trigger(writer, trigger).start(archive)
