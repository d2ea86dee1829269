"""Overdue partners are reported once, however the deliveries are split. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from kauri.schemas import RAW_TRADE
from kauri.session import new_run_dir
from kauri.streaming import jobs, overdue

START = dt.date(2020, 1, 10)

#: Days after the start on which each partner's next new period arrives.
ARRIVALS = {"CN": range(0, 1000, 90), "AU": [0, 90, 180, 270, 360, 800], "FJ": range(0, 500, 100), "US": [0, 90], "NA": [0, 10, 20, 30, 45, 400]}


def records():
    rows = []
    for partner, days in ARRIVALS.items():
        for nth, day in enumerate(days):
            at = dt.datetime.combine(START + dt.timedelta(days=day), dt.time(13, nth))
            rows += [(202003 + nth // 4 * 100 + nth % 4 * 3, "Exports", "01", partner, "Goods", D(1), at)] * 2
    late = dt.datetime.combine(START + dt.timedelta(days=500), dt.time(1))
    rows += [(202003, "Imports", "01", "FJ", "Goods", None, late), (202013, "Exports", "01", "FJ", "Goods", D(1), late), (None, None, None, None, None, None, late)]
    return sorted(rows, key=lambda row: row[-1])


def expected():
    """The same rule over each partner's whole list of arrivals."""
    now, found = max(day for days in ARRIVALS.values() for day in days), []
    for partner, days in ARRIVALS.items():
        for nth in range(overdue.LEAST_WAITS, len(days)):
            usual = (days[nth] - days[0]) / nth
            following = days[nth + 1] if nth + 1 < len(days) else now
            if following > days[nth] + 1.5 * usual:
                found.append((partner, START + dt.timedelta(days=days[nth]), usual))
    return sorted(found)


@pytest.mark.parametrize("cuts", [[], [7, 20, 31, 50]])
def test_each_absence_is_reported_once(spark, cuts):
    session, run, rows = overdue.timer_session(spark), new_run_dir(spark, "overdue-test"), records()
    for start, end in zip([0, *cuts, len(rows)], [*cuts, len(rows), len(rows)]):
        if start < end:
            session.createDataFrame(rows[start:end], RAW_TRADE).write.parquet(f"{run}/landing/from-{start}")
        stream = jobs.delivery_stream(session, f"{run}/landing")  # the last start finds nothing new
        overdue.start_overdue_partners(stream, f"{run}/archive", f"{run}/checkpoint").awaitTermination()
    got = session.read.schema(overdue.OVERDUE).parquet(f"{run}/archive").collect()
    assert sorted((r.country_code, r.received_on, r.usual_days) for r in got) == expected()
    assert [row[0] for row in expected()] == ["AU", "FJ", "NA", "NA"]
