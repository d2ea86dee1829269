"""Repaired keys, buying spells, seasonal patterns and fact sheets, against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from kauri.operators import cleaning, markets, repair
from kauri.schemas import COUNTRY_CLASSES, GOODS_CLASSES, RAW_TRADE

AT = dt.datetime(2021, 6, 1, 12, 0, 0)
COUNTRIES = [("CN", "China"), ("AU", "Australia"), ("Au", "Gold"), ("NA", "Namibia"), ("TOT", "Total")]


@pytest.fixture(scope="module")
def countries(spark):
    return spark.createDataFrame(COUNTRIES, COUNTRY_CLASSES)


def records(spark, rows):
    return spark.createDataFrame([(t, a, c, cc, p, None if v is None else D(v), AT) for t, a, c, cc, p, v in rows], RAW_TRADE)


def test_repairs_by_hand(spark, countries):
    cases = {
        ("exports", " 401", "cn", "GOODS "): ("Exports", "0401", "CN", "Goods", ["account", "code", "country_code", "product_type"]),
        ("Imports ", "0", " na", "Goods"): ("Imports", "00", "NA", "Goods", ["account", "code", "country_code"]),
        ("Re-exports", "0401.0", "XX ", "Goods"): ("Re-exports", "0401.0", "XX ", "Goods", []),
        ("Exports", "401", "aU", "Services"): ("Exports", "401", "AU", "Services", ["country_code"]),  # "AU" sorts before "Au"
        ("Exports", "0401\n", "Au", "Goods"): ("Exports", "0401\n", "Au", "Goods", []),
        ("\tExports", "", "tot", "ﬁ"): ("\tExports", "", "TOT", "ﬁ", ["country_code"]),
        (None, None, None, None): (None, None, None, None, []),
    }
    raw = records(spark, [(202003, a, c, cc, p, "1") for a, c, cc, p in cases] * 2)
    got = repair.repair_records(raw, countries)
    rows = [(r.account, r.code, r.country_code, r.product_type, r.repairs) for r in got.collect()]
    assert sorted(map(repr, rows)) == sorted(map(repr, list(cases.values()) * 2))
    assert got.columns == [*raw.columns, "repairs"]


def test_repairing_again_changes_nothing(spark, countries):
    rng = random.Random(1)
    pick = lambda *texts: rng.choice([None, "", " ", *texts, *(f" {t.upper()} " for t in texts), *(t.swapcase() for t in texts)])
    raw = records(spark, [(202003, pick("Exports", "İmports"), pick("1", "22", "333", "x1", "٣"), pick("CN", "au", "ſ"), pick("Goods", "Services"), "1") for _ in range(400)])
    once = repair.repair_records(raw, countries)
    again = repair.repair_records(once.drop("repairs"), countries)
    assert again.where("size(repairs) > 0").count() == 0
    assert once.drop("repairs").exceptAll(again.drop("repairs")).count() == 0
    assert repair.repair_records(raw, countries.limit(0)).count() == 400 and repair.repair_records(raw.limit(0), countries).count() == 0


def test_spells_equal_a_loop(spark, countries):
    rng = random.Random(2)
    rows = [(rng.randrange(2014, 2025) * 100 + rng.choice([3, 6, 2]), "Exports", rng.choice(["401", "0401", "040110", "2204"]), rng.choice(["CN", "AU"]), "Goods", rng.choice(["5", "0", "-1", None])) for _ in range(90)]
    rows += [(202412, "Exports", "0401", "TOT", "Goods", "1"), (202412, "Imports", "0401", "CN", "Goods", "1"), (202412, "Exports", "04", "CN", "Goods", "1")]
    years: dict[tuple, set[int]] = {}
    for period, account, code, partner, _, value in rows:
        if account == "Exports" and partner != "TOT" and code != "04" and value == "5" and period % 100 != 2:
            years.setdefault((partner, code.zfill(4)[:4]), set()).add(period // 100)
    latest, want = max(max(y) for y in years.values()), []
    for (partner, heading), bought in years.items():
        for first in sorted(y for y in bought if y - 1 not in bought):
            last = first
            while last + 1 in bought:
                last += 1
            want.append((partner, heading, first, last, last - first + 1, last == latest))
    got = markets.export_spells(repair.repair_records(records(spark, rows), countries))
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 4
    assert markets.export_spells(repair.repair_records(records(spark, rows).limit(0), countries)).count() == 0


def test_a_purely_seasonal_series_comes_out_flat(spark):
    season = {3: 80, 6: 120, 9: 150, 12: 50}
    rows = [(year * 100 + month, "Exports", "0401", "CN", "Goods", str(share)) for year in range(2015, 2020) for month, share in season.items()]
    rows += [(201503, "Exports", "0401", "AU", "Goods", "7"), (201506, "Exports", "0401", "AU", "Goods", "7")]  # too short to know its seasons
    got = markets.seasonally_adjusted_trend(cleaning.clean_trade(records(spark, rows))).collect()
    assert len(got) == 20 and {r.country_code for r in got} == {"CN"}
    assert all(abs(r.adjusted_value - 100) < 1e-9 and abs(r.seasonal_factor - season[3 * r.quarter] / 100) < 1e-12 for r in got)
    assert [r.trend for r in got if (r.year, r.quarter) == (2015, 1)] == [None]


def test_fact_sheets_order_ties_by_text_and_cut_lists(spark, countries):
    goods = spark.createDataFrame([(n, f"Category {chr(64 + n)}", None, None) for n in range(1, 9)], GOODS_CLASSES)
    rows = [(202003, "Exports", f"0{n}", "CN", "Goods", "10") for n in range(1, 8)] + [(202006, "Exports", "0801", "CN", "Goods", "11"), (202006, "Exports", "S10", "CN", "Services", "100")]
    rows += [(202006, "Imports", "01", "AU", "Goods", "181"), (202006, "Imports", "99", "AU", "Goods", None), (202006, "Exports", "01", "ZZ", "Goods", None)]
    got = {r.country_code: r for r in markets.partner_fact_sheets(cleaning.clean_trade(records(spark, rows)), goods, countries).collect()}
    assert got["CN"].top_exports == ["Category H", "Category A", "Category B", "Category C", "Category D"] and got["CN"].top_imports == []
    assert (got["CN"].exports, got["CN"].balance, got["CN"].country_label) == (D("181.00"), D("181.00"), "China")
    assert (got["AU"].imports, got["AU"].balance, got["AU"].top_imports) == (D("181.00"), D("-181.00"), ["Category A"])
    assert [got[c].trade_rank for c in ("CN", "AU", "ZZ")] == [1, 1, 3]
    assert (got["ZZ"].exports, got["ZZ"].country_label, got["ZZ"].top_exports) == (D("0.00"), None, [])
