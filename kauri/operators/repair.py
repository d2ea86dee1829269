"""Standard spellings for the key columns of the trade records.

Delivered keys differ from the standard ones by edge spaces, by the case of A to Z and by missing leading zeros.
Reports that match keys exactly lose such rows; repaired first, they count.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kauri.session import broadcast_if_small

#: The columns that are repaired.
REPAIRED = ("account", "code", "country_code", "product_type")


def match_key(text: Column) -> Column:
    """The text without edge spaces and with a to z in upper case; other letters keep their case."""
    trimmed = F.trim(text)
    # Most codes have no small letters, and looking for one is much cheaper than translating.
    return F.when(trimmed.rlike("[a-z]"), F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)).otherwise(trimmed)


def standard_text(text: Column, standards: tuple[str, ...]) -> Column:
    """The one of ``standards`` that the text matches, else the text as it is."""
    found = F.when(text.isin(*standards), text)
    for standard in standards:
        found = found.when(match_key(text) == standard.upper(), standard)
    return found.otherwise(text)


def padded_code(code: Column) -> Column:
    """A code of digits without edge spaces and, if their number is odd, with a leading zero; other codes as they are."""
    digits = F.trim(code)
    padded = F.when(F.length(digits) % 2 == 1, F.concat(F.lit("0"), digits)).otherwise(digits)
    return F.when(digits.rlike(r"^[0-9]+\z"), padded).otherwise(code)


def repair_records(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Every raw record with its keys in standard spelling and ``repairs``, the names of the columns that changed.

    A partner code that ``countries`` lacks becomes the smallest listed code that it matches. Goods codes get an even number of
    digits. What matches nothing stays, and repairing twice changes nothing more. The listed codes
    are few and go to every task, so the records are not shuffled.
    """
    listed = broadcast_if_small(
        countries.where(F.col("country_code").isNotNull()).groupBy(match_key(F.col("country_code")).alias("_key"))
        .agg(F.min("country_code").alias("_standard"), F.collect_set("country_code").alias("_listed"))
    )
    partner = F.col("country_code")
    joined = raw.withColumns({
        "_key": match_key(partner),
        "_account": standard_text(F.col("account"), ("Exports", "Imports")),
        "_product_type": standard_text(F.col("product_type"), ("Goods", "Services")),
    }).join(listed, "_key", "left")
    repaired = joined.withColumns({
        "_code": F.when(F.col("_product_type") == "Goods", padded_code(F.col("code"))).otherwise(F.col("code")),
        "_country_code": F.when(F.array_contains("_listed", partner), partner).otherwise(F.coalesce("_standard", partner)),
    })
    kept = {name: F.col(name).eqNullSafe(F.col(f"_{name}")) for name in raw.columns if name in REPAIRED}
    repairs = F.array_compact(F.array(*[F.when(~same, name) for name, same in kept.items()]))
    none = F.array().cast("array<string>")
    return repaired.select(
        *[F.col(f"_{name}" if name in REPAIRED else name).alias(name) for name in raw.columns],
        F.when(reduce(and_, kept.values()), none).otherwise(repairs).alias("repairs"),
    )
