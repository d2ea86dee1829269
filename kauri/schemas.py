"""Declared schemas of the four inputs and of the cleaned trade table."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Sums of money are widened to the largest decimal so they never overflow.
MONEY_SUM = T.DecimalType(38, 2)

RAW_TRADE = T.StructType(
    [
        T.StructField("time_ref", T.IntegerType()),
        T.StructField("account", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("value", MONEY),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CLEAN_TRADE = T.StructType(
    [
        T.StructField("time_ref", T.DateType()),
        T.StructField("account", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("value", MONEY),
        T.StructField("received_at", T.TimestampType()),
    ]
)

GOODS_CLASSES = T.StructType(
    [
        T.StructField("Level_1", T.IntegerType()),
        T.StructField("Level_1_desc", T.StringType()),
        T.StructField("Level_2", T.StringType()),
        T.StructField("Level_2_desc", T.StringType()),
    ]
)

CLEAN_GOODS = T.StructType(
    [
        T.StructField("code", T.IntegerType()),
        T.StructField("goods_category", T.StringType()),
        T.StructField("Level_2", T.StringType()),
        T.StructField("Level_2_desc", T.StringType()),
    ]
)

COUNTRY_CLASSES = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_label", T.StringType()),
    ]
)

SERVICE_CLASSES = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("service_label", T.StringType()),
    ]
)

TABLES = {
    "trade_records": RAW_TRADE,
    "goods_classes": GOODS_CLASSES,
    "country_classes": COUNTRY_CLASSES,
    "service_classes": SERVICE_CLASSES,
}

# The classification tables are fixed lookup tables. Joins broadcast them only
# after checking that they stay below this many rows.
DIMENSION_ROW_LIMIT = 200_000
