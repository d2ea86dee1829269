"""Named jobs. Each takes a Spark session and a table folder and returns a DataFrame.

A table folder holds one Parquet dataset per input table:
``trade_records``, ``goods_classes``, ``country_classes`` and ``service_classes``.
Next to each job stands the same query as SQL text over those tables, which
tests run on an independent engine to check the DataFrame code.
"""
