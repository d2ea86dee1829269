"""kauri: trade-record analytics on Spark.

The library cleans overseas trade records seen from one reporting country,
ranks trading partners, follows their quarter-over-quarter trends, finds the
best-selling exported goods per partner and year and measures how far they lie
from their all-time mean, and publishes the results to Parquet or JDBC.

Layout:

* ``kauri.functions``  column expressions (periods, codes, money, labels)
* ``kauri.operators``  DataFrame -> DataFrame transformations
* ``kauri.sources``    readers and writers (Parquet table folders, CSV, JDBC)
* ``kauri.plans``      named jobs that read a table folder and return a result
* ``kauri.streaming``  the same work kept current as deliveries arrive
"""

__version__ = "0.1.0"
