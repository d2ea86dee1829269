"""Forecasts and market groupings built on the aggregated trade records.

Both start from partial aggregates of the records (quarterly totals per
partner, export value per partner and chapter), so the model-fitting steps
see one row per partner and never the raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kauri.functions import money_sum, quarter_index, whole_number
from kauri.operators.trends import quarterly_totals
from kauri.session import broadcast_if_small


def forecast_next_quarter(clean: DataFrame) -> DataFrame:
    """Per partner, a straight-line forecast of the next quarter's total.

    A least-squares line of the non-null quarterly totals against the quarter
    index is extended one quarter past the partner's last observed quarter.
    With a single quarter the forecast is that quarter's total. Columns:
    country_code, year and quarter of the forecast, n_quarters, last_value,
    slope and forecast_value.
    """
    totals = quarterly_totals(clean).where(F.col("total_value").isNotNull())
    x = quarter_index(F.col("year"), F.col("quarter")).cast("double")
    y = F.col("total_value").cast("double")
    fit = totals.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_quarters"),
        F.max(x).alias("_last_x"),
        F.max_by(y, x).alias("last_value"),
        F.avg(y).alias("_mean"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("_intercept"),
    )
    next_x = F.col("_last_x") + 1
    forecast = F.coalesce(F.col("_intercept") + F.col("slope") * next_x, F.col("_mean"))
    return fit.select(
        "country_code",
        F.floor((next_x - 1) / 4).cast("int").alias("year"),
        (((next_x - 1) % 4) + 1).cast("int").alias("quarter"),
        "n_quarters",
        "last_value",
        "slope",
        forecast.alias("forecast_value"),
    )


def export_mix(exports: DataFrame, goods: DataFrame) -> DataFrame:
    """Per partner, the share of its goods exports carried by each chapter.

    A row's chapter is its code read as a whole number, for a six-digit line its
    first two digits, kept when it is a chapter of the goods classification. Only positive values count towards
    the mix. One row per (country_code, chapter) with ``share``.
    """
    chapters = broadcast_if_small(
        goods.select(F.col("Level_1").cast("decimal(38,0)").alias("_chapter")).distinct()
    )
    code = F.col("code")
    chapter = F.when(code.rlike(r"^[0-9]{6}\z"), F.substring(code, 1, 2)).otherwise(code)
    rows = exports.where(F.col("value") > 0).withColumn("_chapter", whole_number(chapter))
    per_chapter = (
        rows.join(chapters, "_chapter", "inner")
        .groupBy("country_code", F.col("_chapter").cast("int").alias("chapter"))
        .agg(money_sum(F.col("value")).alias("value"))
    )
    partner_total = F.sum("value").over(Window.partitionBy("country_code"))
    return per_chapter.withColumn(
        "share", F.col("value").cast("double") / partner_total.cast("double")
    )


def mix_vectors(exports: DataFrame, goods: DataFrame) -> DataFrame:
    """Per partner, its chapter shares as a vector with one slot per chapter of the classification.

    Columns: country_code, n_chapters, top_chapter, top_share and features.
    """
    from pyspark.ml.functions import array_to_vector

    mix = export_mix(exports, goods)
    shares = mix.groupBy("country_code").agg(
        F.map_from_entries(F.collect_list(F.struct("chapter", "share"))).alias("_mix"),
        F.count(F.lit(1)).alias("n_chapters"),
        F.max_by("chapter", "share").alias("top_chapter"),
        F.max("share").alias("top_share"),
    )
    chapters = sorted(r[0] for r in goods.select("Level_1").where("Level_1 is not null").distinct().collect())
    dense = F.transform(
        F.array(*[F.lit(c) for c in chapters]),
        lambda i: F.coalesce(F.element_at(F.col("_mix"), i), F.lit(0.0)),
    )
    return shares.withColumn("features", array_to_vector(dense)).drop("_mix")


def fit_clusters(features: DataFrame, k: int = 5, seed: int = 7):
    """Spark ML k-means over the partner vectors; ``k`` shrinks to the number of partners."""
    from pyspark.ml.clustering import KMeans

    clusters = max(1, min(k, features.count()))
    return KMeans(k=clusters, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)


def partner_export_clusters(exports: DataFrame, goods: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Group partners by the mix of goods chapters they buy, with k-means.

    Each partner becomes a vector of chapter shares; Spark ML's k-means groups
    the vectors. Only the k cluster centres reach the driver. Columns:
    country_code, cluster, n_chapters, top_chapter, top_share and distance
    (Euclidean distance to the cluster centre).
    """
    from pyspark.ml.functions import vector_to_array

    # One row per partner; stored once so that the k-means iterations do not
    # rescan the records.
    features = mix_vectors(exports, goods).checkpoint(eager=True)
    model = fit_clusters(features, k, seed)
    centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    assigned = model.transform(features)
    vector = vector_to_array(F.col("features"))
    centre = F.element_at(centres, F.col("cluster") + 1)
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(vector, centre, lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
    )
    return assigned.select(
        "country_code",
        F.col("cluster").cast("int").alias("cluster"),
        "n_chapters",
        "top_chapter",
        "top_share",
        distance.alias("distance"),
    )
