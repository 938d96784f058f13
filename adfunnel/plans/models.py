"""Propensity models and geographic clustering with Spark ML.

Features are built with DataFrame aggregations (one row per session or per
customer row); fitting and scoring use distributed Spark ML estimators, so
no data is collected to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.functions.age_band import age_band
from adfunnel.model import DAY, SESSION, STAGE_CLICK, STAGE_EXPOSURE, STAGE_REGISTER, STATUS
from adfunnel.operators.metrics import count_rows

NULL_LEVEL = "<null>"
EMPTY_LEVEL = "<empty>"


def _level(c: Column | str) -> Column:
    """A categorical value as a non-empty level name."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit(NULL_LEVEL)).when(c == "", F.lit(EMPTY_LEVEL)).otherwise(c)


def _first_by_time(*cols: str):
    """The earliest row's ``cols`` by ``ct`` (NULL times last), as a struct."""
    return F.min(F.struct(F.col("ct").isNull().alias("_late"), F.col("ct"), *[F.col(c) for c in cols]))


def click_features(log: DataFrame) -> DataFrame:
    """One row per session with an exposure: label, exposure count and the
    source, channel, device and day of its first exposure."""
    rows = log.where(F.col(SESSION).isNotNull() & F.col(STATUS).isin(STAGE_EXPOSURE, STAGE_CLICK))
    per = rows.groupBy(SESSION).agg(
        F.count(F.when(F.col(STATUS) == STAGE_EXPOSURE, 1)).alias("exposures"),
        F.max(F.col(STATUS) == STAGE_CLICK).cast("double").alias("label"),
        F.min(
            F.when(
                F.col(STATUS) == STAGE_EXPOSURE,
                F.struct(F.col("ct").isNull().alias("_late"), F.col("ct"), "sources", "channels", "device_type", DAY),
            )
        ).alias("_first"),
    ).where(F.col("exposures") > 0)
    return per.select(
        SESSION, "label", F.log1p(F.col("exposures").cast("double")).alias("log_exposures"),
        *[_level(F.col(f"_first.{c}")).alias(c) for c in ("sources", "channels", "device_type")],
        F.col(f"_first.{DAY}").alias("session_day"),
    )


def register_features(log: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per clicking session: label (went on to register), source,
    channel and device of its first click, and its customer profile (the
    earliest customer row of the session: age band and gender)."""
    rows = log.where(F.col(SESSION).isNotNull() & F.col(STATUS).isin(STAGE_CLICK, STAGE_REGISTER))
    per = rows.groupBy(SESSION).agg(
        F.count(F.when(F.col(STATUS) == STAGE_CLICK, 1)).alias("clicks"),
        F.max(F.col(STATUS) == STAGE_REGISTER).cast("double").alias("label"),
        F.min(
            F.when(
                F.col(STATUS) == STAGE_CLICK,
                F.struct(F.col("ct").isNull().alias("_late"), F.col("ct"), "sources", "channels", "device_type", DAY),
            )
        ).alias("_first"),
    ).where(F.col("clicks") > 0)
    prof = customers.where(F.col(SESSION).isNotNull()).groupBy(SESSION).agg(
        _first_by_time("age", "gender").alias("_p"), count_rows().alias("customer_rows")
    ).select(SESSION, age_band("_p.age").alias("age_range"), F.col("_p.gender").cast("string").alias("gender"),
             "customer_rows")
    j = per.join(prof, SESSION, "left")
    return j.select(
        SESSION, "label", F.log1p(F.col("clicks").cast("double")).alias("log_clicks"),
        F.log1p(F.coalesce(F.col("customer_rows"), F.lit(0)).cast("double")).alias("log_customer_rows"),
        *[_level(F.col(f"_first.{c}")).alias(c) for c in ("sources", "channels", "device_type")],
        _level("age_range").alias("age_range"),
        _level("gender").alias("gender"),
        F.col(f"_first.{DAY}").alias("session_day"),
    )


def propensity_pipeline(categorical: list[str], numeric: list[str]) -> Pipeline:
    """Indexed and one-hot categorical features plus numeric ones, into a
    regularised logistic regression."""
    # One indexer counts the values of all columns in one pass.
    idx = StringIndexer(inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                            maxIter=50)
    return Pipeline(stages=[idx, ohe, vec, lr])


def fit_and_score(
    features: DataFrame, categorical: list[str], numeric: list[str], train_until: str, model_path: str | None,
    out_col: str,
) -> DataFrame:
    """Fit on sessions whose day is at most ``train_until``, save the model to
    ``model_path``, and score the later sessions (without their labels)."""
    # Features are aggregates of the whole log; fitting reads them several times.
    train = features.where(F.col("session_day") <= train_until).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = propensity_pipeline(categorical, numeric).fit(train)
    finally:
        train.unpersist()
    if model_path is not None:
        model.write().overwrite().save(model_path)
        model = PipelineModel.load(model_path)
    score = features.where(F.col("session_day") > train_until).drop("label")
    scored = model.transform(score)
    return scored.select(SESSION, vector_to_array("probability")[1].cast(T.DoubleType()).alias(out_col))


def geo_clusters(customers: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    """K-means clusters of customer locations: centre and size of each group."""
    pts = customers.select(
        F.col("longitude").try_cast("double").alias("lon"), F.col("latitude").try_cast("double").alias("lat")
    ).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    vec = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    sizes = model.transform(vec).groupBy("cluster").agg(count_rows().alias("size"))
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    centre_df = customers.sparkSession.createDataFrame(centres, "cluster int, center_longitude double, center_latitude double")
    return centre_df.join(sizes, "cluster", "left").select(
        "cluster", "center_longitude", "center_latitude", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")
    )
