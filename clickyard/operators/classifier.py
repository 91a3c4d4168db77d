"""Predicting a link's catalog hot flag from its click traffic (Spark MLlib).

Features per catalog link, all aggregated from distinct valid clicks:
``log1p`` of its clicks, the share of its clicks whose payload says hot, the
number of UTC days it was clicked, and its clicks per active day.  Links with
no clicks get zeros.  A logistic regression is fitted on a deterministic
hash split of the links (about four in five for training) and scores every
catalog link; held-out links measure accuracy.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.functions.timeparts import utc_date

FEATURES = ["log_clicks", "hot_share", "active_days", "clicks_per_day"]
# One link in HOLDOUT_MOD is held out for testing, chosen by a hash of its path.
HOLDOUT_MOD = 5


def link_features(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """path, label, split and the feature columns for every catalog link."""
    per_path = (clicks.withColumn("date", utc_date(F.col("ts"))).groupBy("path").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("hot").alias("_hot"),
        F.count_distinct("date").alias("active_days")))
    links = catalog.select("path", F.col("hot").cast("double").alias("label"))
    joined = links.join(per_path, "path", "left").fillna(0, ["_n", "_hot", "active_days"])
    return joined.select(
        "path", "label",
        F.when(F.pmod(F.xxhash64("path"), F.lit(HOLDOUT_MOD)) == 0, F.lit("test")).otherwise(F.lit("train"))
        .alias("split"),
        F.log1p("_n").alias("log_clicks"),
        F.when(F.col("_n") > 0, F.col("_hot") / F.col("_n")).otherwise(0.0).alias("hot_share"),
        F.col("active_days").cast("double").alias("active_days"),
        F.when(F.col("active_days") > 0, F.col("_n") / F.col("active_days")).otherwise(0.0)
        .alias("clicks_per_day"))


def train_and_score(features: DataFrame) -> DataFrame:
    """path, hot, split, score (probability hot), predicted for every catalog link."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01) \
        .fit(assembled.filter(F.col("split") == "train"))
    scored = model.transform(assembled)
    return scored.select(
        "path", (F.col("label") > 0.5).alias("hot"), "split",
        vector_to_array("probability")[1].alias("score"),
        (F.col("prediction") > 0.5).alias("predicted"))


def hot_link_scores(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Train on the link features and score every catalog link.

    The features (one row per catalog link) are checkpointed to the shared
    checkpoint folder first: fitting iterates over them many times, and the
    cut lineage keeps each pass from re-reading and re-decoding the whole log.
    """
    features = link_features(clicks, catalog).checkpoint(eager=True)
    return train_and_score(features)
