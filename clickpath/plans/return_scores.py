"""How likely each visitor is to come back within 30 days, learned from who came back before."""

from __future__ import annotations

import datetime
import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.events import dt_day
from clickpath.plans.common import complete_lake
from clickpath.session import fresh_dir, stored

LOG = logging.getLogger(__name__)
DAYS = 30
CUTOFF = datetime.date(2025, 6, 1)
FEATURES = ["rate", "active_rate", "recent", "idle"]


def visitor_history(daily: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Per visitor with an event before ``cutoff``: events so far, features, and whether the next 30 days saw one.

    ``daily`` holds the number of events per visitor and day. Counts are taken by day of history, so that features of
    different cutoffs compare.
    """
    day, start = F.col("day"), F.lit(cutoff)
    past = day < start
    first = daily.where(past).agg(F.min("day")).first()[0] or cutoff
    length = F.lit(float(max((cutoff - first).days, 1)))
    visitors = daily.groupBy("user_id").agg(
        F.sum(F.when(past, F.col("n"))).alias("events"),
        F.count(F.when(past, 1)).alias("days"),
        F.coalesce(F.sum(F.when(past & (day >= F.date_sub(start, DAYS)), F.col("n"))), F.lit(0)).alias("late"),
        F.max(F.when(past, day)).alias("last"),
        F.max(~past & (day < F.date_add(start, DAYS))).alias("returned"),
    )
    return visitors.where(F.col("events").isNotNull()).select(
        "user_id",
        "events",
        F.log(F.col("events") / length).alias("rate"),
        F.log(F.col("days") / length).alias("active_rate"),
        F.log1p("late").alias("recent"),
        F.log1p(F.datediff(start, "last")).alias("idle"),
        "returned",
    )


def score_returns(daily: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Per visitor with an event before ``cutoff``: the probability of an event in the 30 days that start with it.

    The model is a logistic regression. It learns from the visitors known 30 days earlier and from who of them came
    back since, so events from the cutoff on change no score. Scores have six digits. Without visitors to learn from,
    every score is 0.5. ``returned`` tells who did come back, to judge the scores by.
    """
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
    known = visitor_history(daily.where(F.col("day") < F.lit(cutoff)), cutoff - datetime.timedelta(DAYS))
    examples = assemble(known).select("features", F.col("returned").cast("double").alias("label"))
    visitors = visitor_history(daily, cutoff)
    if examples.isEmpty():
        return visitors.select("user_id", "events", F.lit(0.5).alias("score"), "returned")
    # A model read back has no training summary, whose session cannot always be sent to tasks.
    path = f"{fresh_dir(daily.sparkSession, 'return-model')}/model"
    LogisticRegression(maxIter=50).fit(examples).write().save(path)
    scored = LogisticRegressionModel.load(path).transform(assemble(visitors))
    return scored.select("user_id", "events", F.round(vector_to_array("probability")[1], 6).alias("score"), "returned")


def pairs_in_order(scores: DataFrame, by: str) -> float | None:
    """Of all pairs of a visitor who returned and one who did not, the share in which ``by`` is higher for the first.

    Ties count half. Visitors are counted per value first, so the running sum goes over distinct values alone.
    """
    back = F.col("returned").cast("long")
    values = scores.groupBy(by).agg(F.sum(back).alias("back"), F.sum(1 - back).alias("gone"))
    lower = F.sum("gone").over(Window.orderBy(by)) - F.col("gone") / 2
    total = F.sum("back").cast("double") * F.sum("gone")
    return values.withColumn("lower", lower).agg(F.try_divide(F.sum(F.col("back") * F.col("lower")), total)).first()[0]


def returns_by_fifth(scores: DataFrame) -> DataFrame:
    """Visitors in the order of their scores, cut into fifths: mean score and the share that did return."""
    dealt = scores.repartitionByRange("score", "user_id").withColumn("part", F.spark_partition_id())
    ordered = stored(dealt, "ordered-scores")
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    starts = sizes.select("part", start.alias("start"), F.sum("size").over(Window.partitionBy()).alias("total"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("score", "user_id")) - 1 + F.col("start")
    placed = ordered.join(F.broadcast(starts), "part")  # one row per partition
    return placed.withColumn("fifth", F.floor(place * 5 / F.col("total")) + 1).groupBy("fifth").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("returned").cast("double")).alias("returned"),
    )


def visitor_return_scores(spark: SparkSession, root: str, cutoff: datetime.date = CUTOFF) -> DataFrame:
    """Each visitor's chance to return within 30 days of the cutoff; how well the scores held goes to the log."""
    days = complete_lake(spark, root).groupBy("user_id", dt_day("dt").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    scores = stored(score_returns(stored(days, "visitor-days"), cutoff), "return-scores")
    LOG.info("pairs in order: %s by score, %s by number of events", pairs_in_order(scores, "score"), pairs_in_order(scores, "events"))
    for row in returns_by_fifth(scores).orderBy("fifth").collect():
        LOG.info("fifth %d: mean score %.3f, %.3f returned", row.fifth, row.mean_score, row.returned)
    return scores.select("user_id", "events", "score")
