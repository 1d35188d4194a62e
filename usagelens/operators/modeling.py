"""Learned views of activity: engagement segments, a daily forecast and the risk of going quiet.

All use Spark ML estimators on features aggregated by Spark, so training
data never leaves the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import day_bucket, days_between, is_live
from usagelens.operators.activity import user_lifetime_summary
from usagelens.operators.calendar import _date

FEATURES = ["log_conversations", "log_minutes", "log_active_days", "engaged_share", "minutes_per_conversation"]
# Segment names, from the lowest to the highest mean minutes per cluster.
SEGMENT_NAMES = ["dormant", "light", "regular", "power"]


def owner_features(conversations: DataFrame, users: DataFrame) -> DataFrame:
    """Per known owner: log-scaled usage, engaged share and days from signup to first use."""
    s = user_lifetime_summary(conversations)
    signup = users.groupBy("user_id").agg(F.min("created_at").alias("signup_at"))
    s = s.join(signup.withColumnRenamed("user_id", "owner_id"), "owner_id", "left")
    mins = F.greatest(F.col("total_minutes"), F.lit(0)).cast("double")
    convs = F.col("conversation_count").cast("double")
    return s.select(
        "owner_id",
        "conversation_count",
        "total_minutes",
        "active_days",
        F.log1p(convs).alias("log_conversations"),
        F.log1p(mins).alias("log_minutes"),
        F.log1p(F.col("active_days").cast("double")).alias("log_active_days"),
        F.coalesce(F.col("engaged_conversation_count") / F.when(convs > 0, convs), F.lit(0.0)).alias("engaged_share"),
        F.coalesce(mins / F.when(convs > 0, convs), F.lit(0.0)).alias("minutes_per_conversation"),
        days_between("signup_at", "first_conversation_at").alias("days_to_first_conversation"),
    )


def user_engagement_clusters(conversations: DataFrame, users: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Segment owners with k-means on standardized usage features.

    Clusters are renumbered by mean minutes (0 = least engaged) and, for
    ``k = 4``, named dormant, light, regular and power.
    """
    feats = owner_features(conversations, users)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    scored = pipe.fit(feats).transform(feats)
    order = scored.groupBy("cluster").agg(F.avg("total_minutes").alias("m"))
    order = order.select("cluster", (F.row_number().over(Window.orderBy("m", "cluster")) - 1).alias("segment"))
    names = F.array(*[F.lit(n) for n in SEGMENT_NAMES]) if k == len(SEGMENT_NAMES) else None
    out = scored.join(F.broadcast(order), "cluster")
    label = names[F.col("segment")] if names is not None else F.concat(F.lit("segment_"), F.col("segment").cast("string"))
    return out.select(
        "owner_id",
        F.col("segment").cast("int").alias("segment"),
        label.alias("segment_name"),
        "conversation_count",
        "total_minutes",
        "active_days",
        "engaged_share",
        "days_to_first_conversation",
    )


def daily_active_forecast(daily: DataFrame, as_of: dt.date | str | None = None, horizon_days: int = 28,
                          history_days: int | None = None) -> DataFrame:
    """Forecast daily active users for the ``horizon_days`` after the last active day up to ``as_of``.

    A linear model with a trend and a day-of-week effect is fitted to the daily
    series up to that day (one row per day, so the training set is bounded by the
    calendar), or to its last ``history_days``. Returns observed history and
    forecasts with a flag, with predictions clipped at zero.
    """
    reached = daily.filter((F.col("date_key") <= _date(as_of)) & (F.col("daily_active_users") > 0)).agg(F.max("date_key")).first()[0]
    asof = _date(reached or as_of)
    hist = daily.filter(F.col("date_key") <= asof).select("date_key", F.col("daily_active_users").cast("double").alias("label"))
    if history_days is not None:
        hist = hist.filter(F.col("date_key") > F.date_sub(asof, history_days))
    future = daily.sparkSession.range(1, horizon_days + 1).select(
        F.date_add(asof, F.col("id").cast("int")).alias("date_key")
    )

    def prep(df: DataFrame) -> DataFrame:
        return df.withColumn("t", F.unix_date("date_key").cast("double")).withColumn(
            "dow", (F.dayofweek("date_key") - 1).cast("double")
        )

    pipe = Pipeline(stages=[
        OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True),
        VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="pred", regParam=0.0),
    ])
    model = pipe.fit(prep(hist))
    fitted = model.transform(prep(hist)).select(
        "date_key", F.lit(False).alias("is_forecast"), F.col("label").alias("daily_active_users"),
        F.greatest(F.col("pred"), F.lit(0.0)).alias("predicted_daily_active_users"),
    )
    ahead = model.transform(prep(future)).select(
        "date_key", F.lit(True).alias("is_forecast"), F.lit(None).cast("double").alias("daily_active_users"),
        F.greatest(F.col("pred"), F.lit(0.0)).alias("predicted_daily_active_users"),
    )
    return fitted.unionByName(ahead)


# An owner counts as recently active for so many days, and as gone quiet after so many without activity.
RECENT_DAYS, QUIET_DAYS = 90, 30
# Days back over which active days are counted as features, besides all days.
ACTIVITY_SPANS = [7, 14, 30, 90]


def activity_before(conversations: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per recently active owner and each of ``days``: how active it was up to that day, and whether it then went quiet.

    Repeated rows and versions don't matter, as each date counts once for an owner.
    """
    active = conversations.filter(is_live("is_deleted") & F.col("owner_id").isNotNull()).select("owner_id", day_bucket("created_at").alias("date")).distinct()
    past = F.datediff("day", "date")
    told = active.select("owner_id", "date", F.explode(F.array(*[F.lit(d) for d in days])).alias("day")).groupBy("owner_id", "day").agg(
        *[F.log1p(F.count_if(past.between(0, n - 1)).cast("double")).alias(f"days_{n}") for n in ACTIVITY_SPANS],
        F.log1p(F.count_if(past >= 0).cast("double")).alias("days_all"), F.min(F.when(past >= 0, past)).alias("since"),
        (F.count_if(past.between(-QUIET_DAYS, -1)) == 0).cast("double").alias("quiet"))
    return told.filter(F.col("since") <= RECENT_DAYS).withColumn("since", F.log1p(F.col("since").cast("double")))


def user_inactivity_risk(conversations: DataFrame, as_of: dt.date) -> DataFrame:
    """Probability that each recently active owner has no live conversation in the 30 days after ``as_of``.

    Learned at three earlier days, whose next 30 days all end by ``as_of``; later rows are
    never read. Where these days show no owner going quiet, or none staying, the risk is
    one over one more than the owner's active days.
    """
    known = conversations.filter(day_bucket("created_at") <= F.lit(as_of))
    history = activity_before(known, [as_of - dt.timedelta(days=QUIET_DAYS * i) for i in (1, 2, 3)])
    current = activity_before(known, [as_of])
    if history.select("quiet").distinct().count() < 2:
        return current.select("owner_id", (1 / (1 + F.expm1("days_all"))).alias("inactivity_risk"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[*[f"days_{n}" for n in ACTIVITY_SPANS], "days_all", "since"], outputCol="features"),
        LogisticRegression(labelCol="quiet", regParam=0.001),
    ]).fit(history)
    return model.transform(current).select("owner_id", vector_to_array("probability")[1].alias("inactivity_risk"))
