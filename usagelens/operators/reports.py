"""Reports over the stored series and the account mart.

The inputs here are already aggregated (one row per day, week or account),
so these are small jobs; they still run on Spark so they compose with the
models without moving data to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import ratio

LIFETIME_METRICS = [
    "total_user_count",
    "total_conversation_count",
    "total_conversation_length_minutes",
    "engaged_conversation_count",
    "engaged_conversation_length_minutes",
    "seat_utilization_percentage",
    "average_conversation_length_minutes",
]
HORIZON_METRICS = [
    "user_signups",
    "conversation_count",
    "conversation_length_minutes",
    "engaged_conversation_count",
    "engaged_conversation_length_minutes",
    "average_conversation_length_minutes",
]


def daily_engagement_rate(daily: DataFrame) -> DataFrame:
    """Adds engaged / active users per day (a 0..1 ratio; NULL without active users)."""
    return daily.withColumn("percent_engaged_users", ratio("daily_engaged_users", "daily_active_users"))


def weekly_engagement_rate(weekly: DataFrame) -> DataFrame:
    return weekly.withColumn("percent_engaged_users", ratio("weekly_engaged_users", "weekly_active_users"))


def describe_metrics(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Quartiles interpolate linearly at position q(n - 1), as pandas does.
    One row per column even for empty input (count 0, the rest NULL).
    """
    frames = []
    for c in cols:
        x = F.col(c).cast("double")
        q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        frames.append(
            df.agg(
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"),
                q.alias("q"),
                F.max(x).alias("max"),
            ).select(
                F.lit(c).alias("metric"),
                F.col("count").cast("long"),
                "mean",
                "std",
                "min",
                F.col("q")[0].alias("p25"),
                F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p75"),
                "max",
            )
        )
    return reduce(DataFrame.unionByName, frames)


def weekly_duration_summary(weekly: DataFrame) -> DataFrame:
    """Total minutes over weeks, mean per week, and the unweighted mean of minutes per
    active user over weeks that had active users (other weeks are skipped)."""
    m = F.col("weekly_total_conversation_length_minutes")
    return weekly.agg(
        F.coalesce(F.sum(m), F.lit(0)).cast("long").alias("total_minutes"),
        F.avg(m.cast("double")).alias("mean_minutes_per_week"),
        F.avg(ratio(m, "weekly_active_users")).alias("mean_minutes_per_user_week"),
    )


def weekly_frequency_summary(weekly: DataFrame) -> DataFrame:
    """Sum and mean over weeks of conversations per user (zero weeks count as 0)."""
    r = F.col("weekly_conversation_count_per_user")
    return weekly.agg(
        F.coalesce(F.sum(r), F.lit(0.0)).alias("sum_conversations_per_user"),
        F.avg(r).alias("mean_conversations_per_user"),
    )


def weekly_conversation_volume(weekly: DataFrame) -> DataFrame:
    """Conversations per user times active users: the week's conversation volume."""
    return weekly.select(
        "week_start_date",
        "weekly_active_users",
        (F.col("weekly_conversation_count_per_user") * F.col("weekly_active_users")).cast("double").alias(
            "weekly_conversation_volume"
        ),
    )


def account_vs_average(mart: DataFrame, metrics: list[str] = LIFETIME_METRICS) -> DataFrame:
    """Per (account, metric): the account's value beside the metric's mean over accounts.

    The means form a table with one row per metric, joined back by broadcast.
    """
    long = mart.select(
        "billing_account_id",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("r"),
    ).select("billing_account_id", "r.metric", "r.value")
    means = long.groupBy("metric").agg(F.avg("value").alias("metric_average"))
    return long.join(F.broadcast(means), "metric").select("billing_account_id", "metric", "value", "metric_average")


def account_horizon_profile(mart: DataFrame, metrics: list[str] = HORIZON_METRICS,
                            horizons: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """One row per (account, metric, look-back) with the mart's ``metric_Nd`` value."""
    cells = [
        F.struct(F.lit(m).alias("metric"), F.lit(n).alias("horizon_days"),
                 F.col(f"{m}_{n}d").cast("double").alias("value"))
        for m in metrics
        for n in horizons
    ]
    return mart.select("billing_account_id", F.explode(F.array(*cells)).alias("r")).select(
        "billing_account_id", "r.metric", "r.horizon_days", "r.value"
    )


def first_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``key``, in ascending order."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def week_over_week_change(weekly: DataFrame) -> DataFrame:
    """Weekly active users against the week exactly seven days earlier (NULL when absent)."""
    prev = weekly.select(
        F.date_add("week_start_date", 7).alias("week_start_date"),
        F.col("weekly_active_users").alias("previous_week_active_users"),
    )
    out = weekly.select("week_start_date", "weekly_active_users").join(prev, "week_start_date", "left")
    change = F.col("weekly_active_users") - F.col("previous_week_active_users")
    return out.select(
        "week_start_date",
        "weekly_active_users",
        "previous_week_active_users",
        change.alias("change"),
        ratio(change, "previous_week_active_users").alias("pct_change"),
    )


def trend_fit(weekly: DataFrame) -> DataFrame:
    """Least-squares line through weekly active users against weeks since the first week.

    Sums over day numbers are kept as exact integers so the centred sums of
    squares are exact; the slope is per week and the intercept is the fitted
    value at the first week. r_squared is NULL when all values are equal.
    """
    d = F.unix_date("week_start_date").cast("long")
    y = F.col("weekly_active_users").cast("long")
    s = weekly.agg(
        F.count("*").alias("n"),
        F.sum(d).alias("sd"),
        F.sum(y).alias("sy"),
        F.sum(d * d).alias("sdd"),
        F.sum(d * y).alias("sdy"),
        F.sum(y * y).alias("syy"),
        F.min(d).alias("dmin"),
    )
    n = F.col("n")
    sxx = n * F.col("sdd") - F.col("sd") * F.col("sd")
    sxy = n * F.col("sdy") - F.col("sd") * F.col("sy")
    syy = n * F.col("syy") - F.col("sy") * F.col("sy")
    ok = n >= 2
    slope_per_day = sxy.cast("double") / sxx.cast("double")
    slope = F.when(ok, slope_per_day * 7)
    mean_x = (F.col("sd").cast("double") / n - F.col("dmin")) / 7
    intercept = F.when(ok, F.col("sy").cast("double") / n - slope * mean_x)
    r2 = F.when(ok & (syy != 0), (sxy.cast("double") * sxy.cast("double")) / (sxx.cast("double") * syy.cast("double")))
    return s.select(n.cast("long").alias("n_weeks"), slope.alias("slope"), intercept.alias("intercept"),
                    r2.alias("r_squared"))


def length_distribution(minutes: DataFrame, col: str = "minutes") -> DataFrame:
    """Exact count, mean, min, interpolated quartiles and 90th percentile, and max.

    ``percentile`` keeps a count per distinct value and merges them across
    partitions, so its state grows with the number of distinct lengths, not rows.
    """
    x = F.col(col)
    q = F.percentile(x, F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.9)]))
    return minutes.agg(
        F.count(x).alias("row_count"),
        F.avg(x).alias("mean"),
        F.min(x).alias("min"),
        q.alias("q"),
        F.max(x).alias("max"),
    ).select(
        F.col("row_count").cast("long"),
        "mean",
        F.col("min").cast("long"),
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        F.col("q")[3].alias("p90"),
        F.col("max").cast("long"),
    )


def approx_length_quantiles(minutes: DataFrame, col: str = "minutes", accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile; rank error at most 1/``accuracy`` of n."""
    x = F.col(col)
    q = F.percentile_approx(x, [0.25, 0.5, 0.75, 0.9], accuracy)
    return minutes.agg(F.count(x).alias("row_count"), q.alias("q")).select(
        F.col("row_count").cast("long"),
        *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def seat_overage(mart: DataFrame) -> DataFrame:
    """Accounts with more users than seats, and by how many."""
    return mart.filter(F.col("seat_utilization_percentage") > 1).select(
        "billing_account_id",
        "seat_quantity",
        "total_user_count",
        (F.col("total_user_count") - F.col("seat_quantity")).alias("excess_users"),
        "seat_utilization_percentage",
    )


def seat_utilization_ranking(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the highest seat utilization, ties by account id."""
    order = [F.desc("seat_utilization_percentage"), F.asc("billing_account_id")]
    top = mart.filter(F.col("seat_utilization_percentage").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "billing_account_id",
        "seat_quantity",
        "total_user_count",
        "seat_utilization_percentage",
    )


def activity_by_plan(mart: DataFrame, accounts: DataFrame) -> DataFrame:
    """Mart accounts rolled up per subscription type as stored (NULL is its own group)."""
    plans = accounts.select("billing_account_id", "subscription_type")
    return (
        mart.join(plans, "billing_account_id", "left")
        .groupBy("subscription_type")
        .agg(
            F.count("*").alias("account_count"),
            F.sum("seat_quantity").alias("total_seats"),
            F.sum("total_user_count").alias("total_users"),
            F.sum("total_conversation_length_minutes").alias("total_conversation_minutes"),
        )
        .withColumn("minutes_per_user", ratio("total_conversation_minutes", "total_users"))
    )


def column_totals(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: sum, mean and maximum of each column (``<col>_sum``, ``_mean``, ``_max``)."""
    aggs = []
    for c in cols:
        aggs += [F.sum(c).alias(f"{c}_sum"), F.avg(c).alias(f"{c}_mean"), F.max(c).alias(f"{c}_max")]
    return df.agg(*aggs)


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Ascending sort with NULL keys last."""
    return df.orderBy(F.col(key).asc_nulls_last())
