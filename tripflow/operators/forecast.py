"""History-based forecasts and baselines of hourly borough flows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _net():
    return F.col("departing_people_count") - F.col("arriving_people_count")


def baseline_anomalies(
    hourly: DataFrame,
    train_first: dt.date = dt.date(2018, 11, 1),
    train_last: dt.date = dt.date(2018, 11, 30),
    score_first: dt.date = dt.date(2018, 12, 1),
    score_last: dt.date = dt.date(2018, 12, 31),
    z_threshold: float = 3.0,
) -> DataFrame:
    """Hours whose net outflow is far above the borough's usual level.

    Training learns mean and population std of net outflow per borough,
    UTC weekday and hour; scoring flags rows with z above the threshold
    where the profile has two or more training rows and std above zero.
    """
    rows = hourly.select(
        "borough", "hour_start", "hour", F.dayofweek("day").alias("weekday"), "day", _net().cast("bigint").alias("net")
    )
    wide = "decimal(38,0)"
    profile = (
        rows.where(F.col("day").between(F.lit(train_first), F.lit(train_last)))
        .groupBy("borough", "weekday", "hour")
        .agg(
            F.avg("net").alias("mean"),
            F.stddev_pop("net").alias("std"),
            F.count(F.lit(1)).cast(wide).alias("n"),
            F.sum("net").cast(wide).alias("s"),
            F.sum(F.col("net").cast(wide) * F.col("net").cast(wide)).alias("ss"),
        )
    )
    # n * variance, exact in integers: std > 0 and z > t are decided without
    # rounding (z = (n*net - s) / sqrt(n*ss - s^2)).
    spread = F.col("n") * F.col("ss") - F.col("s") * F.col("s")
    profile = profile.where((F.col("n") >= 2) & (spread > 0)).withColumn("spread", spread)
    scored = rows.where(F.col("day").between(F.lit(score_first), F.lit(score_last))).join(
        profile, ["borough", "weekday", "hour"]
    )
    lead = F.col("n") * F.col("net").cast(wide) - F.col("s")
    t2 = F.lit(float(z_threshold) ** 2).cast("decimal(38,6)")
    exceeds = (lead > 0) & (lead * lead > t2 * F.col("spread")) if z_threshold >= 0 else F.lit(True)
    z = (F.col("net") - F.col("mean")) / F.col("std")
    return scored.where(exceeds).select("borough", "hour_start", "net", "mean", "std", z.alias("z"))


def hour_profile(hourly: DataFrame, first: dt.date = dt.date(2018, 11, 1), last: dt.date = dt.date(2018, 11, 30)) -> DataFrame:
    """Typical arriving and departing people per borough, weekday and hour.

    Learned from the hourly rows of the UTC days ``first`` to ``last``; hours
    without events have no row and do not count as zeros.  ``weekday`` runs
    from 1 (Monday) to 7, ``std_net`` is the population standard deviation of
    departing minus arriving people.
    """
    training = hourly.where(F.col("day").between(F.lit(first), F.lit(last)))
    return training.groupBy("borough", (F.weekday("day") + 1).alias("weekday"), "hour").agg(
        F.count(F.lit(1)).alias("training_hours"),
        F.avg("arriving_people_count").alias("mean_arriving"),
        F.avg("departing_people_count").alias("mean_departing"),
        F.stddev_pop(_net()).alias("std_net"),
    )


def hourly_forecast(hourly: DataFrame, history_days: int = 7) -> DataFrame:
    """Next-day forecast of departing and arriving people per borough and hour.

    For each borough, every day from the day after its first day to the day
    after its last day is forecast hour by hour as the mean of the same
    hour over the preceding ``history_days`` days (an hour without events
    counts as zero).  Each hourly row contributes to the ``history_days``
    days after it, so the work is a fixed multiple of the hourly table.
    Rows for days with history also carry the actual values, for backtests.
    """
    span = hourly.groupBy("borough").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    contrib = hourly.select(
        "borough",
        "hour",
        "day",
        F.explode(F.sequence(F.lit(1), F.lit(history_days))).alias("ahead"),
        "departing_people_count",
        "arriving_people_count",
    ).withColumn("forecast_day", F.date_add("day", F.col("ahead")))
    sums = contrib.groupBy("borough", "forecast_day", "hour").agg(
        F.sum("departing_people_count").alias("dep_sum"), F.sum("arriving_people_count").alias("arr_sum")
    )
    with_span = sums.join(span, "borough").where(F.col("forecast_day") <= F.date_add("last_day", 1))
    days = F.least(F.lit(history_days), F.datediff("forecast_day", "first_day"))
    actual = hourly.select(
        "borough",
        F.col("day").alias("forecast_day"),
        "hour",
        F.col("departing_people_count").alias("actual_departing"),
        F.col("arriving_people_count").alias("actual_arriving"),
    )
    joined = with_span.join(actual, ["borough", "forecast_day", "hour"], "left")
    in_history = F.col("forecast_day") <= F.col("last_day")
    return joined.select(
        "borough",
        "forecast_day",
        "hour",
        F.timestamp_add("HOUR", F.col("hour"), F.col("forecast_day").cast("timestamp")).alias("hour_start"),
        (F.col("dep_sum") / days).alias("departing_people_forecast"),
        (F.col("arr_sum") / days).alias("arriving_people_forecast"),
        days.cast("int").alias("history_days"),
        F.when(in_history, F.coalesce("actual_departing", F.lit(0))).cast("bigint").alias("actual_departing"),
        F.when(in_history, F.coalesce("actual_arriving", F.lit(0))).cast("bigint").alias("actual_arriving"),
    )


def forecast_accuracy(forecast: DataFrame) -> DataFrame:
    """Per borough: how far the next-day hourly forecast was from the actual
    flows, over forecast hours that have actuals.

    hours: forecast hours scored; departing_mae / arriving_mae: mean
    absolute error in people; departing_bias: mean of forecast minus actual.
    """
    scored = forecast.where(F.col("actual_departing").isNotNull())
    dep_err = F.col("departing_people_forecast") - F.col("actual_departing")
    arr_err = F.col("arriving_people_forecast") - F.col("actual_arriving")
    return scored.groupBy("borough").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.abs(dep_err)).alias("departing_mae"),
        F.avg(F.abs(arr_err)).alias("arriving_mae"),
        F.avg(dep_err).alias("departing_bias"),
    )
