"""Volume trends of change logs: hourly forecasts and burst detection.

Both start from hourly counts, a map-side combined aggregation whose output
is small (keys times hours), and then fit per-group statistics with
aggregate functions, so no group of raw records is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.columns import utc_hour

HOUR_SECONDS = 3600


def hourly_counts(rows: DataFrame, group, time_col: str) -> DataFrame:
    """Rows per group and UTC hour of ``time_col``."""
    return rows.groupBy(*group, utc_hour(F.col(time_col)).alias("hour")).agg(
        F.count(F.lit(1)).alias("records")
    )


def without_loads(counts: DataFrame, group, size: Column, times: float = 5.0) -> DataFrame:
    """Hourly counts without the hours of bulk loads, which say nothing about normal traffic.

    An hour is a load if its ``size``, an aggregate over the group's rows of
    that hour, is more than ``times`` the 95th percentile of the group's hours.
    A forecast takes a load hour between two others as a quiet one.
    """
    group = list(group)
    sizes = counts.groupBy(*group, "hour").agg(size.alias("_size"))
    usual = sizes.groupBy(*group).agg(F.percentile_approx("_size", 0.95).alias("_usual"))
    loads = sizes.join(usual, group).where(F.col("_size") > F.lit(times) * F.col("_usual"))
    return counts.join(loads.select(*group, "hour"), [*group, "hour"], "left_anti")


def without_snapshot(changes: DataFrame, key: str = "id") -> DataFrame:
    """Changes ``(topic, partition, offset, key, ...)`` without the snapshot that opens a log partition.

    A snapshot gives every row once, so it ends where a row first comes again.
    A partition that lacks more records before its first one than it has up to
    there begins in the middle of a log and has no snapshot.
    """
    log = ["topic", "partition"]
    spans = changes.groupBy(*log, key).agg(F.min("offset").alias("_from"), F.max("offset").alias("_to"))
    bounds = spans.groupBy(*log).agg(F.min("_from").alias("_begin"), F.min(F.when(F.col("_from") < F.col("_to"), F.col("_to"))).alias("_latest"))
    # The first repeat is no later than the last record of any repeated row, so only few records are ranked.
    early = changes.join(F.broadcast(bounds), log).where(F.col("offset") <= F.col("_latest"))
    again = early.withColumn("_nth", F.row_number().over(Window.partitionBy(*log, key).orderBy("offset"))).where("_nth = 2")
    ends = again.groupBy(*log).agg(F.min("offset").alias("_end"), F.first("_begin").alias("_begin"))
    snapshots = ends.where(F.col("_begin") < F.col("_end") - F.col("_begin")).select(*log, "_end")
    return changes.join(F.broadcast(snapshots), log, "left").where(F.col("_end").isNull() | (F.col("offset") >= F.col("_end"))).drop("_end")


def fill_hours(counts: DataFrame, group) -> DataFrame:
    """Add zero-count hours between each group's first and last hour (quiet hours count too)."""
    group = list(group)
    span = counts.groupBy(*group).agg(F.min("hour").alias("_lo"), F.max("hour").alias("_hi"))
    hours = span.select(*group, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return hours.join(counts, [*group, "hour"], "left").select(*group, "hour", F.coalesce("records", F.lit(0)).alias("records"))


def forecast_hourly(counts: DataFrame, group, horizon_hours: int = 24) -> DataFrame:
    """Forecast the next ``horizon_hours`` of hourly volume per group.

    Model: a least-squares linear trend over time times an hour-of-day
    factor (mean volume at that hour of day over the overall mean).
    ``upper_95`` adds the 95th percentile of the residuals, a cap that the
    hourly volume should stay under about 95% of the time.
    """
    group = list(group)
    filled = fill_hours(counts, group)
    t = (F.unix_seconds("hour") / F.lit(HOUR_SECONDS)).alias("t")
    filled = filled.select(*group, "hour", t, (F.pmod(F.unix_seconds("hour"), F.lit(86400)) / F.lit(HOUR_SECONDS)).cast("int").alias("hod"), F.col("records").cast("double").alias("y"))
    fit = filled.groupBy(*group).agg(
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.avg("y").alias("mean_y"),
        F.max("hour").alias("last_hour"),
    )
    season = filled.groupBy(*group, "hod").agg(F.avg("y").alias("hod_mean"))
    season = season.join(fit.select(*group, "mean_y"), group).select(
        *group, "hod", F.when(F.col("mean_y") > 0, F.col("hod_mean") / F.col("mean_y")).otherwise(F.lit(1.0)).alias("factor")
    )
    fitted = filled.join(fit, group).join(season, [*group, "hod"])
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean_y"))
    resid = fitted.groupBy(*group).agg(F.percentile_approx(F.col("y") - trend * F.col("factor"), 0.95).alias("margin"))
    future = fit.select(
        *group,
        "slope",
        "intercept",
        "mean_y",
        F.explode(
            F.sequence(
                F.col("last_hour") + F.expr("INTERVAL 1 HOUR"),
                F.col("last_hour") + F.expr(f"INTERVAL {int(horizon_hours)} HOURS"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour"),
    )
    future = future.withColumn("t", F.unix_seconds("hour") / F.lit(HOUR_SECONDS)).withColumn("hod", (F.pmod(F.unix_seconds("hour"), F.lit(86400)) / F.lit(HOUR_SECONDS)).cast("int"))
    future = future.join(season, [*group, "hod"], "left").join(resid, group, "left")
    base = F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean_y"))
    point = F.greatest(F.lit(0.0), base * F.coalesce(F.col("factor"), F.lit(1.0)))
    upper = point + F.greatest(F.lit(0.0), F.coalesce(F.col("margin"), F.lit(0.0)))
    return future.select(*group, "hour", point.alias("forecast_records"), upper.alias("upper_95"))


def flag_bursts(counts: DataFrame, population, entity: str, quantile: float = 0.99, min_changes: int = 5) -> DataFrame:
    """Hourly counts far above their population: above its ``quantile`` and at least ``min_changes``.

    ``population`` names the columns that define comparable entities (for
    example feed and entity kind); the threshold per population comes from
    an approximate quantile sketch over all its (entity, hour) counts.
    """
    population = list(population)
    limits = counts.groupBy(*population).agg(F.percentile_approx("records", quantile, 10000).alias("_q"))
    limit = F.greatest(F.col("_q").cast("double"), F.lit(float(min_changes)))
    flagged = counts.join(F.broadcast(limits), population).withColumn("threshold", limit)
    return flagged.where(F.col("records") > F.col("threshold")).select(
        *population, entity, "hour", F.col("records").alias("changes"), "threshold"
    )
