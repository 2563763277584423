"""Chart series as tables, in place of rendered images.

Each chart is a long table ``(panel, series, x, value)`` that any plotting tool or dashboard
can draw; axis limits and point labels are columns too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.functions import fmt_fixed

# Headroom above the tallest point of each feed panel.
PANEL_HEADROOM = {"dau": 1.3, "likes_views": 1.2, "ctr": 1.3}


def feed_chart_data(daily: DataFrame) -> DataFrame:
    """``panel, series, day, value, label, y_max`` for the DAU, likes-and-views and CTR panels."""
    long = daily.select(
        "day", *[F.col(c).cast("double").alias(c) for c in ("dau", "likes", "views", "ctr")]
    ).unpivot("day", ["dau", "likes", "views", "ctr"], "series", "value")
    panel = (
        F.when(F.col("series") == "dau", F.lit("dau"))
        .when(F.col("series") == "ctr", F.lit("ctr"))
        .otherwise(F.lit("likes_views"))
    )
    long = long.withColumn("panel", panel)
    label = (
        F.when(F.col("value").isNull(), F.lit(None).cast("string"))
        .when(F.col("panel") == "ctr", fmt_fixed(F.col("value"), 4))
        .otherwise(F.format_string("%d", F.col("value").cast("bigint")))
    )
    headroom = (
        F.when(F.col("panel") == "likes_views", F.lit(PANEL_HEADROOM["likes_views"]))
        .when(F.col("panel") == "dau", F.lit(PANEL_HEADROOM["dau"]))
        .otherwise(F.lit(PANEL_HEADROOM["ctr"]))
    )
    y_max = F.max("value").over(Window.partitionBy("panel")) * headroom
    return long.select("panel", "series", "day", "value", label.alias("label"), y_max.alias("y_max"))


def app_chart_data(acquisition: DataFrame, week_over_week: DataFrame, hourly: DataFrame) -> DataFrame:
    """``panel, series, x, value`` for acquisition, retention and hourly-users panels."""
    acq = acquisition.select(
        F.concat(F.col("service"), F.lit("_acquisition")).alias("panel"),
        F.date_format("start_date", "yyyy-MM-dd").alias("x"),
        F.col("ads").cast("double").alias("ads"),
        F.col("organic").cast("double").alias("organic"),
    ).unpivot(["panel", "x"], ["ads", "organic"], "series", "value")
    ret = week_over_week.select(
        F.lit("retention").alias("panel"),
        F.concat_ws(" ", "service", "week").alias("series"),
        F.col("short_date").alias("x"),
        F.col("norm_retention").cast("double").alias("value"),
    )
    hours = hourly.select(
        F.lit("hourly").alias("panel"),
        F.concat(F.col("service"), F.lit(" "), F.coalesce(F.col("os"), F.lit("n/a"))).alias("series"),
        F.lpad(F.col("hour").cast("string"), 2, "0").alias("x"),
        F.col("active_users").cast("double").alias("value"),
    )
    cols = ["panel", "series", "x", "value"]
    return acq.select(*cols).unionByName(ret.select(*cols)).unionByName(hours.select(*cols))


def alert_chart_data(smoothed: DataFrame, flags: DataFrame) -> DataFrame:
    """``metric, series, ts, value``: value, high and low lines of every alerting metric."""
    alerting = flags.where(F.col("alert") == 1).select("metric")
    # One row per alerting metric: bounded by the configured metric list.
    rows = smoothed.join(F.broadcast(alerting), "metric", "left_semi")
    return (
        rows.select("metric", "ts", "value", "high", "low")
        .unpivot(["metric", "ts"], ["value", "high", "low"], "series", "value")
        .select("metric", "series", "ts", "value")
    )
