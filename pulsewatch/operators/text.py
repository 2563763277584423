"""Report and alert messages built as ordinary DataFrame rows.

Messages are assembled on the executors from small aggregates: every piece of a message
becomes a ``(position, line)`` row, and one global aggregate joins the lines in order. No
value is collected to the driver and no frames are cross-joined.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions import date_lit, fmt_fixed, fmt_short
from pulsewatch.operators.anomaly import DIP, FLAT, PEAK

# Alert header markers: green circle (peak), red circle (dip), yellow circle (flat).
MARKERS = {PEAK: "\U0001f7e2", DIP: "\U0001f534", FLAT: "\U0001f7e1"}
WORDS = {PEAK: "PEAK", DIP: "DIP", FLAT: "FLAT"}

PERIOD_METRICS = ("dau", "new_users", "events_per_user")
PERIOD_SERVICES = ("feed", "msg", "both")


def _int_text(col: Column) -> Column:
    return F.when(col.isNull(), F.lit("n/a")).otherwise(F.format_string("%d", col.cast("bigint")))


def feed_report_text(snapshot: DataFrame) -> DataFrame:
    """``day, text``: the Markdown feed report for the snapshot day (no row for no snapshot)."""
    text = F.concat_ws(
        "\n",
        F.lit("*Feed report."),
        F.concat(F.lit("Metrics for yesterday ("), F.date_format("day", "yyyy-MM-dd"), F.lit("):*")),
        F.concat(F.lit("DAU: `"), _int_text(F.col("dau")), F.lit("`")),
        F.concat(F.lit("Views: `"), _int_text(F.col("views")), F.lit("`")),
        F.concat(F.lit("Likes: `"), _int_text(F.col("likes")), F.lit("`")),
        F.concat(F.lit("CTR: `"), fmt_fixed(F.col("ctr"), 2), F.lit("`")),
    )
    return snapshot.select("day", text.alias("text"))


def period_comparison(dau: DataFrame, new_users: DataFrame, per_user: DataFrame, as_of: datetime) -> DataFrame:
    """``metric, service, current, prev_day, prev_week``: nine rows, values of ``D-1``, ``D-2``, ``D-8``.

    Inputs are the ``day, feed, msg, both`` frames of service DAU, new users and events
    per user for those days. No deltas are computed.
    """
    d = date_lit(as_of.date())
    tagged = None
    for name, frame in zip(PERIOD_METRICS, (dau, new_users, per_user)):
        part = frame.select(
            F.lit(name).alias("metric"),
            F.datediff(d, F.col("day")).alias("offset"),
            *[F.col(s).cast("double").alias(s) for s in PERIOD_SERVICES],
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    long = tagged.unpivot(["metric", "offset"], list(PERIOD_SERVICES), "service", "value")
    wide = long.groupBy("metric", "service").agg(
        F.max(F.when(F.col("offset") == 1, F.col("value"))).alias("current"),
        F.max(F.when(F.col("offset") == 2, F.col("value"))).alias("prev_day"),
        F.max(F.when(F.col("offset") == 8, F.col("value"))).alias("prev_week"),
    )
    return wide


def comparison_order() -> list[Column]:
    """Sort keys that list a comparison as dau, new_users, events_per_user; feed, msg, both."""
    return [
        F.array_position(F.array(*[F.lit(m) for m in PERIOD_METRICS]), F.col("metric")),
        F.array_position(F.array(*[F.lit(s) for s in PERIOD_SERVICES]), F.col("service")),
    ]


def _comparison_value(col: Column, metric: Column) -> Column:
    return F.when(metric == "events_per_user", fmt_short(col)).otherwise(_int_text(col))


def app_report_text(
    total_activity: DataFrame, dau: DataFrame, new_users: DataFrame, comparison: DataFrame, as_of: datetime
) -> DataFrame:
    """``day, text``: the application report for ``D-1`` as plain text.

    Inputs are the one-row headline frames (``activity_sum``, ``dau``, ``new_users``) and the
    nine-row period comparison of the report time ``as_of``.
    """
    report_day = date_lit(as_of.date())
    headline = (
        total_activity.select(report_day.alias("report_day"), F.col("activity_sum").alias("activity"))
        .join(dau.select(report_day.alias("report_day"), "dau"), "report_day")
        .join(new_users.select(report_day.alias("report_day"), "new_users"), "report_day")
    )
    keyed = comparison.withColumn("report_day", report_day)
    return render_app_reports(headline, keyed).select("day", "text")


def render_app_reports(headline: DataFrame, comparison: DataFrame) -> DataFrame:
    """``report_day, day, text`` for every report day.

    ``headline`` has one row per ``report_day`` with ``activity``, ``dau`` and ``new_users``
    of the day before; ``comparison`` has the nine ``metric, service, current, prev_day,
    prev_week`` rows of each report day.
    """
    day = F.date_sub("report_day", 1)
    head_lines = [
        F.concat(F.lit("Application report for "), F.date_format(day, "dd-MM-yyyy")),
        F.concat(F.lit("App DAU: "), _int_text(F.col("dau"))),
        F.concat(F.lit("New users: "), _int_text(F.col("new_users"))),
        F.concat(F.lit("Activity: "), _int_text(F.col("activity"))),
        F.lit("Application metrics by service."),
        F.lit("(Values a day / a week ago)"),
        F.lit("DAU - active users"),
    ]
    headings = [(10, "New users"), (14, "Average user activity")]
    entries = [F.struct(F.lit(i).alias("pos"), line.alias("line")) for i, line in enumerate(head_lines)]
    entries += [F.struct(F.lit(pos).alias("pos"), F.lit(line).alias("line")) for pos, line in headings]
    head = headline.select("report_day", F.inline(F.array(*entries)))
    metric = F.col("metric")
    metric_base = F.when(metric == "dau", F.lit(7)).when(metric == "new_users", F.lit(11)).otherwise(F.lit(15))
    service_pos = F.array_position(F.array(*[F.lit(s) for s in PERIOD_SERVICES]), F.col("service")).cast("int") - 1
    label = F.when(F.col("service") == "feed", F.lit("Feed")).when(F.col("service") == "msg", F.lit("Msg")).otherwise(F.lit("Both"))
    body = comparison.select(
        "report_day",
        (metric_base + service_pos).alias("pos"),
        F.concat(
            label,
            F.lit(": "),
            _comparison_value(F.col("current"), metric),
            F.lit(" ("),
            _comparison_value(F.col("prev_day"), metric),
            F.lit(", "),
            _comparison_value(F.col("prev_week"), metric),
            F.lit(")"),
        ).alias("line"),
    )
    lines = head.unionByName(body)
    return join_lines(lines, ["report_day"]).select("report_day", F.date_sub("report_day", 1).alias("day"), "text")


def join_lines(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per key with ``text``: the ``line`` values ordered by ``pos``, joined by line feeds.

    A message has a fixed, small number of lines, so collecting them per key is bounded.
    """
    ordered = F.array_sort(F.collect_list(F.struct("pos", "line")))
    text = F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").alias("text")
    return lines.groupBy(*(keys or [])).agg(text)


def alert_text(deviations: DataFrame) -> DataFrame:
    """``metric, ts, text``: the alert message of each alerting metric."""
    dirn = F.col("direction")
    marker = F.when(dirn == PEAK, F.lit(MARKERS[PEAK])).when(dirn == DIP, F.lit(MARKERS[DIP])).otherwise(F.lit(MARKERS[FLAT]))
    word = F.when(dirn == PEAK, F.lit(WORDS[PEAK])).when(dirn == DIP, F.lit(WORDS[DIP])).otherwise(F.lit(WORDS[FLAT]))
    percent = F.when(F.col("deviation").isNull(), F.lit("n/a")).otherwise(
        F.concat(fmt_fixed(F.col("deviation") * 100.0, 0), F.lit("%"))
    )
    text = F.concat_ws(
        "\n",
        F.concat(F.repeat(marker, 5), F.lit(" *"), word, F.lit("*")),
        F.concat(F.lit("*Anomalous value of metric "), F.col("metric"), F.lit("!*")),
        F.concat(F.lit("Metric value: *"), fmt_fixed(F.col("value"), 2), F.lit("*")),
        F.concat(F.lit("Deviation *"), percent, F.lit("*")),
    )
    return deviations.select("metric", "ts", text.alias("text"))
