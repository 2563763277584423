"""Many users' groups are dealt to all of a session's tasks, and streams take a long backlog in parts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pulsewatch.operators import segments, visits
from pulsewatch.streaming import ingest, replay
from tests.conftest import data_dir, ts


def test_segments_of_alerts_are_counted_in_all_tasks(spark):
    starts = spark.createDataFrame([(ts("2026-12-01 10:00"),), (ts("2026-12-01 10:15"),)], "ts timestamp_ntz")
    rows = spark.range(100).selectExpr("id AS user_id", "TIMESTAMP_NTZ'2026-12-01 10:01:00' + make_dt_interval(0, 0, 0, id) AS time", "'view' AS action", *[f"'a' AS {d}" for d in ("source", "os", "country")], "1 AS exp_group")
    for count in (segments._segment_counts, segments._combination_counts):
        counted = count(rows, starts, {"views": F.col("action") == "view"})
        assert {(r.users, r.views) for r in counted.collect()} == {(100, 100)}
        # One shuffle of a given size brings a user's rows together, and one adds up the groups.
        plan = counted._jdf.queryExecution().executedPlan().toString()
        final = plan.partition("Initial Plan")[2] or plan
        assert "REPARTITION_BY_NUM" in final and final.count("Exchange hashpartitioning") == 2


def test_visits_are_joined_in_all_tasks(spark):
    found = visits.join_visits(spark.range(100).selectExpr(
        "id AS user_id", "TIMESTAMP_NTZ'2026-12-01 10:00:00' AS started", "TIMESTAMP_NTZ'2026-12-01 10:10:00' AS ended", *[f"1L AS {c}" for c in visits.COUNTS]
    ), 30)
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert found.count() == 100


def test_a_stream_takes_a_backlog_in_parts(spark, scratch_dir):
    folder = f"{scratch_dir}/logs"
    for name in ("feed_actions", "message_actions"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    sink = ingest.run_stream_ingest(spark, folder, f"{scratch_dir}/out", max_bytes=1)
    assert len([name for name in os.listdir(f"{scratch_dir}/out/_checkpoint/commits") if name.isdigit()]) == 3
    stored = sum(ingest.read_stream_ingested(spark, sink, status).count() for status in ("good", "quarantine"))
    assert stored == sum(spark.read.parquet(f"{folder}/{name}.parquet").count() for name in ("feed_actions", "message_actions"))


def test_landing_days_are_laid_out_in_one_pass_over_the_logs(spark, scratch_dir):
    landed = [f"2026-12-0{day} 10:00:00" for day in (1, 2, 3, 4)]
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(service):
        reads.add(1)
        return service

    rows = spark.createDataFrame([("feed", k, "view", ts(t), ts(t)) for k, t in enumerate(landed)], "service string, user_id long, action string, time timestamp_ntz, ingested_at timestamp_ntz")
    replay.lay_out_landing_days(spark, rows.withColumn("service", read("service")), f"{scratch_dir}/landed", files_per_day=2)
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/landed").where("time is not null")
    assert sorted(r.user_id for r in stored.collect()) == [0, 1, 2]  # the last moment waits
    assert os.path.isdir(f"{scratch_dir}/landed_by_day") and reads.value == 3
