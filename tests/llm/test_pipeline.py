"""The corpus pipeline, stage by stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from pulsewatch.llm.common import read_table


def test_stages_keep_the_columns_and_most_documents(spark, tables, scratch_dir):
    docs = read_table(spark, tables, "documents").withColumn("times", F.lit("own")).withColumn("rest", F.lit(None).cast("int"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        stage(spark, docs, tables).write.parquet(f"{scratch_dir}/{name}")
        after = spark.read.parquet(f"{scratch_dir}/{name}")
        if name != "pack":
            assert after.columns == columns
        if name == "language":
            assert after.count() >= 0.98 * before
        if name == "lines":
            assert after.count() == before
            assert after.where("n_chars <> length(text)").isEmpty()
        if name == "near_duplicates":
            assert 0.8 * before < after.count() < before
        if name == "mix":
            kept = docs
        docs = after
    assert docs.select("doc_id").distinct().join(kept, "doc_id", "left_anti").isEmpty()
    assert docs.where("octet_length(ids) <> 4 * length").isEmpty()
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("tokens")).where("tokens > 2048").isEmpty()


def test_stages_take_an_empty_table(spark, tables):
    docs = read_table(spark, tables, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
