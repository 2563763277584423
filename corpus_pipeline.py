"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables, and returns a DataFrame. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm import fingerprints, language, line_templates, mixing, packing, queries
from pulsewatch.llm.common import read_table
from pulsewatch.sources.storage import job_root, new_batch_id

#: Documents are rejected only if two languages need the same bytes to within about 1 %.
LEAST_LANGUAGE_SCORE = 0.05

#: Sequences that one task fills with token ids: about 8 MB.
SEQUENCES_PER_TASK = 1_000


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no letters, or too narrow a margin."""
    return language.keep_identified(docs, language.language_samples(docs), LEAST_LANGUAGE_SCORE)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take boilerplate lines out of the texts; every document stays."""
    cleaned = line_templates.drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return fingerprints.keep_one_of_each_group(docs, words_in_shingle=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that the sources reach their target weights."""
    return mixing.mixed_documents(
        docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE, queries.MOST_PASSES, queries.quality_weights(spark, sf_dir)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token pieces, ids included, and lay them out in training sequences."""
    pieces = packing.token_pieces(docs, queries.SEQUENCE_TOKENS, packing.vocabulary_path())
    return packing.pack(pieces, queries.SEQUENCE_TOKENS, SEQUENCES_PER_TASK)


STAGES = [
    ("language", identify_language),
    ("lines", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    The result of each stage is stored below the session's ``spark.checkpoint.dir`` and read
    again, so a lost executor never sets the run back by more than a stage.
    """
    root = f"{job_root(spark, sf_dir, 'corpus')}/{new_batch_id()}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
