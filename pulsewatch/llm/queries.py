"""The runnable queries over the tables ``documents``, ``embeddings``, ``labels`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm import (
    fill_in_middle, fingerprints, language, line_templates, mixing, near_vectors, packing, personal_data, sharding, top_scores, toxicity, whitening,
)
from pulsewatch.llm.common import checkpointed, read_table

#: Length of the training sequences, in tokens.
SEQUENCE_TOKENS = 2048

#: Weights of the sources in turn, words of the mix per word of the corpus, and how often a
#: source may be repeated.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
MIX_SHARE = 1.5
MOST_PASSES = 2.0

#: Sampling weight of documents by their quality label; others weigh 1.
GOOD_WEIGHT, POOR_WEIGHT = 2.0, 0.5

SHARDS = 24


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, each with its place in a training sequence."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), SEQUENCE_TOKENS, packing.vocabulary_path())
    return packing.pack(checkpointed(packing.summarised(pieces)), SEQUENCE_TOKENS)


def quality_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling weights of the labelled documents."""
    labels = read_table(spark, tables_dir, "labels").where("quality is not null")
    return labels.select("doc_id", F.when(F.col("quality") > 0, GOOD_WEIGHT).otherwise(POOR_WEIGHT).alias("weight"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of every document."""
    documents = read_table(spark, tables_dir, "documents")
    return mixing.words_taken(documents, SOURCE_WEIGHTS, MIX_SHARE, MOST_PASSES, quality_weights(spark, tables_dir))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without boilerplate lines, and how long it was before."""
    documents = read_table(spark, tables_dir, "documents").withColumn("chars_before", F.length("text"))
    return line_templates.drop_recurring_lines(documents).select("doc_id", "text", "chars_before")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, counted by kind."""
    found = personal_data.personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in personal_data.BASE_KINDS]
    counts = [(F.size("spans") - c).cast("long").alias(f"n_{kind}") for kind, c in zip(personal_data.BASE_KINDS, counts)]
    return found.select(
        "doc_id", *counts,
        F.sha2(personal_data.span_list(base), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned without the quarter that is held out."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    samples = language.language_samples(documents.where(~held_out))
    found = language.language_of(F.col("text"), samples)
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document, and its shard once there is one more."""
    sharded = sharding.shard_documents(read_table(spark, tables_dir, "documents"), SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates that it belongs to."""
    return fingerprints.near_duplicate_groups(read_table(spark, tables_dir, "documents"), words_in_shingle=3, max_bits=3)


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all embeddings: links and component of every vector."""
    return near_vectors.linked_vectors(read_table(spark, tables_dir, "embeddings"), least_cosine=0.9)


def best_matching_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches, by integer inner product, of every hundredth embedding."""
    return top_scores.top_scores(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight main components, uncorrelated and of equal variance.

    ``deviation`` is null where it exceeds a long; the operator itself returns it in full.
    """
    found = whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=8)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def documents_with_middle_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document is cut to train filling in the middle, with checksums of the new and the restored text."""
    cut = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restored_text(F.col("fim.output"), F.col("fim.form"))
    return cut.select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2("fim.output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned without the fifth of the labels that is held out."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.learned_toxicity(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
