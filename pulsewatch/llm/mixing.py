"""Mixing of sources to target weights by weighted sampling without replacement.

A source's target is a number of words. Complete passes over the source come first; what
remains is filled by Efraimidis-Spirakis sampling: every document draws an exponential key
whose rate is its quality weight, and the documents with the smallest keys are taken until
their words fill the rest of the budget. Everything is DataFrame work on one small row per
document; texts are only read to count their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.llm.common import checkpointed, join_small, word_count

#: Slices of the key range into which the documents of one source are split to add them up.
SLICES = 1024


def source_targets(totals: DataFrame, weights: list[float], share: float, most_passes: float) -> DataFrame:
    """Words to take from each source, from ``source`` and its ``source_size``.

    The sources, in code point order with null last, weigh ``weights`` in turn and share
    ``share`` times all words by weight. A target stops at ``most_passes`` times its source, and
    the excess goes to the other sources by weight until none is above. So all sources fill up
    to one level of words per unit of weight, except those that reach their limit below it.
    The work is on one row per source.
    """
    by_name = F.col("source").asc_nulls_last()
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at", "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    sources = (
        totals.withColumn("place", F.row_number().over(Window.orderBy(by_name)) - 1)
        .withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), F.col("place") % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(most_passes)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    )
    # The first source, in the order in which they fill up, that stays below its limit.
    first_open = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "place", "level"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(first_open["level"] * F.col("weight"), F.col("limit")))
    return sources.select("source", "source_size", target.alias("target"))


def with_sampling_key(documents: DataFrame, quality: DataFrame | None, seed: int) -> DataFrame:
    """Add ``mix_key``: exponential with the document's quality weight as its rate.

    ``quality`` has ``doc_id`` and a positive ``weight``; documents without one weigh 1. The key
    follows from the id and the seed, so reruns agree.
    """
    uniform = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) + F.lit(0.5)) / F.lit(float(1 << 53))
    if quality is None:
        return documents.withColumn("mix_key", -F.log(uniform))
    rated = quality.where("weight > 0 and doc_id is not null").groupBy("doc_id").agg(F.avg("weight").alias("mix_weight"))
    joined = join_small(documents, rated, "doc_id", "left")
    return joined.withColumn("mix_key", -F.log(uniform) / F.coalesce("mix_weight", F.lit(1.0))).drop("mix_weight")


def plan_mix(
    documents: DataFrame, weights: list[float], share: float, most_passes: float, quality: DataFrame | None = None, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """What to take of each document, and of each source.

    The first table has ``doc_id``, ``source``, ``size`` (words) and ``mix_key``. The second has
    for each source its ``source_size``, its ``target``, the number of complete ``passes``, and
    ``last``: key and id of the last document of the fractional pass, or null if it takes none.
    """
    sized = checkpointed(with_sampling_key(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), quality, seed))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = checkpointed(
        source_targets(totals, weights, share, most_passes)
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    )

    # Prefix sums in two steps, so that no task sees a whole source: first the words before each
    # slice of the key range, then, in the slice where the budget ends, those before each document.
    sliced = sized.withColumn("slice", _slice())
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    rests = targets.select(F.col("source").alias("of"), "rest")
    starts = (
        sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
        .withColumn("words_before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(rests, F.col("source").eqNullSafe(F.col("of")))
        .where("words_before <= rest")
        .groupBy("of", "rest").agg(F.max(F.struct("slice", "words_before")).alias("end"))
        .select("of", "rest", F.col("end.slice").alias("end_slice"), "end.words_before")
    )
    starts = checkpointed(starts)
    running = Window.partitionBy("source").orderBy("mix_key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A document is taken if at least half of it fits, so a source ends within half a document
    # of its target.
    middle = F.col("words_before") + F.sum("size").over(running) - F.col("size") / 2
    last = (
        join_small(sliced, starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("end_slice")))
        .withColumn("middle", middle).where("middle <= rest")
        .groupBy("of").agg(F.max(F.struct("mix_key", "doc_id")).alias("last"))
    )
    ends = starts.select("of", "end_slice").join(last.withColumnRenamed("of", "last_of"), F.col("of").eqNullSafe(F.col("last_of")), "left")
    plan = targets.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
    return sized, checkpointed(plan.select(F.struct("source").alias("of_source"), "source_size", "target", "passes", "end_slice", "last"))


def _slice() -> Column:
    return F.floor((F.lit(1.0) - F.exp(-F.col("mix_key"))) * SLICES)


def _times_taken(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the sources' plan to rows with ``source``, ``doc_id`` and ``mix_key``; add ``times``."""
    in_last_pass = (_slice() < F.col("end_slice")) | (
        (_slice() == F.col("end_slice")) & (F.struct("mix_key", "doc_id") <= F.col("last"))
    )
    joined = join_small(keyed, plan, F.col("source").eqNullSafe(F.col("of_source.source")))
    return joined.withColumn("times", F.col("passes") + F.when(in_last_pass, 1).otherwise(0))


def words_taken(
    documents: DataFrame, weights: list[float], share: float, most_passes: float, quality: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of its source) and
    ``taken`` (repeats counted). A null text has no words. Rows that share an id draw the same
    key; rows without an id draw one key together. Null is a source of its own. An empty table
    gives no rows.
    """
    sized, plan = plan_mix(documents, weights, share, most_passes, quality, seed)
    return _times_taken(sized, plan).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mixed_documents(
    documents: DataFrame, weights: list[float], share: float, most_passes: float, quality: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns.

    The rules are those of ``words_taken``. Documents that aren't taken are absent.
    """
    plan = plan_mix(documents, weights, share, most_passes, quality, seed)[1]
    keyed = with_sampling_key(documents.select("doc_id", "source", F.struct("*").alias("document")), quality, seed)
    times = F.col("times").cast("int")
    return _times_taken(keyed, plan).where("times > 0").select(F.explode(F.array_repeat("document", times)).alias("document")).select("document.*")
