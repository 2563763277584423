"""Removal of lines that recur across documents, found by a tree of log templates.

A line that stands in two documents word for word is boilerplate. Lines can also follow a template
whose fields vary, such as a name or a date. To find these, all lines are sorted into a tree of
fixed depth: by their number of tokens, then by their leading tokens. Within a leaf, tokens that
many lines share at the same position are fixed and all others are fields. A template followed in
many documents is boilerplate too; a line that differs from a few others in a number or a name is
not, since what differs may be just what it says.

Boilerplate stays in the document with the smallest id and goes from all others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.llm.common import checkpointed, join_small

#: Shorter lines, such as headings and closing brackets, are left alone.
LEAST_TOKENS = 4

#: Tokens that lead to a leaf of the tree, after the number of tokens.
LEADING_TOKENS = 2

#: A template holds at least so many fixed tokens, and they are more than half of the line.
LEAST_FIXED_TOKENS = 3

#: Besides tokens in many lines, those in this share of a leaf are tried alone: where one field
#: takes few values, each of them is frequent.
LEAF_SHARE = 0.25

#: Recurring lines that are looked up apart, so that no line fills a task of its own.
FREQUENT_LINES = 10_000

#: Stands for a variable field.
FIELD = "\x01"

#: A token with a digit in it, and white space that isn't a single blank or line feed. The latter is
#: sought in every text, so its pattern starts with one character class, which most characters fail at once.
WITH_DIGIT = r"[^ ]*[0-9][^ ]*"
ODD_SPACE = r"[\x20\x09\x0B-\x0D](?:[\x20\x09\x0B-\x0D]+|(?<=[\x09\x0B-\x0D]))"


def _spaced_lines(text: Column) -> Column:
    """The lines, with single blanks between tokens and none around them."""
    return F.transform(F.split(F.regexp_replace(text, ODD_SPACE, " "), "\n"), lambda line: F.trim(line))


def _tokens(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _leaf(line: Column) -> Column:
    """Place of a line in the tree. A leading token with a digit counts as a field."""
    leading = F.call_function("substring_index", line, F.lit(" "), F.lit(LEADING_TOKENS))
    return F.xxhash64(_tokens(line), F.regexp_replace(leading, WITH_DIGIT, FIELD))


def _long_lines(text: Column) -> Column:
    return F.filter(F.array_distinct(_spaced_lines(text)), lambda line: _tokens(line) >= LEAST_TOKENS)


def _in_later_documents(lines: DataFrame, key: str, recurring: DataFrame) -> DataFrame:
    """The ``lines`` whose ``key`` recurs, but for those of its ``first`` document.

    The most frequent keys meet their lines by broadcast; any other key is rare enough for one task.
    """
    frequent = recurring.orderBy(F.desc("documents"), key).limit(FREQUENT_LINES).select(key, F.col("first").alias("early"))
    marked = lines.join(F.broadcast(frequent), key, "left")
    rest = marked.where("early is null").join(recurring.select(key, "first"), key).where("doc_id <> first")
    return marked.where("doc_id <> early").select(*lines.columns).unionByName(rest.select(*lines.columns))


def _recurring(lines: DataFrame, key: str, least_documents: int) -> DataFrame:
    """``key``, number of ``documents`` and the ``first`` of them, for keys in enough documents."""
    found = lines.groupBy(key).agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return found.where((F.col("documents") >= least_documents) & (F.col("first") < F.col("last"))).drop("last")


def _following_templates(known: DataFrame, leaves: DataFrame, least_documents: int) -> DataFrame:
    """``doc_id``, ``key`` and ``template`` of the lines in the given ``leaves``, for each way to tell fields."""
    parsed = known.select("doc_id", F.explode(_long_lines(F.col("text"))).alias("line")).withColumn("leaf", _leaf(F.col("line")))
    # A token stands for its place and text.
    tokens = F.transform(F.split("line", " "), lambda token, place: F.xxhash64(place, token))
    lines = checkpointed(join_small(parsed, leaves, "leaf").select("doc_id", "leaf", "lines_in_leaf", F.xxhash64("line").alias("key"), tokens.alias("tokens")))
    placed = lines.select("leaf", "lines_in_leaf", F.explode("tokens").alias("token"))
    shared = placed.groupBy("leaf", "token").agg(F.count("*").alias("lines"), F.first("lines_in_leaf").alias("of"))
    shared = shared.where(F.col("lines") >= least_documents)
    often = F.col("lines") >= LEAF_SHARE * F.col("of")
    fixed = shared.groupBy("leaf").agg(F.collect_list("token").alias("known"), F.collect_list(F.when(often, F.col("token"))).alias("usual"))

    def template(kept: Column) -> Column:
        enough = (F.size(kept) >= LEAST_FIXED_TOKENS) & (F.size(kept) * 2 > F.size("tokens"))
        return F.when(enough, F.xxhash64("leaf", kept))

    # The fixed tokens of a leaf may be many, so Spark decides by their size whether to broadcast them.
    kept = lines.join(fixed, "leaf").withColumns({name: F.array_intersect("tokens", name) for name in ("known", "usual")})
    templates = F.array_distinct(F.array_compact(F.array(template(F.col("known")), template(F.col("usual")))))
    return kept.select("doc_id", "key", F.explode(templates).alias("template"))


def drop_recurring_lines(documents: DataFrame, least_documents: int = 2, least_documents_of_template: int = 6, least_share_of_template: float = 0.0) -> DataFrame:
    """The documents without lines that recur; ``text`` changes, nothing else.

    A line recurs if it stands in ``least_documents`` documents, white space aside, or if its template
    does in ``least_documents_of_template``. If ``least_share_of_template`` is set, the template must
    also be in that share of all documents; otherwise the size of the corpus plays no part.
    Lines come back in their order; a document that loses all of them keeps an
    empty text. Of exact copies the one with the smallest id keeps its lines. Repeats within one
    document stay. A null text stays null. Rows that share an id count as one document; rows
    without an id keep all lines. An empty table gives no rows.
    """
    known = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    parsed = F.transform(_long_lines(F.col("text")), lambda line: F.struct(F.xxhash64(line).alias("key"), _leaf(line).alias("leaf")))
    seen = checkpointed(known.select("doc_id", parsed.alias("lines")))
    lines = seen.select("doc_id", F.inline("lines"))

    repeated = _in_later_documents(lines.select("doc_id", "key"), "key", _recurring(lines, "key", least_documents))
    needed = max(least_documents_of_template, math.ceil(least_share_of_template * seen.count()))
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("lines_in_leaf")).where(F.col("lines_in_leaf") >= needed)
    follow = checkpointed(_following_templates(known, checkpointed(leaves), needed))
    recurring = _recurring(follow.select("doc_id", "template").distinct(), "template", needed)
    alike = _in_later_documents(follow, "template", checkpointed(recurring)).select("doc_id", "key")

    unwanted = repeated.unionByName(alike).groupBy(F.col("doc_id").alias("changed_id")).agg(F.collect_set("key").alias("unwanted"))
    rows = documents.select("doc_id", "text", F.struct("*").alias("document"))
    joined = rows.join(unwanted, F.col("doc_id") == F.col("changed_id"), "left")
    pairs = F.arrays_zip(F.split("text", "\n").alias("line"), _spaced_lines(F.col("text")).alias("spaced"))
    wanted = F.filter(pairs, lambda p: ~F.array_contains(F.col("unwanted"), F.xxhash64(p["spaced"])))
    text = F.when(F.col("unwanted").isNull(), F.col("text")).otherwise(F.array_join(F.transform(wanted, lambda p: p["line"]), "\n"))
    return joined.select(F.col("document").withField("text", text).alias("document")).select("document.*")
