"""Language identification by compression.

For each language a raw-content zstandard dictionary is cut from labelled texts. A text
compresses best with the dictionary of its own language; if two dictionaries do about equally
well, the margin is narrow and the score low.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of labelled text behind each dictionary, and the most that one document gives.
DICTIONARY_CHARS = 60_000
SAMPLE_CHARS = 1_500

#: Languages that may be learned; more labels than this are an error, not a model.
MOST_LANGUAGES = 500

UNDETERMINED = "und"

#: Texts are compared by their letters alone; case, digits and marks say little of a language.
NOT_LETTERS = re.compile(r"[\W\d_]+")

#: Bytes that are compressed at a time. Behind them a text would be encoded by its own words
#: instead of the dictionary's.
PIECE = 2_000

#: A runner-up that needs this part more bytes leaves no doubt.
CERTAIN = 0.2


def language_samples(labelled: DataFrame, chars: int = DICTIONARY_CHARS, chars_of_one: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A bounded sample of text per language, from rows with ``text`` and ``lang``.

    Texts are drawn by a hash of their content, so row order has no influence and copies count
    once. Rows with a null text or language teach nothing.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", F.substring("text", 1, chars_of_one).alias("sample"))
    wanted = -(-chars // chars_of_one) * 4  # many texts are shorter
    order = Window.partitionBy("lang").orderBy("drawn", "sample")
    drawn = (
        rows.withColumn("drawn", F.xxhash64("sample")).where(F.length("sample") > 0)
        # Of a language with many texts only the smallest hashes can be among the first.
        .withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= wanted)
        .groupBy("lang").agg(F.array_sort(F.collect_set(F.struct("drawn", "sample"))).alias("samples"))
        .limit(MOST_LANGUAGES + 1).collect()
    )
    if len(drawn) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages are labelled")
    return {r["lang"]: "\n".join(s["sample"] for s in r["samples"])[:chars].encode("utf-8") for r in drawn}


def _letters(text: str) -> bytes:
    return NOT_LETTERS.sub(" ", text.lower()).encode()


class Compressors:
    """One compressor per language, each primed with that language's sample."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        # Short matches count: a language shows in its syllables as much as in its words.
        how = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY, min_match=3, search_log=3, hash_log=16, chain_log=16, window_log=17
        )
        self.compressors = []
        for language in self.languages:
            primed = zstandard.ZstdCompressionDict(_letters(samples[language].decode()), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed.precompute_compress(compression_params=how)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=primed, compression_params=how))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language, and a score from the margin by which the runner-up needs more bytes."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        letters = _letters(text)
        pieces = [letters[k : k + PIECE] for k in range(0, len(letters), PIECE)]
        sizes = [sum(len(c.compress(p)) for p in pieces) for c in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        if len(sizes) == 1:
            return self.languages[0], 1.0
        second = min(size for k, size in enumerate(sizes) if k != best)
        return self.languages[best], min(1.0, (1 - sizes[best] / second) / CERTAIN)


def language_of(text: Column, samples: dict[str, bytes]) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) of a text, judged by the whole text alone.

    A text that is null or holds no letter is ``und`` with score 0; so is every text if nothing
    was learned. Of languages that do equally well the first by name is taken, with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = Compressors(samples)
        for texts in batches:
            yield pd.DataFrame([compressors.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def keep_identified(documents: DataFrame, samples: dict[str, bytes], least_score: float) -> DataFrame:
    """The documents whose language is told with at least ``least_score``; all columns stay."""
    found = documents.select(F.struct("*").alias("document"), language_of(F.col("text"), samples).alias("found"))
    return found.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= least_score)).select("document.*")
