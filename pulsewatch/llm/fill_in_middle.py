"""Fill-in-the-middle texts: a document is cut in three and its middle moved to the end.

The cuts fall between units: words or single characters. Every character belongs to a class (it
goes on with a word, begins one, or is no letter). A wavelet matrix over the classes tells how many
of each lie before any place, in a few steps. Added up they give the units before it, and
bisection over these counts finds the place behind any number of units. One matrix holds the
texts of a whole batch, and all cuts in it are found together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classes of characters. Letters are a to z in either case.
GOES_ON, BEGINS, OTHER = range(3)
CLASS_BITS = 2

#: Classes whose characters each begin a unit.
UNITS = {"word": (BEGINS, OTHER), "character": (GOES_ON, BEGINS, OTHER)}

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, SUFFIX_LAST, SUFFIX_FIRST = "plain", "psm", "spm"

#: Characters that share a matrix; a longer text gets its own.
CHUNK_CHARS = 1 << 21


class BitRanks:
    """A sequence of bits that tells how many ones lie before any place."""

    def __init__(self, bits: np.ndarray):
        filled = np.zeros((len(bits) // 64 + 1) * 64, bool)
        filled[: len(bits)] = bits
        self.words = np.packbits(filled, bitorder="little").view("<u8")
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    def ones(self, places: np.ndarray) -> np.ndarray:
        inside = (np.uint64(1) << (places % 64).astype(np.uint64)) - np.uint64(1)
        return self.before[places // 64] + np.bitwise_count(self.words[places // 64] & inside)


class WaveletMatrix:
    """Small numbers that tell how often each occurs before any place."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[int, BitRanks, int]] = []
        for level in reversed(range(bits)):
            ones = (symbols >> level & 1).astype(bool)
            self.levels.append((level, BitRanks(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each place."""
        begin, end = np.zeros_like(places), places
        for level, ranks, zeros in self.levels:
            if symbol >> level & 1:
                begin, end = zeros + ranks.ones(begin), zeros + ranks.ones(end)
            else:
                begin, end = begin - ranks.ones(begin), end - ranks.ones(end)
        return end - begin


class UnitIndex:
    """Texts side by side, with their units."""

    def __init__(self, texts: list[str], unit: str):
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        letter = (points | 32) - ord("a") < 26
        after_letter = np.zeros(len(points), bool)
        after_letter[1:] = letter[:-1]
        after_letter[self.starts[lengths > 0]] = False
        classes = np.where(letter, np.where(after_letter, GOES_ON, BEGINS), OTHER)
        self.matrix = WaveletMatrix(classes.astype(np.uint8), CLASS_BITS)
        self.begins = UNITS[unit]

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many units begin before each place."""
        return sum(self.matrix.rank(symbol, places) for symbol in self.begins)

    def sizes(self) -> np.ndarray:
        """Units of each text."""
        return self.before(self.ends) - self.before(self.starts)

    def places_behind(self, units: np.ndarray) -> np.ndarray:
        """The place in each text that has this many of its units before it: the last such place."""
        low, high = self.starts.copy(), self.ends.copy()
        wanted = self.before(self.starts) + units
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.before(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low - self.starts


def _draws(key: str, seed: int) -> tuple[int, ...]:
    """Four numbers below 2^32 that depend on the key and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return tuple(int(digest[n : n + 8], 16) for n in (0, 8, 16, 24))


def cuts(texts: list[str], keys: list[str], unit: str, seed: int, plain: int, suffix_first: int) -> pd.DataFrame:
    """Units, form and the two cuts of each text (null for plain ones)."""
    draws = np.array([_draws(key, seed) for key in keys], np.int64).reshape(len(texts), 4)
    index = UnitIndex(texts, unit)
    n = index.sizes()
    ends = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    first, second = index.places_behind(ends[:, 0]), index.places_behind(ends[:, 1])
    marked = np.array([not t or PREFIX in t or SUFFIX in t or MIDDLE in t for t in texts], bool)
    as_is = marked | (draws[:, 2] % 100 >= 100 - plain)
    form = np.where(as_is, PLAIN, np.where(draws[:, 3] % 100 < suffix_first, SUFFIX_FIRST, SUFFIX_LAST))
    found = pd.DataFrame({"n": n, "form": form, "prefix_chars": first, "middle_chars": second - first})
    return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"}).mask(pd.DataFrame({c: as_is & c.endswith("chars") for c in found}))


def fill_in_middle(documents: DataFrame, unit: str = "word", seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``documents`` (with ``doc_id`` and ``text``) rewritten for training to fill in the middle.

    Adds ``fim``, a struct of ``n`` (units of the text), ``form``, ``prefix_chars``, ``middle_chars``
    and the new text ``output``. Of all texts ``plain`` percent keep their form, of the others
    ``suffix_first`` percent begin with the suffix. Units are ``word`` (a run of letters a to z,
    or any other character) or ``character``.

    A null text counts as empty. Empty texts, and texts that already hold a marker, stay plain, with
    null lengths. The same ``doc_id`` and text always give the same output, so repeated rows agree;
    rows with a null ``doc_id`` are cut as if it were the word null. Other columns stay.
    """
    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, keys in batches:
            texts, keys, found, begin = texts.tolist(), keys.tolist(), [], 0
            while begin < len(texts):
                end, chars = begin + 1, len(texts[begin])
                while end < len(texts) and chars + len(texts[end]) <= CHUNK_CHARS:
                    chars, end = chars + len(texts[end]), end + 1
                found.append(cuts(texts[begin:end], keys[begin:end], unit, seed, plain, suffix_first))
                begin = end
            yield pd.concat(found, ignore_index=True)

    whole = F.coalesce("text", F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))
    rows = documents.select(F.struct("*").alias("row"), whole.alias("whole"), cut(whole, key).alias("cut"))
    first, middle = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    parts = {
        PREFIX: F.substring("whole", F.lit(1), first),
        MIDDLE: F.substring("whole", first + 1, middle),
        SUFFIX: F.substring("whole", first + middle + 1, F.length("whole")),
    }
    orders = {SUFFIX_LAST: (PREFIX, SUFFIX, MIDDLE), SUFFIX_FIRST: (SUFFIX, PREFIX, MIDDLE)}
    output = F.col("whole")
    for form, order in orders.items():
        moved = F.concat(*[piece for mark in order for piece in (F.lit(mark), parts[mark])])
        output = F.when(F.col("cut.form") == form, moved).otherwise(output)
    return rows.select("row.*", F.col("cut").withField("output", output).alias("fim"))


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of the given form."""
    pieces = F.split(F.substring(output, F.lit(len(PREFIX) + 1), F.length(output)), "<[PSM]>", -1)
    return (
        F.when(form == SUFFIX_LAST, F.concat(pieces[0], pieces[2], pieces[1]))
        .when(form == SUFFIX_FIRST, F.concat(pieces[1], pieces[2], pieces[0]))
        .otherwise(output)
    )
