"""Toxic documents, told by a string-kernel classifier of their sentences.

Two strings are alike if they share sequences of five letters in the same order. The letters may lie
apart: a gap, or a character set between them, lowers the weight of a sequence but does not break
it. So "i-diot" and "idi0ot" still meet "idiot", and an inflected insult meets its stem. Sequences
that tell toxic texts from others weigh more in the kernel. A support vector machine works on the
kernel's values at some landmark passages (a Nyström approximation).

Once trained, the machine is linear in the sequences. Its landmarks fold into one weight for each
sequence, so a text of any length is scored in one pass, without a kernel value per landmark.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of a sequence, the most characters that it may stretch over, and the weight that
#: each character between its letters leaves.
LETTERS = 5
SPAN = 7
DECAY = 0.6

#: Characters are folded to a to z, where letters of other scripts share these symbols, and one for
#: blanks: many insults are only told from harmless words by where they begin. 0 is anything else.
SYMBOLS = 28
BLANK = 27
SEQUENCES = SYMBOLS**LETTERS
TABLE_END = 0x2000

#: Characters of a sentence that are judged together. An insult fits in; longer stretches would
#: only add up the chance likeness of harmless words.
PASSAGE = 14

#: Labelled documents of each class that are learned from, and the longest text among them.
#: Longer texts teach nothing, but are scored whole like all others.
DOCUMENTS_LEARNED = 2_000
LONGEST_LEARNED = 8_000

#: Standard errors by which the odds of a sequence are lowered, so that rare ones need better proof.
DOUBT = 1.0

#: Landmarks of the kernel, and how often the passages that stand for toxic documents are chosen anew.
LANDMARKS = 256
PASSES = 2

#: Characters that are scored at a time.
CHUNK_CHARS = 1 << 16


def _symbol_table() -> np.ndarray:
    table = np.zeros(TABLE_END, np.int64)
    for point in range(TABLE_END):
        if chr(point).isalpha():
            letter = ord(unicodedata.normalize("NFD", chr(point).lower())[0]) - ord("a") + 1
            table[point] = letter if 1 <= letter <= 26 else 1 + point % 26
        elif chr(point).isspace():
            table[point] = BLANK
    return table


SYMBOL_OF = _symbol_table()


class Weights:
    """One weight per sequence. Few are above or below 0, so how these begin is looked up first."""

    def __init__(self, sequences: np.ndarray, weights: np.ndarray):
        self.table = np.zeros(SEQUENCES, np.float32)
        self.table[sequences] = weights
        self.beginnings = np.zeros(SYMBOLS**3, bool)
        self.beginnings[sequences // SYMBOLS ** (LETTERS - 3)] = True


class Strings:
    """Some texts in one array of symbols, 0 for anything but a letter or a blank."""

    def __init__(self, texts: list[str]):
        # The gap behind each text is wider than any sequence and any passage.
        joined = "".join("\n" + text + "\n" + "\0" * PASSAGE for text in texts)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.symbols = np.where(points < TABLE_END, SYMBOL_OF[np.minimum(points, TABLE_END - 1)], 1 + (points % 26).astype(np.int64))
        self.lengths = np.array([len(text) + PASSAGE + 2 for text in texts])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def sequences(self, beginnings: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Every way to spread a sequence: its weight, the places where it starts, and the sequence at each.

        Only those with one of the given first three symbols are followed.
        """
        count = len(self.symbols) - SPAN + 1

        def spread(places: np.ndarray, codes: np.ndarray, last: int, letters: int) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
            if letters == LETTERS:
                yield DECAY ** (last + 1 - LETTERS), places, codes
                return
            for step in range(last + 1, SPAN - (LETTERS - letters) + 1):
                if letters < 3:
                    longer, some = codes * SYMBOLS + self.symbols[step : step + count], places
                    if letters == 2:
                        some = np.flatnonzero(beginnings[longer])
                        longer = longer[some]
                else:
                    longer, some = codes * SYMBOLS + self.symbols[places + step], places
                yield from spread(some, longer, step, letters + 1)

        yield from spread(np.zeros(0, np.int64), self.symbols[:count], 0, 1)

    def worst(self, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
        """Highest sum of weights in a passage of each text, and where that passage starts."""
        sums = np.zeros(len(self.symbols) + 1)
        for weight, places, codes in self.sequences(weights.beginnings):
            sums[places + 1] += weight * weights.table[codes]
        np.cumsum(sums, out=sums)
        passages = np.full(len(self.symbols), -np.inf)
        # Sequences that start in the last characters of a passage would reach out of it.
        reach = PASSAGE - LETTERS + 1
        passages[: len(sums) - reach] = sums[reach:] - sums[:-reach]
        # Nor may a passage reach from one text into the next.
        passages[((self.starts + self.lengths)[:, None] - np.arange(1, reach)).ravel()] = -np.inf
        values = np.maximum.reduceat(passages, self.starts)
        hits = np.flatnonzero(passages >= np.repeat(values, self.lengths))
        return values, hits[np.searchsorted(hits, self.starts)] - self.starts


def _chunks(texts: list[str]) -> Iterator[Strings]:
    """The texts in portions of bounded size."""
    begin = 0
    while begin < len(texts):
        end, chars = begin, 0
        while end < len(texts) and (end == begin or chars + len(texts[end]) <= CHUNK_CHARS):
            chars += len(texts[end]) + PASSAGE
            end += 1
        yield Strings(texts[begin:end])
        begin = end


def document_values(texts: list[str], weights: Weights) -> np.ndarray:
    """Value of the worst passage of each text."""
    return np.concatenate([np.zeros(0)] + [some.worst(weights)[0] for some in _chunks(texts)])


def _worst_passages(texts: list[str], weights: Weights) -> list[str]:
    places = np.concatenate([some.worst(weights)[1] for some in _chunks(texts)])
    return [("\n" + text)[place : place + PASSAGE] for text, place in zip(texts, places)]


def _unbroken(codes: np.ndarray, symbols: int) -> np.ndarray:
    """Which sequences of so many symbols hold no 0."""
    return np.all([(codes // SYMBOLS**place) % SYMBOLS > 0 for place in range(symbols)], axis=0)


def _texts_with(texts: list[str]) -> np.ndarray:
    """In how many of the texts each sequence occurs without gaps."""
    counts, beginnings = np.zeros(SEQUENCES, np.float32), _unbroken(np.arange(SYMBOLS**3), 3)
    for text in texts:
        counts[np.unique(next(Strings([text]).sequences(beginnings))[2])] += 1
    return counts


def _profiles(strings: list[str], telling: Weights) -> tuple[np.ndarray, np.ndarray]:
    """The telling sequences in some short strings, and the weight of each in each string."""
    text = Strings(strings)
    owner = np.repeat(np.arange(len(strings)), text.lengths)
    found = []
    for weight, places, codes in text.sequences(telling.beginnings):
        used = telling.table[codes] > 0
        found.append((owner[places[used]], codes[used], weight))
    known = np.unique(np.concatenate([codes for _, codes, _ in found]))
    profiles = np.zeros((len(strings), len(known)), np.float32)
    for owners, codes, weight in found:
        np.add.at(profiles, (owners, np.searchsorted(known, codes)), np.float32(weight))
    return known, profiles


def _kernel(strings: list[str], known: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Kernel values of the strings with the landmarks that have these weighted profiles."""
    place_of = Weights(known, np.arange(1, len(known) + 1))
    values = []
    for begin in range(0, len(strings), 500):
        some = Strings(strings[begin : begin + 500])
        found = np.zeros((len(some.starts), len(known) + 1), np.float32)
        owner = np.repeat(np.arange(len(some.starts)), some.lengths)
        for weight, places, codes in some.sequences(place_of.beginnings):
            np.add.at(found, (owner[places], place_of.table[codes].astype(np.int64)), np.float32(weight))
        values.append(found[:, 1:] @ profiles.T)
    return np.concatenate(values).astype(np.float64)


def _support_vectors(features: np.ndarray, classes: np.ndarray, cost: float = 0.03) -> np.ndarray:
    """Weights (the last one is the bias) of a linear machine with squared hinge loss.

    ``classes`` are 1 and -1. Both weigh the same in all, however many rows they have. Newton
    steps solve a ridge regression over the rows inside the margin until these stay the same.
    """
    rows = np.hstack([features, np.ones((len(features), 1))])
    share = np.where(classes > 0, 1 / max(1, (classes > 0).sum()), 1 / max(1, (classes < 0).sum())) * len(rows) / 2
    ridge = np.eye(rows.shape[1])
    ridge[-1, -1] = 1e-6
    weights, inside = np.zeros(rows.shape[1]), np.ones(len(rows), bool)
    for _ in range(50):
        used, value = rows[inside], share[inside, None]
        weights = np.linalg.solve(ridge + cost * used.T @ (value * used), cost * used.T @ (share * classes)[inside])
        now = classes * (rows @ weights) < 1
        if (now == inside).all():
            break
        inside = now
    return weights


def _logistic(values: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and intercept that turn the values of documents into probabilities.

    ``share`` is the share of toxic documents where the scores will be used. The targets stay off
    0 and 1, so a clean cut between the classes gives a finite slope.
    """
    n_toxic, n_clean = toxic.sum(), (~toxic).sum()
    target = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    weight = np.where(toxic, share / max(1, n_toxic), (1 - share) / max(1, n_clean))
    rows = np.stack([values, np.ones(len(values))], axis=1)
    fit = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(rows @ fit, -30, 30)))
        slope = rows.T @ (weight * (p - target)) + 1e-4 * fit
        bend = rows.T @ ((weight * p * (1 - p))[:, None] * rows) + 1e-4 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        fit -= step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-8:
            break
    return max(float(fit[0]), 0.0), float(fit[1])


@dataclass
class ToxicityModel:
    """Weights of the letter sequences that count, and how a value becomes a score."""

    sequences: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def table(self) -> Weights:
        return Weights(self.sequences, self.weights)

    def scores(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * values + self.intercept, -30, 30)))


def train(texts: list[str], toxic: np.ndarray, share: float) -> ToxicityModel:
    """Learn from whole texts and whether each is toxic; ``share`` of all documents are.

    A toxic text is not toxic throughout. The passage with the most telling sequences stands for
    it, and is chosen anew once the machine is trained. Of every other text the passage that looks
    worst stands for all of it. A fifth of the texts is only used to set the scores. Without
    texts of both classes every text scores 0, or 1 if all were toxic.
    """
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), 0.0, 30.0 if toxic.any() else -30.0)
    order = np.argsort(toxic, kind="stable")
    aside = np.zeros(len(texts), bool)
    aside[order[::5]] = len(texts) >= 50
    bad = [t for t, is_bad, a in zip(texts, toxic, aside) if is_bad and not a]
    good = [t for t, is_bad, a in zip(texts, toxic, aside) if not is_bad and not a]
    in_bad, in_good = _texts_with(bad), _texts_with(good)
    seen = np.flatnonzero(in_bad)
    seen = seen[_unbroken(seen, LETTERS)]
    in_bad, in_good = in_bad[seen] + 0.5, in_good[seen] + 0.5
    odds = np.log(in_bad / (len(bad) + 1)) - np.log(in_good / (len(good) + 1)) - DOUBT * np.sqrt(1 / in_bad + 1 / in_good)
    telling = Weights(seen[odds > 0], odds[odds > 0])

    weights, of_good = telling, []
    for _ in range(PASSES):
        of_bad = _worst_passages(bad, weights)
        of_good += _worst_passages(good, weights)
        landmarks = sorted(set(_landmarks(of_bad, LANDMARKS // 2) + _landmarks(of_good, LANDMARKS // 2)))
        known, profiles = _profiles(landmarks, telling)
        weighted = profiles * telling.table[known]
        # Features whose products are the kernel, as far as the landmarks span it.
        sizes, axes = np.linalg.eigh((weighted @ profiles.T).astype(np.float64))
        used = sizes > 1e-4 * max(sizes[-1], 1e-9)
        to_features = axes[:, used] / np.sqrt(sizes[used])
        rows = _kernel(of_bad + of_good, known, weighted) @ to_features
        classes = np.repeat([1.0, -1.0], [len(of_bad), len(of_good)])
        of_landmarks = to_features @ _support_vectors(rows, classes)[:-1]
        weights = Weights(known, of_landmarks @ weighted)
    check = [n for n in range(len(texts)) if aside[n]] or list(range(len(texts)))
    slope, intercept = _logistic(document_values([texts[n] for n in check], weights), toxic[check], share)
    return ToxicityModel(known, weights.table[known], slope, intercept)


def _landmarks(passages: list[str], most: int) -> list[str]:
    """Evenly drawn passages, without repeats."""
    different = sorted(set(passages), key=lambda p: zlib.crc32(p.encode("utf-8", "surrogatepass")))
    return different[:most]


def learned_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (1 or 0).
    Of each class up to ``DOCUMENTS_LEARNED`` texts of at most ``LONGEST_LEARNED`` characters are
    drawn by a hash of their id. Null texts and null labels teach nothing.
    """
    usable = documents.where("text is not null").where(F.length("text") <= LONGEST_LEARNED).select("doc_id", "text")
    marked = labels.where("toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    drawn = F.xxhash64("doc_id", F.lit("toxicity"))
    ids = usable.select("doc_id").join(marked, "doc_id")
    sample = [ids.where(F.col("toxic") == side).orderBy(drawn, "doc_id").limit(DOCUMENTS_LEARNED) for side in (True, False)]
    rows = usable.join(F.broadcast(sample[0].unionByName(sample[1])), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    share = marked.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    return train([r["text"] for r in rows], np.array([r["toxic"] for r in rows], bool), share)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Score of a text from 0 to 1 (higher: toxic likelier), judged by its worst sentence.

    A null text counts as empty; both get the score of a text without any telling sequence.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = model.table()
        for texts in batches:
            yield pd.Series(model.scores(document_values(texts.fillna("").tolist(), weights)))

    return score(text)
