"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything is built from SQL functions. A text is split at its matches once, and the lengths of the
pieces add up to the positions, so a text of many matches takes time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The kinds of spans in the order in which they are listed, and their patterns. A run of
#: characters that may begin a match is only tried from its start or from the end of the last
#: match, and repeats are possessive, so the time is linear in the text. Neither changes what
#: the plain patterns match. A number of fewer than 13 digits is no card, so none is proposed.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9]|[0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"[A-Z]{2}[0-9]{2}(?:(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?|[A-Z0-9]{11,30})"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "iban": IBAN}
BASE_KINDS = ("email", "ip", "card", "phone")

#: What a text must hold for a kind to occur in it, cheap to look for.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": r"\+[0-9]", "iban": "[A-Z]{2}[0-9]{2}"}

#: Words that make a number near them more likely to be personal, by kind.
CONTEXT_WORDS = {
    "email": "mail|contact|write|address",
    "ip": "ip|host|login|address|server",
    "card": "card|visa|mastercard|credit|debit|payment",
    "phone": "phone|tel|call|mobile|fax|whatsapp",
    "iban": "iban|account|bank|transfer",
}

#: Characters before a span that count as near; the score of a span that a checksum confirms,
#: of one that only its shape supports, and what a context word adds.
NEAR = 40
CONFIRMED, SHAPED, CONTEXT_BONUS = 0.8, 0.6, 0.2

#: Matches whose positions are added up together. A list is copied whenever it grows, so each
#: block of matches gets a short one of its own.
BLOCK = 256


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Luhn's test: every second digit from the right counts double, by its digit sum."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") * 2 / 10).cast("int")),
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _mod_97(found: Column) -> Column:
    """Remainder 1 modulo 97, with the first four characters moved to the end and A = 10 to Z = 35."""
    compact = F.regexp_replace(found, " ", "")
    moved = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
    return F.aggregate(
        F.split(moved, ""), F.lit(0),
        lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + c.cast("int")) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97),
    ) == 1


def _confirmed(kind: str, found: Column) -> Column:
    """Whether a match passes the check of its kind."""
    count = F.length(_digits(found))
    if kind == "ip":
        # Leading zeros don't count; more than three digits after them are above 255.
        parts = F.transform(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))
    if kind == "card":
        return F.when(count.between(13, 19), _luhn(_digits(found))).otherwise(False)
    if kind == "phone":
        return count.between(9, 15)
    if kind == "iban":
        return _mod_97(found)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _pieces(text: Column, kind: str) -> Column:
    """The matches of a text in order, each with the text between the match before and itself."""
    pattern = F.lit(KINDS[kind])
    between, matches = F.split(text, pattern), F.regexp_extract_all(text, pattern, F.lit(0))
    # The text after the last match has no match beside it.
    pieces = F.filter(F.arrays_zip(between.alias("between"), matches.alias("match")), lambda p: p["match"].isNotNull())
    return F.when(text.rlike(SIGNS[kind]), pieces).otherwise(F.array().cast("array<struct<between:string,match:string>>"))


def _placed(pieces: Column) -> Column:
    """``match``, ``start`` and the ``NEAR`` characters ``before`` it for every piece, in blocks."""
    span = "struct<match:string,start:int,before:string>"

    def state(end: Column, tail: Column, found: Column) -> Column:
        return F.struct(end.alias("end"), tail.alias("tail"), found.alias("found"))

    def place(so_far: Column, piece: Column) -> Column:
        start = so_far["end"] + F.length(piece["between"])
        before = F.right(F.concat(so_far["tail"], piece["between"]), F.lit(NEAR))
        found = F.struct(piece["match"].alias("match"), start.alias("start"), before.alias("before"))
        tail = F.right(F.concat(before, piece["match"]), F.lit(NEAR))
        return state(start + F.length(piece["match"]), tail, F.array_append(so_far["found"], found))

    def place_block(so_far: Column, block: Column) -> Column:
        begin = state(so_far["end"], so_far["tail"], F.array().cast(f"array<{span}>"))
        return _with(F.aggregate(block, begin, place), lambda b: state(b["end"], b["tail"], F.array_append(so_far["found"], b["found"])))

    blocks = _with(pieces, lambda p: F.transform(F.sequence(F.lit(0), F.floor(F.size(p) / BLOCK).cast("int")), lambda k: F.slice(p, k * BLOCK + 1, BLOCK)))
    return F.flatten(F.aggregate(blocks, state(F.lit(0), F.lit(""), F.array().cast(f"array<array<{span}>>")), place_block)["found"])


def spans_of_kind(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind in a text that isn't null, in order.

    Each has ``kind``, ``start`` and ``end`` (code points, end exclusive) and ``score``. Matches
    are taken from left to right without overlap; one that fails its check is dropped.
    """
    base = CONFIRMED if kind in ("card", "iban") else SHAPED

    def scored(span: Column) -> Column:
        bonus = F.when(span["before"].rlike(rf"(?i)\b(?:{CONTEXT_WORDS[kind]})\b"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), (span["start"] + F.length(span["match"])).alias("end"),
            (F.lit(base) + bonus).alias("score"),
        )

    return F.transform(F.filter(_placed(_pieces(text, kind)), lambda s: _confirmed(kind, s["match"])), scored)


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: all kinds in the order of ``KINDS``, then by start.

    A null or empty text has no spans. Repeated rows come back each; an empty table gives no
    rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select("doc_id", F.concat(*[spans_of_kind(text, kind) for kind in KINDS]).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
