"""Mixing, recurring lines and personal data."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulsewatch.llm.line_templates import _spaced_lines, drop_recurring_lines
from pulsewatch.llm.mixing import mixed_documents, words_taken
from pulsewatch.llm.personal_data import personal_data
from tests.llm.helpers import by_id, documents


def levelled(sizes, weights, share, most):
    """Targets by passing the excess on until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weigh = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, open_ = dict.fromkeys(names, 0.0), set(names)
    left = share * sum(sizes.values())
    while left > 1e-9 and open_:
        part = left / sum(weigh[s] for s in open_)
        left = 0.0
        for s in list(open_):
            target[s] += part * weigh[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.remove(s)
    return target


@pytest.fixture(scope="module")
def sources():
    draw = random.Random(5)
    rows = []
    for k in range(600):
        source = draw.choice(["big"] * 6 + ["a", "b", "Z", "é", None, "tiny"] if k else ["void"])
        rows.append((k, None if source == "void" else " ".join(["w"] * draw.randint(0, 30 if source != "tiny" else 2)), "en", source))
    return rows


def test_sources_reach_their_targets(spark, sources):
    found = by_id(words_taken(documents(spark, sources), [3.0, 1.0, 2.0], 1.5, 2.0))
    sizes = {}
    for doc_id, text, _, source in sources:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
        assert found[doc_id]["size"] == len((text or "").split())
        assert found[doc_id]["taken"] <= 2 * found[doc_id]["size"]
    targets = levelled(sizes, [3.0, 1.0, 2.0], 1.5, 2.0)
    for source, target in targets.items():
        own = [found[r[0]] for r in sources if r[3] == source]
        assert all(r["source_size"] == sizes[source] and r["target"] == pytest.approx(target) for r in own)
        assert abs(sum(r["taken"] for r in own) - target) <= 15


def test_mix_repeats_whole_documents(spark, sources):
    table = documents(spark, sources)
    quality = spark.createDataFrame([(k, 9.0 if k % 2 else 0.1) for k in range(600)] + [(None, 1.0), (3, None)], "doc_id long, weight double")
    taken = by_id(words_taken(table, [3.0, 1.0, 2.0], 1.0, 2.0, quality))
    mixed = mixed_documents(table, [3.0, 1.0, 2.0], 1.0, 2.0, quality)
    assert mixed.schema == table.schema
    words = {}
    for r in mixed.collect():
        words[r["doc_id"]] = words.get(r["doc_id"], 0) + len((r["text"] or "").split())
    assert {k: v for k, v in words.items() if v} == {k: r["taken"] for k, r in taken.items() if r["taken"]}
    fraction = [r for r in taken.values() if r["source_size"] > r["target"] and r["size"]]
    good = [bool(r["taken"]) for r in fraction if r["doc_id"] % 2]
    poor = [bool(r["taken"]) for r in fraction if not r["doc_id"] % 2]
    assert sum(good) / len(good) > sum(poor) / len(poor) + 0.3


def test_mix_of_nothing(spark):
    assert words_taken(documents(spark, []), [1.0], 1.5, 2.0).count() == 0
    blank = words_taken(documents(spark, [(1, None), (2, "")]), [1.0], 1.5, 2.0).collect()
    assert [r["taken"] for r in blank] == [0, 0]


def test_recurring_lines_stay_in_the_first_document(spark):
    head = "Posted on 3 May 2020 by admin"
    long_line = "one two three four five six seven eight nine ten eleven twelve"
    rows = [
        (4, f"{head}\nFour has its own words here.\nThe"), (2, "Posted on 17 May 1999 by admin\nTwo has other words in it."),
        (3, f"Only this line is here.\nOnly this line is here.\n{long_line}"), (9, None), (8, ""), (None, f"{head}\nrest"), (7, f"The\n\n{head}"),
    ]
    table = documents(spark, rows)
    result = drop_recurring_lines(table)
    assert result.schema == table.schema
    found = {k: r["text"] for k, r in by_id(result).items()}
    assert found == {
        4: rows[0][1], 2: rows[1][1], 3: rows[2][1], 9: None, 8: "", None: f"{head}\nrest", 7: "The\n",
    }


def test_unique_facts_stay_and_templates_go(spark):
    profit = "The company earned a profit of {} million euros."
    few = [(k, profit.format(35 + k)) for k in range(5)]
    assert {k: r["text"] for k, r in by_id(drop_recurring_lines(documents(spark, few))).items()} == dict(few)
    order = "your order for {} has left our store and will arrive at your door within {} days"
    many = [(k, order.format("abcdefghijkl"[k] * 3, k) + f"\nown words number {k} of this text") for k in range(12)]
    found = by_id(drop_recurring_lines(documents(spark, many)))
    assert found[0]["text"] == many[0][1]
    assert not any("your order" in found[k]["text"] for k in range(1, 12))
    rare = many + [(k, "") for k in range(20, 200)]
    assert all(by_id(drop_recurring_lines(documents(spark, rare), least_share_of_template=0.1))[k]["text"] == many[k][1] for k in range(12))


def kept_by_hand(rows, needed):
    """The texts without recurring lines, from plain counts over all lines."""
    def parse(line):
        return " ".join(re.split("[ \t]+", line)).strip(" ")

    def leaf(tokens):
        return len(tokens), *("#" if re.search("[0-9]", t) else t for t in tokens[:2])

    lines = {(k, parse(line)) for k, text in rows for line in text.split("\n") if len(parse(line).split(" ")) >= 4}
    leaves, places = Counter(), Counter()
    for _, line in lines:
        tokens = line.split(" ")
        leaves[leaf(tokens)] += 1
        places.update((leaf(tokens), *place) for place in enumerate(tokens))
    followers = {}
    for k, line in lines:
        followers.setdefault(("line", line), set()).add(k)
        tokens = line.split(" ")
        for least in (needed, max(needed, leaves[leaf(tokens)] / 4)):
            masked = tuple(t if places[leaf(tokens), n, t] >= least else None for n, t in enumerate(tokens))
            fixed = len(tokens) - masked.count(None)
            if fixed >= 3 and 2 * fixed > len(tokens):
                followers.setdefault((leaf(tokens), masked), set()).add(k)
                followers.setdefault(("of", k, line), set()).add((leaf(tokens), masked))

    def goes(k, line):
        keys = [("line", line), *followers.get(("of", k, line), ())]
        return any(len(followers[key]) >= (2 if key[0] == "line" else needed) and min(followers[key]) < k for key in keys)

    return {k: "\n".join(line for line in text.split("\n") if (k, parse(line)) not in lines or not goes(k, parse(line))) for k, text in rows}


def test_recurring_lines_match_plain_counts(spark):
    draw = random.Random(8)
    frames = ["posted by {} in {} news today", "page {} of {} pages", "{} items left in stock now", "seen on {} the {} of May {}", "a {} b {} c {}"]
    words = ["Ann", "Bob", "7", "12", "x1", "red", "blue", "old", "sea", "sky"]

    def line():
        if draw.random() < 0.4:
            return " ".join(draw.choices(words, k=draw.randint(1, 7)))
        return draw.choice([" ", "", "\t"]) + draw.choice(frames).format(*draw.choices(words, k=3))

    rows = [(k, "\n".join(line() for _ in range(draw.randint(0, 6)))) for k in range(150)]
    found = drop_recurring_lines(documents(spark, rows).repartition(4), least_documents_of_template=12, least_share_of_template=0)
    assert {k: r["text"] for k, r in by_id(found).items()} == kept_by_hand(rows, 12)


def test_white_space_of_any_kind_becomes_single_blanks(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choices(" \t\r\v\f\na\u00a0", [6, 1, 1, 1, 1, 1, 4, 1], k=draw.randint(0, 30))) for _ in range(2000)]
    found = documents(spark, list(enumerate(texts))).select("doc_id", _spaced_lines(F.col("text")).alias("lines"))
    wanted = {k: [re.sub("[ \t\r\v\f]+", " ", line).strip(" ") for line in text.split("\n")] for k, text in enumerate(texts)}
    assert {r["doc_id"]: r["lines"] for r in found.collect()} == wanted


def test_lines_that_share_little_keep_their_text(spark):
    tables = [(1, "12 14 19 22\n7 8 9 10"), (2, "3 5 8 9\n7 8 9 10"), (3, "Total 4 5 6 7"), (4, "Total 1 2 3 9")]
    found = {k: r["text"] for k, r in by_id(drop_recurring_lines(documents(spark, tables))).items()}
    assert found == {**dict(tables), 2: "3 5 8 9"}
    opening = "at the end of the day "
    own = [(k, opening + " ".join(f"{w}{'abcdefghijklmn'[k]}" for w in ("our", "team", "won", "every", "single", "game"))) for k in range(14)]
    assert {k: r["text"] for k, r in by_id(drop_recurring_lines(documents(spark, own))).items()} == dict(own)


@pytest.mark.parametrize("line", ["Posted by {0} in {1} news", "Thanks to {0} again", "The parcel that {0} sent to you last week has come to {1} and waits there"])
def test_scattered_free_fields_share_a_template(spark, line):
    # The names are made up for the test.
    names, topics = ["Ann", "Bob", "Cid", "Dee", "Eve", "Fay"], ["Travel", "Sports", "Food", "Music", "Art", "Law"]
    rows = [(k, line.format(*pair) + "\nown") for k, pair in enumerate(zip(names, topics))]
    found = by_id(drop_recurring_lines(documents(spark, rows)))
    assert [found[k]["text"] for k in range(6)] == [rows[0][1]] + ["own"] * 5


def test_templates_go_from_corpora_of_any_size(spark):
    # The orders are made up for the test.
    orders = [(k, f"your order for {'abcdefghijkl'[k] * 3} has left our store today\nown") for k in range(12)]
    others = spark.range(100, 13_100).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    few = documents(spark, orders).select("doc_id", "text")
    found = drop_recurring_lines(few.unionByName(others)).where("doc_id < 100")
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {**dict.fromkeys(range(12), "own"), 0: orders[0][1]}


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, match):
    digits = [int(c) for c in match if c.isdigit() and c.isascii()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_spans_match_the_plain_patterns(spark):
    # All addresses and numbers are made up for the test.
    parts = ["a@b.co", "x.y+z@mail-1.example.org", "@", ".", "_", "1.2.3.4", "255.256.0.1", "007.1.1.1", "4111 1111 1111 1111", "4111111111111111",
             "4111-1111-1111-1112", "+49 (30) 123-4567", "+1", "+", "12", " ", " ", "é", "😀", "word", "-", "9", ")", "\n", "%"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(1500)] + ["a" * 60_000, "1" * 60_000, "1." * 30_000, "a@" + "b." * 30_000 + "c", "+" + "1 " * 30_000]
    found = by_id(personal_data(documents(spark, list(enumerate(texts)))))
    for k, text in enumerate(texts):
        wanted = [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if passes(kind, m[0])]
        assert [tuple(s)[:3] for s in found[k]["spans"] if s["kind"] != "iban"] == wanted


def test_account_numbers_and_context(spark):
    # Made-up account numbers with valid and invalid check digits.
    rows = [(1, "My bank account: GB82 WEST 1234 5698 7654 32."), (2, "GB83 WEST 1234 5698 7654 32"), (3, None), (4, "x GB82WEST12345698765432")]
    found = by_id(personal_data(documents(spark, rows)))
    assert [tuple(s)[:3] for s in found[1]["spans"] if s["kind"] == "iban"] == [("iban", 17, 44)]
    assert not [s for k in (2, 3) for s in found[k]["spans"] if s["kind"] == "iban"]
    assert found[1]["spans"][-1]["score"] > found[4]["spans"][-1]["score"]


def test_text_of_many_matches(spark):
    # A made-up server log in one text; positions are right to its end.
    text = "".join(f"login {k} from 10.0.{k % 256}.{k % 199} by user{k}@example.org; " for k in range(100_000))
    (row,) = personal_data(documents(spark, [(1, text)])).collect()
    for kind in ("email", "ip"):
        wanted = [(m.start(), m.end()) for m in re.finditer(PLAIN[kind], text)]
        assert [(s["start"], s["end"]) for s in row["spans"] if s["kind"] == kind] == wanted


def test_personal_data_of_nothing(spark):
    assert personal_data(documents(spark, [])).count() == 0
    assert [r["spans"] for r in personal_data(documents(spark, [(1, None), (1, None), (2, "")])).collect()] == [[], [], []]
