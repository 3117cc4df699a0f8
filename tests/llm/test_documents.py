"""Document operators against plain Python versions, on small rows that include odd ones."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from layercake.llm import backoff, exchange, substrings
from layercake.llm.decontamination import best_match, drop_contaminated, item_matches
from layercake.llm.disclosure import identifier_spans, without_personal_data
from layercake.llm.quality import with_quality
from layercake.llm.simhash import drop_near_duplicates, near_duplicate_groups

PROSE = "the boat left the harbour in the morning and came back with fish for all of the people who waited there"


def made_up_texts() -> list[tuple]:
    """Invented texts: near copies, exact copies, repeated rows, missing values and a very long one."""
    rng = random.Random(3)
    words = [rng.choice(["sa", "le", "mo", "ti"]) + rng.choice(["ra", "no", "pe"]) + str(i % 7) for i in range(90)]
    texts = [" ".join(rng.choices(words, k=rng.randint(20, 160))) for _ in range(25)]
    texts += [texts[0], texts[1], texts[2] + " end", "Start " + texts[3], texts[4][:200] + "\n" + texts[5][40:240]]
    texts += ["", None, " \t\n", "one", "one two three", "ß😀 " * 40, "x" * 5000, " ".join(texts[6:12] * 20)]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, "one two three"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    # the extra columns have names that the operators use for their own results
    rows = [(i, t, 7, "x") for i, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, block int, fingerprint string").repartition(3)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(exchange, "RANGE_KEYS", 3000)


def test_quality_counts(spark, docs):
    text = "The a b c.\nx a b c #1\nThe a b c.\n \n \n" + "y " * 60
    rows = with_quality(docs.unionByName(spark.createDataFrame([(-1, text, 1, "")], docs.schema)), lang=None).collect()
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (row.text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        q = row.quality
        assert (q.n_words, q.word_chars) == (len(words), sum(map(len, words)))
        assert (q.n_repeat_words, q.n_dup_lines) == (len(covered), len(lines) - len(set(lines)))
        assert q.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_quality_keeps_prose_and_drops_symbol_noise(spark):
    prose = ". ".join(f"{w.capitalize()} {PROSE}" for w in "he she they we you it who some".split())
    varied = " ".join(w + str(i) if i % 3 == 0 else w for i, w in enumerate(prose.split()))
    noise = " ".join(w + "***" for w in varied.split())
    kept = [r.quality.kept for r in with_quality(spark.createDataFrame([(varied,), (noise,)], "text string"), lang=None).collect()]
    assert kept == [True, False]


def simhash_by_hand(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs):
    rows = [(i, simhash_by_hand(t)) for i, t in made_up_texts()]
    groups = [{n} for n in range(len(rows))]
    for a in range(len(rows)):
        for b in range(a):
            if (rows[a][1] ^ rows[b][1]).bit_count() <= 4 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for n in groups[b]:
                    groups[n] = groups[a]
    smallest = [min((rows[n][0] for n in g if rows[n][0] is not None), default=None) for g in groups]
    want = Counter((i, f, c) for (i, f), c in zip(rows, smallest, strict=True))
    got = Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == want
    kept = [r.doc_id for r in drop_near_duplicates(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted({c for c in smallest if c is not None})


def test_documents_without_near_duplicates(spark):
    rng = random.Random(8)
    texts = [(i, " ".join(str(rng.random()) for _ in range(30))) for i in range(40)]
    groups = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in groups) == [(i, i) for i in range(40)]


def test_repeated_bytes(docs, small_blocks):
    rows = [(exchange.NO_ID if i is None else i, (t or "").encode()) for i, t in made_up_texts()]
    first: dict[bytes, int] = {}
    for i, data in rows:
        for p in range(len(data) - 49):
            first[data[p : p + 50]] = min(i, first.get(data[p : p + 50], i))
    want = Counter()
    for i, data in rows:
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(data, gone, strict=True) if not g)
        want[None if i == exchange.NO_ID else i, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept] += 1
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.repeated_bytes(docs).collect()) == want


def test_names_are_numbered_alike_with_short_and_long_keys():
    rng = np.random.default_rng(1)
    part, names = rng.integers(0, 5, 2000), rng.integers(0, 50, 2000).astype(np.uint64)
    short, long = (substrings._numbered(part, names, bits) for bits in (6, 64))
    assert all((a == b).all() for a, b in zip(short, long, strict=True)) and len(short[1]) == 250


def test_backoff_scores(docs, small_blocks):
    scores = backoff.backoff_scores(docs).collect()
    assert len(scores) == len(made_up_texts())
    of = {r.doc_id: r for r in scores}
    assert of[33 * 3 - 3 * 3].doc_id == 90 and of[90].n_words == 0 and of[90].mean_log_score is None  # the empty text
    assert of[3].mean_log_score > of[39].mean_log_score  # a copied text is foreseen, one of new word orders is not


def test_items_with_edits(spark, docs):
    item = "a fairly long question about the harbour, the boat and all the fish that it carried"
    edited = item.replace("boat", "boot").replace("all ", "")
    texts = [(1, f"before {item.upper()}\n after"), (2, f"well {edited} so"), (3, item[:50]), (4, None), (5, "")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, None), (7, "short"), (9, item)], "item_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r.m] for r in rows.select("doc_id", item_matches(rows, items).alias("m")).collect()}
    assert found == {1: [(9, 0)], 2: [(9, 5)], 3: [], 4: [], 5: []}
    assert [r.doc_id for r in drop_contaminated(rows, items).orderBy("doc_id").collect()] == [3, 4, 5]
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_short_items_count_as_whole_words(spark):
    texts = ["Q: who  built\nThe boat?", "who built the boat", "who built the boats?", "somewho built the boat?", "who build the boat?", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who built the boat?"), (2, "built the boat"), (3, " ")], "item_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r.m] for r in rows.select("doc_id", item_matches(rows, items).alias("m")).collect()}
    assert found == {0: [(1, 0), (2, 0)], 1: [(2, 0)], 2: [], 3: [(2, 0)], 4: [], 5: []}


def test_edit_distance():
    rng = random.Random(5)

    def by_table(a: str, b: str) -> int:
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
        return min(row)

    for _ in range(300):
        a, b = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (9, 20))
        best = best_match(a, b, 4)
        assert (best[0] if best else 5) == min(by_table(a, b), 5)


def test_personal_data(spark):
    # made up: addresses and numbers that belong to nobody
    text = "é a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1, 4111 1111-1111 1111 and +1 (555) 010-9999; " + "9" * 9000
    spans = spark.createDataFrame([(text,)], "text string").select(F.explode(identifier_spans(F.col("text"))).alias("s")).select("s.*")
    got = [(r.kind, r.value) for r in spans.collect()]
    assert got == [
        ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert all(text[r.start : r.end] == r.value for r in spans.collect())


def test_terms_that_stand_with_one_address_are_removed(spark):
    lines = [f"{w} zorblax wrote to a.b@c.org today" for w in "one two three four".split()]  # made up
    lines += [f"other {i} words today wrote line" for i in range(200)] + ["Zorblax alone", "", None]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in without_personal_data(rows).collect()}
    assert clean[0] == "one <TERM> wrote to <EMAIL> today" and clean[204] == "<TERM> alone"
    assert all(clean[i] == lines[i] for i in [*range(4, 204), 205, 206])


def test_terms_of_addresses_seen_once_and_often(spark):
    # made up: nobody has these names and addresses
    texts = ["Mr Quillfeather went home\nmail q.f@c.org, +1 (555) 010-9999"] * 3 + [f"Vondrake{'!' * i} or v@c.org" for i in range(9)]
    texts += [f"went home by mail {i}" for i in range(3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in without_personal_data(rows).collect()}
    # one text, though copied, makes a word doubtful enough to leave a mark; nine leave nothing of it
    assert {clean[i] for i in range(3)} == {"Mr <TERM> went home\nmail <EMAIL>, <PHONE>"}
    assert [clean[i] for i in range(3, 12)] == [f"{'!' * i} or <EMAIL>" for i in range(9)]
    assert all(clean[i] == texts[i] for i in range(12, len(texts)))


def test_other_texts_do_not_change_a_words_fate(spark):
    # made up: nobody has this name and address; "glimmerish" is an ordinary rare word beside it
    texts = ["a glimmerish evening with Ottoline Marrowby\nmail o.m@c.org", "another evening", "with an evening mail"]
    for others in (0, 4000):
        rows = texts + [f"the {i} boats went out" for i in range(others)]
        clean = {r.doc_id: r.text for r in without_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
        assert clean[0] == "a glimmerish evening with <TERM> <TERM>\nmail <EMAIL>"
        assert all(clean[i] == rows[i] for i in range(1, len(rows)))


def test_many_numbers_take_seconds(spark):
    # a made-up card behind other numbers
    text = " ".join(str(n) for n in range(10**6, 10**6 + 100_000))
    began = time.monotonic()
    spans = spark.createDataFrame([(text.replace(" ", ", ") + ", 4111-1111-1111-1111",)], "text string").select(identifier_spans(F.col("text")).alias("s")).first().s
    assert [x.value for x in spans] == ["4111-1111-1111-1111"] and time.monotonic() - began < 30


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicate_groups(none).count() == substrings.repeated_bytes(none).count() == backoff.backoff_scores(none).count() == 0
    assert without_personal_data(none).count() == with_quality(none, lang=None).count() == 0
