"""Lines shared by many documents, against a plain Python version."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from layercake.llm import commonlines
from layercake.llm.commonlines import PerfectHash, without_common_lines

SPACES = " \t\n\x0b\f\r"


def key_of(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def made_up_rows() -> list[tuple]:
    """Invented documents that share lines, with odd ids, spaces, cases and letters."""
    rng = random.Random(4)
    shared = [f"this line number {i} is long enough to count as one" for i in range(12)]
    shared += ["É" * 40, "é" * 39, "K" * 40 + "K", "short line", " " * 60, "x" * 40]
    rows = []
    for i in range(60):
        lines = rng.choices(shared[: 3 + i % 16], k=rng.randint(0, 9)) + [f"only here {i} " * 5, shared[0]]
        lines = [rng.choice(["", " ", "\t\x0b"]) + (x.upper() if x.isascii() and rng.random() < 0.3 else x) + rng.choice(["", "\r"]) for x in lines]
        rng.shuffle(lines)
        rows.append((i * 7 % 60, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (None, shared[0] + "\n" + shared[1]), (None, None), (3, rows[0][1]), rows[5]]
    return rows


def by_hand(rows: list[tuple], min_docs: int) -> Counter:
    docs, last = defaultdict(int), {}
    for i, text in rows:
        for k in {key_of(x) for x in (text or "").split("\n")}:
            docs[k] += 1
            last[k] = max(last.get(k, -1), -1 if i is None else i)
    want = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        keys = [key_of(x) for x in lines]
        kept = [x for x, k in zip(lines, keys, strict=True) if len(k) < 40 or docs[k] < min_docs or last[k] == (-1 if i is None else i)]
        want[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return want


@pytest.mark.parametrize("min_docs", [5, 2])
def test_common_lines(spark, monkeypatch, min_docs):
    monkeypatch.setattr(commonlines, "ROWS", 50)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, copies int, kept string")
    got = Counter(tuple(r) for r in without_common_lines(docs.repartition(3), min_docs=min_docs).collect())
    assert got == by_hand(rows, min_docs)
    assert without_common_lines(docs.limit(0)).count() == 0


def test_perfect_hash_gives_each_its_own_number():
    a, b = np.random.default_rng(1).integers(0, 1 << 64, (2, 50_000), np.uint64)
    a[:20_000] = a[0]  # equal first halves must not matter
    index = PerfectHash.of(a, b)
    assert sorted(index.numbers(a, b)) == list(range(50_000))
    assert len(index.taken) < 4 * 50_000
