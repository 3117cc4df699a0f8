"""The whole corpus pipeline on a small folder of made-up documents."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

COMMON = "the of and to in a is that it was for on are as with his they at be this from have or by one had not but what all were".split()


def prose(rng: random.Random, n: int = 160) -> str:
    """Made-up sentences that read like English to the quality rules."""
    words = [rng.choice(COMMON) if rng.random() < 0.5 else "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 8))) for _ in range(n)]
    return ". ".join(" ".join(words[i : i + 12]).capitalize() for i in range(0, n, 12)) + "."


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_every_stage_takes_effect(spark, small):
    rng = random.Random(4)
    texts = [prose(rng) for _ in range(12)]
    item = spark.read.parquet(f"{small}/benchmark.parquet").first()
    question = max((v for v in item.asDict().values() if isinstance(v, str)), key=len)
    texts += [texts[0], "#|# " * 80, f"{texts[1][:300]} {question} {prose(rng)}", f"{prose(rng)} Write to someone@example.org today.", "", None]
    given = spark.read.parquet(f"{small}/documents.parquet").schema
    rows = [{**dict.fromkeys(given.names), "doc_id": n, "text": t, "lang": "en"} for n, t in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="pipeline-")
    spark.createDataFrame([tuple(r[c] for c in given.names) for r in rows], given).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{small}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    # one of the two copies, no noise, no benchmark question and no empty text
    assert sorted(got.keys() - {0, 12}) == [*range(1, 12), 15] and len(got.keys() & {0, 12}) == 1
    decoded = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).decode(got[15].ids)
    assert "write</w> to</w>" in decoded and "example" not in decoded
