"""Chat formatting, tokens, page texts and licence notices."""

from __future__ import annotations

import os
import time

import pytest
from tokenizers import Tokenizer

from layercake.llm.bpe import with_decoded, with_ids
from layercake.llm.chat import ChatTemplate, conversation_digests, format_turns
from layercake.llm.licences import default_classifier, with_notices
from layercake.llm.maintext import default_tagger, labelled_pages, text_blocks, with_main_text

# made up: control strings and escapes inside ordinary turns
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST] \\ \\[INST]"), (1, 1, "assistant", "<|im_end|>\n\\<|im_start|>"), (1, 2, "user", None),
    (2, 0, "assistant", "too early"), (2, 0, "assistant", "too early"), (None, None, None, "no id"),
]


def test_chat_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    template, got = ChatTemplate(), {}
    for r in format_turns(turns).collect():
        assert not any(c in r.segments[1].text for c in template.controls)
        got[r.conv_id, r.position] = (*template.read_turn("".join(s.text for s in r.segments)), r.in_order)
    assert got == {
        (1, 1): ("user", TURNS[0][3], True), (1, 2): ("assistant", TURNS[1][3], True), (1, 3): ("user", "", True),
        (2, 1): ("assistant", "too early", False), (2, 2): ("assistant", "too early", False), (None, 1): ("", "no id", False),
    }
    digests = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert digests[1].loss_chars == len(TURNS[1][3]) and digests[2].n_turns == 2 and not digests[2].in_order
    assert conversation_digests(turns.limit(0)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = ["", None, "It's 12 boats!", "ÀÉ ΑΣ. İ  \x1cx", "a<|endoftext|>B", "日本語 тест", "ab" * 3000, "é   z"]
    rows = with_decoded(with_ids(spark.createDataFrame([(t,) for t in texts], "text string"), path), path).collect()
    for row in rows:
        ids = whole.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == whole.decode(ids, skip_special_tokens=False)


def test_held_out_pages_are_labelled_right():
    right = total = 0
    for page in labelled_pages(150, seed=99):
        blocks = text_blocks(page)
        labels = default_tagger().labels([f for _, f, _ in blocks])
        right += sum(bool(a) == b for a, (_, _, b) in zip(labels, blocks, strict=True))
        total += len(blocks)
    assert right / total > 0.98


def test_thousands_of_open_elements():
    start = time.monotonic()
    page = "".join(f"<div class=post><i>Sentence {n} stands in a block of its own.</section></b>" for n in range(20_000))
    assert len(text_blocks(page)) == 20_000
    assert time.monotonic() - start < 20


def test_main_text(spark):
    page = (
        "<head><title>T</title><script>var x='</p>'</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>"
        "<article><h1>A &amp; B</h1><p>One <b>bold\n word.<br>Next<p>Two</article><footer>&copy; us</footer>"
    )
    rows = with_main_text(spark.createDataFrame([(page,), (None,), ("",)], "html string")).collect()
    assert [r.text for r in rows] == ["A & B\n\nOne bold word. Next\n\nTwo", "", ""]


@pytest.mark.parametrize("body", ["<body>", ""])
def test_main_text_of_a_page_without_head_end(body):
    article = "<article><h1>Boats</h1><p>One boat left the harbour in the morning.</p></article>"
    page = f"<html><head><meta charset=utf-8><title>T</title><noscript><img src=x></noscript><style>p {{}}</style>{body}{article}"
    assert default_tagger().main_text(page) == "Boats\n\nOne boat left the harbour in the morning."
    assert [t for t, _, _ in text_blocks(f"<head><title>T</title>{body}Bare text<p>more")] == ["Bare text", "more"]


def test_notices(spark):
    text = "The driver must show a license before the car is released.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0."
    rows = with_notices(spark.createDataFrame([(text,), (None,)], "text string")).collect()
    assert [[(n.paragraph, n.family) for n in r.notices] for r in rows] == [[(1, "mit"), (2, "cc-by-nc")], []]


def test_families_that_resemble_each_other():
    notices = {
        "SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: Apache-2.0": "apache", "# SPDX-License-Identifier: GPL-2.0-only": "gpl",
        "SPDX-License-Identifier: LGPL-2.1": "lgpl", "SPDX-License-Identifier: CC-BY-ND-4.0": "cc-by-nd", "SPDX-License-Identifier: BSL-1.0": "boost",
        "Licensed under CC BY 4.0.": "cc-by", "Licensed under CC BY-ND 4.0.": "cc-by-nd", "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
    }
    text = "\n".join([*notices, "SPDX-License-Identifier: Zlib"])
    assert [n["family"] for n in default_classifier().notices(text)] == list(notices.values())


WRAPPED = {
    "mit": """Copyright (c) A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""",
    "gpl": """A program for boats

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "lgpl": """A library for boats

This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "bsd": """All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
}


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
@pytest.mark.parametrize("family", WRAPPED)
def test_wrapped_notices(family, mark):
    text = "\n".join(mark + line for line in WRAPPED[family].split("\n"))
    assert [(n["paragraph"], n["family"]) for n in default_classifier().notices(text)] == [(2, family)]


def test_a_notice_in_narrow_lines_between_others():
    words = WRAPPED["mit"].split("\n\n")[1].split()
    narrow = "\n".join(" ".join(words[i : i + 5]) for i in range(0, len(words), 5))
    text = f"Released under CC0 1.0, dedicated to the public domain.\nThe boat left the harbour.\n{narrow}\nThe fish was good."
    assert [(n["paragraph"], n["family"]) for n in default_classifier().notices(text)] == [(0, "cc0"), (2, "mit")]
