"""Inbox CSV parsing checked against Python's csv module reading each whole file."""

from __future__ import annotations

import csv
import io
import math
import random
import re
import tempfile

import pytest
from layercake.plans import inbox as queries
from layercake.sources.landing import Landing

from .compare import rows_equal


def _files(lines_df):
    files: dict[str, list[tuple[int, str]]] = {}
    for r in lines_df.collect():
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    return {k: sorted(v) for k, v in files.items()}


def test_header_drift_and_types(spark, medium):
    drift = {r.file_name: r for r in queries.csv_header_drift(spark, medium).collect()}
    assert all(r.dataset in ("vehicles", "emissions") for r in drift.values())
    first = min(n for n in drift if n.startswith("inbox/vehicles/"))
    assert drift[first].missing == [] and drift[first].extra == [] and drift[first].reordered is False
    types = {(r.file_name, r.column_name): r.inferred_type for r in queries.csv_infer_types(spark, medium).collect()}
    assert types[(first, "id")] == "bigint"
    assert types[(first, "barrels08")] == "double"
    assert types[(first, "make")] == "string"


def _number(v: str) -> bool:
    if "_" in v or v != v.strip():
        return False
    try:
        float(v)
    except ValueError:
        return False
    return True


def brute_records(lines_df, dataset):
    """(file, first line, header, fields) per record, read by csv.reader."""
    out = []
    for name, lines in _files(lines_df).items():
        if not name.startswith(f"inbox/{dataset}/"):
            continue
        texts = [t[:-1] if t.endswith("\r") else t for _, t in lines]
        texts[0] = texts[0].lstrip("﻿")
        reader = csv.reader(io.StringIO("\n".join(texts)))
        header = next(reader)
        last = reader.line_num
        for rec in reader:
            first, last = last + 1, reader.line_num
            if rec:
                out.append((name, lines[first - 1][0], header, rec))
    return out


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_header_drift_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    files = _files(Landing(spark, folder).lines())
    heads = {}
    for name, lines in files.items():
        text = lines[0][1]
        text = text[:-1] if text.endswith("\r") else text
        heads[name] = text.lstrip("﻿").split(",")
    want = []
    for name, h in heads.items():
        dataset = name.split("/")[1]
        ref = heads[min(n for n in heads if n.split("/")[1] == dataset)]
        shared_here = [x for x in h if x in ref]
        shared_ref = [x for x in ref if x in h]
        want.append((name, dataset, sorted(set(ref) - set(h)), sorted(set(h) - set(ref)), shared_here != shared_ref))
    got = [tuple(r) for r in queries.csv_header_drift(spark, folder).collect()]
    assert rows_equal(got, want) is None, rows_equal(got, want)
