"""The id-range split of a JDBC read puts every row in exactly one range, NULL ids included."""

from __future__ import annotations

import duckdb
import pytest

from layercake.sources.jdbc import id_range_predicates


@pytest.mark.parametrize("lower,upper,parts", [(0, 100, 4), (10, 11, 8), (5, 5, 3), (-50, 1000, 7), (0, 10, 1)])
def test_every_id_in_one_range(lower, upper, parts):
    con = duckdb.connect()
    # made-up ids around and beyond the bounds, with NULLs and repeats
    con.execute('CREATE TABLE t("Id" BIGINT)')
    ids = [None, None, lower - 100, lower - 1, lower, lower, upper - 1, upper, upper + 1, upper + 10**6] + list(range(lower, upper, 3))
    con.executemany("INSERT INTO t VALUES (?)", [(i,) for i in ids])
    predicates = id_range_predicates("Id", lower, upper, parts)
    total = sum(con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchone()[0] for p in predicates)
    assert total == len(ids)
    assert con.execute(f"SELECT count(*) FROM t WHERE {predicates[-1]}").fetchone()[0] == 2
