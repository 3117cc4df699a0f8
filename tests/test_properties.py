"""Properties of the key operators on small generated inputs, against plain-Python versions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from layercake.operators.aggregate import enrich, mean_by
from layercake.operators.keys import first_load_rows, new_rows

from .compare import rows_equal

# made-up rows: small ids (NULL included) so keys repeat across loads
ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 4)),
        st.integers(1, 3),
        st.one_of(st.none(), st.sampled_from(["a", "A", " a", "b"])),
        st.one_of(st.none(), st.floats(-1, 5, allow_nan=False).map(lambda x: round(x, 2))),
    ),
    max_size=25,
)
SCHEMA = "id bigint, load_date date, make string, co2 double"
DAY0 = dt.date(2025, 10, 1)


def _df(spark, rows):
    return spark.createDataFrame([(i, DAY0 + dt.timedelta(days=d), m, c) for i, d, m, c in rows], SCHEMA)


def sequential_bronze(rows):
    """Apply loads one by one: a row is kept when no earlier load holds its id."""
    kept, known = [], set()
    for day in sorted({r[1] for r in rows}):
        load = [r for r in rows if r[1] == day]
        kept += [r for r in load if r[0] not in known]
        known |= {r[0] for r in load}
    return kept


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_first_load_rows_equals_loads_applied_in_order(spark, rows):
    got = [(r.id, (r.load_date - DAY0).days, r.make, r.co2) for r in first_load_rows(_df(spark, rows), ["id"]).collect()]
    assert rows_equal(got, sequential_bronze(rows)) is None


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_new_rows_keeps_repeats_and_matches_null_keys(spark, rows):
    old = [r for r in rows if r[1] == 1]
    new = [r for r in rows if r[1] != 1]
    got = [tuple(r) for r in new_rows(_df(spark, new), _df(spark, old), ["id"]).collect()]
    known = {r[0] for r in old}
    want = [(i, DAY0 + dt.timedelta(days=d), m, c) for i, d, m, c in new if i not in known]
    assert rows_equal(got, want) is None
    assert new_rows(_df(spark, new), _df(spark, new), ["id"]).count() == 0


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_mean_by_skips_nulls_and_null_keys(spark, rows):
    got = [tuple(r) for r in mean_by(_df(spark, rows), ["make"], ["co2"]).collect()]
    groups = {}
    for _, _, m, c in rows:
        if m is not None:
            groups.setdefault(m, []).append(c)
    want = []
    for m, vals in groups.items():
        vals = [v for v in vals if v is not None]
        want.append((m, sum(vals) / len(vals) if vals else None))
    assert rows_equal(got, want) is None


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_enrich_keeps_every_parent_row(spark, rows):
    parent = _df(spark, rows)
    child = mean_by(parent, ["id"], ["co2"]).withColumnRenamed("co2", "mean_co2")
    assert enrich(parent, child, "id").count() == len(rows)
