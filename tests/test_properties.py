"""Property tests: dedup against a brute force, idempotent cleaning, order-free merging."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.cleaning import clean_strings
from strata.operators.dedup import latest_per_key
from strata.plans.upserts import merge_deliveries

SCHEMA = "k string, ts timestamp, a string, b int"
KEYS = st.sampled_from(["x", " x", "x ", "y", "", "   ", None])
TIMES = st.sampled_from([None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)])
TEXT = st.sampled_from([None, "", " p", "p", "q", "\tq"])
ROWS = st.lists(st.tuples(KEYS, TIMES, TEXT, st.sampled_from([None, 1, 2])), min_size=0, max_size=12)
SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rank(row):
    return tuple((0, 0) if v is None else (1, v) for v in row)


def brute_latest(rows):
    best = {}
    for r in rows:
        cand = r[1:]
        if r[0] not in best or _rank(cand) > _rank(best[r[0]]):
            best[r[0]] = cand
    return sorted(((k,) + v for k, v in best.items()), key=repr)


def clean(v):
    if v is None:
        return None
    v = v.strip(" ")
    return v or None


@SETTINGS
@given(ROWS)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in latest_per_key(df, ["k"], "ts").collect()), key=repr)
    assert got == brute_latest(rows)


@SETTINGS
@given(ROWS)
def test_cleaning_is_idempotent_and_trims_only_spaces(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = clean_strings(df)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, clean_strings(once).collect()), key=repr)
    expected = sorted(((clean(k), t, clean(a), b) for k, t, a, b in rows), key=repr)
    assert sorted(map(tuple, once.collect()), key=repr) == expected


@SETTINGS
@given(ROWS, st.integers(min_value=1, max_value=3))
def test_merging_in_any_split_equals_one_pass(spark, rows, parts):
    chunks = [rows[i::parts] for i in range(parts)]
    frames = [spark.createDataFrame(c, SCHEMA) for c in chunks]
    merged = sorted(map(tuple, merge_deliveries(frames, ["k"], "ts").collect()), key=repr)
    cleaned = [(clean(k), t, clean(a), b) for k, t, a, b in rows]
    assert merged == brute_latest(cleaned)
