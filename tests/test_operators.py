"""Ids, first-wins, version ranges and the SIC decision rule on small
hand-made rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.operators.firsts import first_per_key, keep_last_per_key
from marketlake.operators.keys import assign_ids
from marketlake.operators.versions import current_versions, match_current_version, version_ranges
from marketlake.plans.master import resolve_sic


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(0, 50)), min_size=1, max_size=60,
                unique=True),
       st.integers(1, 7), st.integers(1, 100))
def test_ids_are_dense_ordered_and_independent_of_partitioning(spark, rows, parts, start):
    df = spark.createDataFrame(rows, "day int, page int, pos int").repartition(parts)
    got = assign_ids(df, "id", ["day", "page", "pos"], ["day", "page"], start).collect()
    ordered = sorted(rows)
    by_key = {(r["day"], r["page"], r["pos"]): r["id"] for r in got}
    assert [by_key[k] for k in ordered] == list(range(start, start + len(rows)))


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame(
        [("A", 2, "late"), ("A", 1, "early"), ("B", 5, "only"), (None, 3, "n1"), (None, 1, "n0")],
        "k string, o int, v string",
    )
    first = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["o"]).collect()}
    last = {r["k"]: r["v"] for r in keep_last_per_key(df, ["k"], ["o"]).collect()}
    assert first == {"A": "early", "B": "only", None: "n0"}
    assert last == {"A": "late", "B": "only", None: "n1"}


def _versions(spark, rows):
    return spark.createDataFrame(
        [(i, t, dt.datetime.combine(d, dt.time())) for i, t, d in rows],
        "company_id long, company_ticket string, company_time_stamp timestamp_ntz",
    )


def test_current_version_ties_go_to_the_larger_id(spark):
    d = dt.date(2024, 1, 1)
    dim = _versions(spark, [(1, "X", d), (2, "X", d), (3, "Y", d)])
    got = {r["company_ticket"]: r["company_id"] for r in current_versions(dim).collect()}
    assert got == {"X": 2, "Y": 3}


def test_version_as_of_a_day(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    dim = _versions(spark, [(1, "X", d1), (2, "X", d2), (3, "X", d2)])
    bars = spark.createDataFrame(
        [("X", dt.date(2023, 12, 31)), ("X", d1), ("X", dt.date(2024, 2, 29)), ("X", d2), ("Z", d2)],
        "T string, day date",
    )
    got = sorted((r["day"], r["matched_company_id"]) for r in
                 match_current_version(bars, "T", "day", version_ranges(dim)).collect())
    assert got == [(d1, 1), (dt.date(2024, 2, 29), 1), (d2, 3)]


def _triples(spark, rows):
    return spark.createDataFrame(
        [(c, str(c), i, s, dt.date(2024, 1, 1), 1, 0, pos) for pos, (c, i, s) in enumerate(rows)],
        "sic_id int, sic string, sic_industry string, sic_sector string, snapshot_date date, request_no int, "
        "page_no long, rec_pos int",
    )


def test_sic_rule_skips_known_pairs_and_quarantines_known_codes(spark):
    # In first-seen order: (1, A) stored; (1, B) has a new pair but a stored
    # code, so it is quarantined; (2, B) is stored; (3, A) repeats a stored
    # pair and is skipped; (4, C) is stored.
    triples = _triples(spark, [(1, "A", "s"), (1, "B", "s"), (2, "B", "s"), (3, "A", "s"), (4, "C", "s")])
    empty = spark.createDataFrame([], "sic_id int, sic_industry string, sic_sector string")
    out = resolve_sic(triples, empty)
    assert sorted((r["sic_id"], r["sic_industry"]) for r in out.stored.collect()) == [(1, "A"), (2, "B"), (4, "C")]
    assert [(r["sic_id"], r["sic_industry"]) for r in out.quarantined.collect()] == [(1, "B")]


def test_sic_rule_respects_stored_rows(spark):
    triples = _triples(spark, [(5, "E", "s"), (6, "F", "s")])
    stored = spark.createDataFrame([(5, "Z", "s"), (7, "F", "s")], "sic_id int, sic_industry string, sic_sector string")
    out = resolve_sic(triples, stored)
    assert out.stored.count() == 0
    assert [r["sic_id"] for r in out.quarantined.collect()] == [5]
