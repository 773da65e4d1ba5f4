"""Shared expressions against plain-Python definitions, on generated strings."""

from __future__ import annotations

import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quire.functions import author_names, category_names, lead_year, trim_outer
from quire.functions.columns import WHITESPACE
from quire.operators import analyses
from quire.sources.tables import read_table
from tests import harvest_model as model

PIECES = st.sampled_from(["", " ", "\t", "\n", ",", ", ", "Ann", "Bo", "Gus, Jr.", "é", "2011", "19??",
                          "c1998", "-05-03", "NA", "0", "12345", "x"])
TEXT = st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join))


def _year(s):
    if s is None:
        return None
    m = re.match(r"[0-9]{1,4}", s)
    return int(m.group(0)) if m else 0


def _names(s):
    if s is None:
        return None
    return list(dict.fromkeys(p.strip(WHITESPACE) for p in s.split(",") if p.strip(WHITESPACE)))


@settings(max_examples=8, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_expressions_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        "s", lead_year("s").alias("y"), author_names("s").alias("n"),
        trim_outer("s").alias("t"), category_names("s").alias("c"),
    ).collect()
    for r in rows:
        assert r["y"] == _year(r["s"])
        assert r["n"] == _names(r["s"])
        assert r["t"] == (None if r["s"] is None else r["s"].strip(WHITESPACE))
        if r["s"] is None or r["s"] in ("NA", ""):
            assert r["c"] == []
        else:
            assert r["c"] == _names(r["s"])


def test_consecutive_years_match_row_level_model(spark, data_dir):
    """The aggregated lag/lead form equals checking every row's neighbours directly."""
    for which in ("odd", "sf0.01"):
        root = f"{data_dir}/{which}"
        rows = model.rows_of(root, "books")
        years = defaultdict(lambda: defaultdict(int))
        for r in rows:
            if r["book_authors"] is not None and r["publish_year"] is not None:
                years[r["book_authors"]][_year(r["publish_year"])] += 1
        want = sum(
            1 for ys in years.values()
            if any(n == 1 and ys.get(v - 1) and ys.get(v + 1) for v, n in ys.items())
        )
        got = analyses.consecutive_year_authors(read_table(spark, root, "books")).collect()[0][0]
        assert got == want


def test_format_totals_cover_every_row(spark, data_dir):
    books = read_table(spark, f"{data_dir}/odd", "books")
    total = analyses.format_availability(books).agg(F.sum("total_books")).collect()[0][0]
    assert total == books.count()
