"""Analyses against their DuckDB statements, a hand-computed golden table and brute force."""

from __future__ import annotations

import csv
import io
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quire.functions.columns import fold_one
from quire.operators import analyses, collections, shapers, sketches, titled
from quire.schema import BOOK_COLUMNS, TABLES
from quire.sources.tables import read_table
from tests import harvest_model as model
from tests.helpers import bag, duckdb_rows

SETS = ["odd", "sf0.01"]


def _sql_pairs():
    pairs = []
    for module in (analyses, titled, collections, shapers):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("SQL_"):
                pairs.append((module, name[: -len("_SQL")].lower(), getattr(module, name)))
    return pairs


@pytest.mark.parametrize("which", SETS)
@pytest.mark.parametrize("module,name,sql", _sql_pairs(), ids=lambda v: v if isinstance(v, str) and len(v) < 60 else None)
def test_matches_duckdb(spark, data_dir, which, module, name, sql):
    root = f"{data_dir}/{which}"
    source = "volume_records" if name == "books_by_author_count" else "books"
    got = getattr(module, name)(read_table(spark, root, source))
    assert bag(got.collect()) == bag(duckdb_rows(root, sql, [source]))


# Made-up catalogue rows built around the traps of the analyses.
GOLDEN_CSV = """book_id,book_authors,publisher,publish_year,pageCount,categories,isEbook,saleability,amount_listPrice,amount_retailPrice,averageRating,ratingsCount
b01,Ann,Acme,2011,501,Sci,true,FOR_SALE,100,75,5,10
b02,Ann,Acme,2012-03,500,Sci,true,FOR_SALE,10,8,4.5,4
b03,Ann,Acme,2013-01-02,300,Art,false,FOR_SALE,40,40,4.5,5
b04,Bo,Acme,2010-12-31,900,Art,false,NOT_FOR_SALE,0,0,4.5,1
b05,Bo,Acme,2011-05-03,600,"Art, Sci",true,FOR_SALE,200,200,4.5,100
b06,Bo,Bell,2011-05-03,100,Sci,true,FOR_SALE,50,0,4.5,2
b07,Bo,Acme,2012,200,Sci,false,FREE,0,0,4.5,1
b08,,NA,NA,0,NA,,NA,0,0,0,0
b09,,Acme,NA,0,NA,false,NOT_FOR_SALE,0,0,4.5,1
b10,"Cy,Di,Ed,Flo",Acme,19??,700,Art,false,NOT_FOR_SALE,0,0,4.5,1
b11,"Gus, Jr.,Hal,Ivy",Acme,2020,250,Sci,true,FOR_SALE,96,96,4.5,3
b12,Jo,Acme,2021,150,Art,true,FOR_SALE,8,8,4.5,2
b13,Jo,Acme,2021-06,350,Art,false,NOT_FOR_SALE,0,0,1,1
b14,Kit,Bell,2005,120,Sci,false,NOT_FOR_SALE,0,0,4.5,1
"""

GOLDEN = {
    "format_availability": [["ebook", 6, 6], ["physical book", 8, 1]],
    "top_publisher": [["Acme", 11]],
    "five_star_books": [["Acme", 5.0]],
    "most_expensive_books": [["b05", 200.0], ["b11", 96.0], ["b01", 75.0], ["b03", 40.0], ["b02", 8.0]],
    "long_recent_books": [["b01", "2011", 501], ["b05", "2011-05-03", 600]],
    "discounted_books": [["b01", 25.0], ["b06", 100.0]],
    "pages_by_format": [["ebook", 350.166667], ["physical_book", 321.25]],
    "top_author_strings": [["Bo", 4], ["Ann", 3], ["", 2]],
    "prolific_publishers": [["Acme", 11]],
    "pages_by_category_string": [["Art", 480.0], ["Art, Sci", 600.0], ["Sci", 278.5]],
    "many_author_books": [["b10", 4], ["b11", 4]],
    "ratings_count_above_rating": [["b01", 10], ["b03", 5], ["b05", 100]],
    "same_author_same_date": [["b08", "", "NA"], ["b09", "", "NA"], ["b05", "Bo", "2011-05-03"],
                              ["b06", "Bo", "2011-05-03"]],
    "priciest_publish_date": [["2011", 100.0]],
    "consecutive_year_authors": [[1]],
    "multi_publisher_author_years": [["", 0, 2], ["Bo", 2011, 2]],
    "list_price_by_format": [[5.0, 77.333333]],
    "rating_outliers": [["b08", 0.0, 0], ["b13", 1.0, 1]],
    "best_large_publishers": [["Acme", 5.0, 11, 1]],
}


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for rec in csv.DictReader(io.StringIO(GOLDEN_CSV)):
        row = {c: None for c in BOOK_COLUMNS}
        row.update(rec)
        row["book_title"] = row["book_id"]
        row["search_key"] = "golden"
        row["isEbook"] = None if rec["isEbook"] == "" else rec["isEbook"] == "true"
        for c in ("pageCount", "ratingsCount"):
            row[c] = int(rec[c])
        for c in ("amount_listPrice", "amount_retailPrice", "averageRating"):
            row[c] = float(rec[c])
        rows.append(tuple(row[c] for c in BOOK_COLUMNS))
    return spark.createDataFrame(rows, TABLES["books"])


@pytest.mark.parametrize("name", sorted(GOLDEN))
def test_golden(golden, name):
    got = getattr(analyses, name)(golden)
    assert bag(got.collect()) == bag(GOLDEN[name])


def test_golden_ordered_outputs(golden):
    assert [r[0] for r in analyses.most_expensive_books(golden).collect()] == ["b05", "b11", "b01", "b03", "b02"]
    dates = [(r[1], r[2]) for r in analyses.same_author_same_date(golden).collect()]
    assert dates == sorted(dates)


def test_empty_table(spark):
    empty = spark.createDataFrame([], TABLES["books"])
    assert analyses.consecutive_year_authors(empty).collect()[0][0] == 0
    assert tuple(analyses.list_price_by_format(empty).collect()[0]) == (0.0, 0.0)
    for fn in analyses.ALL_ANALYSES:
        if fn not in (analyses.consecutive_year_authors, analyses.list_price_by_format):
            assert fn(empty).count() == 0, fn.__name__


# ---------------------------------------------------------------------------
# Brute force for the reports without a SQL statement


@pytest.fixture(scope="module", params=SETS)
def raw(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return read_table(spark, root, "books"), model.rows_of(root, "books")


def _trim(s):
    return s.strip(model.WS)


def _names(s):
    if s is None:
        return []
    return list(dict.fromkeys(p.strip(model.WS) for p in s.split(",") if p.strip(model.WS)))


def test_collection_reports(raw):
    books, rows = raw
    by_type = Counter()
    for r in rows:
        kind = "ebook" if r["isEbook"] else "physical book"
        by_type[(_trim(r["search_key"]), kind, "n")] += 1
        by_type[(_trim(r["search_key"]), kind, "s")] += r["saleability"] == "FOR_SALE"
    want = [(k, t, n, by_type[(k, t, "s")]) for (k, t, x), n in by_type.items() if x == "n"]
    assert bag(collections.format_availability_by_collection(books).collect()) == bag(want)

    keys = defaultdict(set)
    for r in rows:
        keys[r["book_id"]].add(_trim(r["search_key"]))
    want = [(b, len(ks), sorted(ks)) for b, ks in keys.items() if len(ks) >= 2]
    assert bag(collections.books_in_several_collections(books).collect()) == bag(want)

    groups = defaultdict(list)
    for r in rows:
        groups[(r["search_key"], r["book_id"])].append(tuple(r[c] for c in BOOK_COLUMNS))
    want = [(k[0], k[1], len(v), len(set(v))) for k, v in groups.items() if len(v) > 1]
    assert bag(collections.store_duplicate_audit(books).collect()) == bag(want)


def test_top_per_collection(raw):
    books, rows = raw
    per_key = defaultdict(list)
    for r in rows:
        per_key[_trim(r["search_key"])].append(r)
    want = []
    for key, rs in per_key.items():
        ordered = sorted(rs, key=lambda r: (
            r["amount_retailPrice"] is None, -(r["amount_retailPrice"] or 0),
            r["book_title"] is not None, r["book_title"] or "", r["book_id"]))
        for i, r in enumerate(ordered[:5]):
            want.append((key, i + 1, r["book_id"], r["book_title"], r["amount_retailPrice"]))
    got = collections.most_expensive_by_collection(books).collect()
    # Fully equal (price, title, id) rows may swap ranks; compare rank slots by value.
    assert bag((g[0], g[1], g[3], g[4]) for g in got) == bag((w[0], w[1], w[3], w[4]) for w in want)

    counts = defaultdict(Counter)
    for r in rows:
        if r["publisher"] not in (None, "NA"):
            counts[_trim(r["search_key"])][r["publisher"]] += 1
    want = [(k, *sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0]) for k, c in counts.items()]
    assert bag(collections.top_publisher_by_collection(books).collect()) == bag(want)


def test_folded_publishers(raw):
    books, rows = raw
    counts = Counter(fold_one(r["publisher"]) for r in rows)
    want = [(k, n) for k, n in counts.items() if n > 10]
    assert bag(collections.prolific_publishers_folded(books).collect()) == bag(want)
    named = {k: n for k, n in counts.items() if k is not None and k != "na"}
    top = sorted(named.items(), key=lambda kv: (-kv[1], kv[0]))[:1]
    assert bag(collections.top_publisher_folded(books).collect()) == bag(top)


def test_fold_one():
    assert fold_one("  Éditions Gallimard\t") == "editions gallimard"
    assert fold_one("ＡＢＣ") == "abc"
    assert fold_one(None) is None
    assert unicodedata.combining(fold_one("Å")[-1]) == 0


def test_shapers(raw):
    books, rows = raw
    top = analyses.most_expensive_books(books).collect()
    series = shapers.sorted_expensive_books(books).collect()
    assert [r["position"] for r in series] == list(range(1, len(top) + 1))
    assert [r["amount_retailPrice"] for r in series] == sorted(r["amount_retailPrice"] for r in top)

    prolific = analyses.prolific_publishers(books).collect()
    ordered = sorted(shapers.sorted_prolific_publishers(books).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in ordered] == list(range(1, len(prolific) + 1))
    assert [(r["book_count"], r["publisher"] or "") for r in ordered] == sorted(
        (r["book_count"], r["publisher"] or "") for r in prolific
    )

    shares = shapers.author_share_of_total(books).collect()
    assert abs(sum(r["share"] for r in shares) - 100) <= 0.05 * len(shares)
    shares = shapers.category_share_of_total(books).collect()
    assert abs(sum(r["share"] for r in shares) - 100) <= 0.05 * len(shares)

    totals = Counter()
    for r in rows:
        a = r["book_authors"]
        if a is not None and a.count(",") + 1 > 3:
            totals[r["book_title"]] += a.count(",") + 1
    assert bag(shapers.author_count_totals(books).collect()) == bag(totals.items())

    pair = analyses.list_price_by_format(books).collect()[0]
    assert bag(shapers.list_price_by_format_rows(books).collect()) == bag(
        [("physical_book", pair[0]), ("ebook", pair[1])]
    )


def test_sketches_within_bounds(raw):
    books, rows = raw
    exact = defaultdict(set)
    for r in rows:
        exact[r["publisher"]].update(_names(r["book_authors"]))
    for r in sketches.approx_distinct_authors_by_publisher(books).collect():
        n = len(exact[r["publisher"]])
        assert abs(r["distinct_authors"] - n) <= max(2, 0.05 * n)
    assert sketches.approx_distinct_authors_by_publisher(books).count() == len(exact)

    ids = defaultdict(set)
    for r in rows:
        ids[_trim(r["search_key"])].add(r["book_id"])
    for r in sketches.approx_distinct_books_by_collection(books).collect():
        n = len(ids[r["search_key"]])
        assert abs(r["distinct_books"] - n) <= max(2, 0.05 * n)

    mentions = Counter(a for r in rows for a in _names(r["book_authors"]))
    total = sum(mentions.values())
    top = sketches.approx_top_individual_authors(books).collect()
    assert len(top) <= 20
    c = sorted(mentions.values(), reverse=True)[min(19, len(mentions) - 1)]
    got = {r["author"]: r["book_count"] for r in top}
    for name, n in got.items():
        assert abs(n - mentions[name]) <= 0.005 * total
    for name, n in mentions.items():
        if n > c + 0.01 * total:
            assert name in got

    by_type = defaultdict(list)
    for r in rows:
        if r["pageCount"] is not None:
            by_type["ebook" if r["isEbook"] else "physical_book"].append(r["pageCount"])
    for r in sketches.approx_page_count_quantiles(books).collect():
        values = sorted(by_type[r["book_type"]])
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            positions = [i for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_results_survive_repartitioning(raw):
    books, _ = raw
    spread = books.repartition(7, F.rand(11))
    for fn in (analyses.multi_publisher_author_years, analyses.consecutive_year_authors,
               titled.three_year_run_authors, collections.store_duplicate_audit):
        assert bag(fn(spread).collect()) == bag(fn(books).collect()), fn.__name__


def test_publisher_spellings(raw):
    books, rows = raw
    groups = defaultdict(Counter)
    for r in rows:
        if r["publisher"] is not None:
            groups[fold_one(r["publisher"])][r["publisher"]] += 1
    want = [(k, sorted(c), len(c), sum(c.values())) for k, c in groups.items() if len(c) > 1]
    assert bag(collections.publisher_spellings(books).collect()) == bag(want)


def test_collated_publishers(spark):
    # Made-up spellings of one house.
    books = spark.createDataFrame(
        [tuple([f"b{i}", "k"] + [None] * 22 + [p]) for i, p in enumerate(["Acme", "ACME", "Ácme", "Bell", "NA"])],
        TABLES["books"],
    )
    top = analyses.top_publisher(books, collation="UNICODE_CI_AI").collect()
    assert len(top) == 1 and top[0]["count"] == 3 and fold_one(top[0]["publisher"]) == "acme"
    assert analyses.top_publisher(books).collect()[0]["count"] == 1
    assert analyses.prolific_publishers(books, more_than=2, collation="UNICODE_CI_AI").count() == 1


def test_number_rows_across_partitions(spark):
    # Made-up values with ties and NULL labels, spread over many partitions.
    df = spark.range(10_000).select(
        (F.col("id") % 97).alias("value"),
        F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("label"),
    ).repartition(9)
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        got = sorted(shapers.ordered_series(df, "label", "value").collect(), key=lambda r: r["position"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert [r["position"] for r in got] == list(range(1, 10_001))
    keys = [(r["value"], r["label"] is not None, r["label"] or "") for r in got]
    assert keys == sorted(keys)


def test_same_author_same_year_with_a_common_pair(spark):
    # Made-up rows: one author and year hold a third of them; each other author has one to three books.
    rows = [("hot", "Ann", "2001-05")] * 1000 + [(f"t{i}", f"A{i // 2}", "1999") for i in range(2001)] + [
        ("joint", "Ann,A7", "1999"), ("undated", "Ann", "NA"), (None, "B", "2010"), (None, "B", "2010-01"), ("none", "", "2001")]
    books = spark.createDataFrame(rows, "book_title string, book_authors string, publish_year string")
    pairs = [(t, a, int(y[:4])) for t, names, y in rows if y != "NA" for a in names.split(",") if a]
    seen = Counter(p[1:] for p in pairs)
    assert bag(titled.same_author_same_year(books).collect()) == bag([p for p in pairs if seen[p[1:]] > 1])
