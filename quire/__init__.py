"""quire: book-catalogue harvesting, storage and analysis on Apache Spark.

The package turns landed book-search result pages into a flat, de-duplicated
``books`` table, maintains that table one collection (search term) at a time,
and answers the catalogue questions about formats, prices, ratings, publishers
and authors.  Every operator is a plain function from DataFrames to a
DataFrame, so Catalyst plans and optimises the whole job.

Sub-packages:

* ``quire.sources``   - table readers with explicit schemas, the books store.
* ``quire.functions`` - shared column expressions (year prefix, name lists, ...).
* ``quire.operators`` - ingest transforms, analyses, result shapers, sketches.
* ``quire.plans``     - multi-step batch jobs that write their results.
* ``quire.streaming`` - Structured Streaming jobs over landing tables.

``quire.plans.queries`` holds one entry point per query, each taking a session
and the folder of landing tables; ``python -m quire`` runs one of them.
"""
