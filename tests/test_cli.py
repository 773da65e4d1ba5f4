"""The command-line runner."""

from __future__ import annotations

import tempfile

from quire import __main__ as cli
from quire.plans import queries


def test_lists_every_entry_point():
    names = cli.available()
    assert "format_availability" in names and "stream_volume_dedupe" in names
    assert all(callable(getattr(queries, n)) for n in names)
    assert not any(n.startswith("_") for n in names)


def test_writes_a_result(spark, data_dir):
    out = tempfile.mkdtemp(prefix="quire-cli-") + "/result"
    cli.main(["top_publisher", f"{data_dir}/sf0.001", "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["count"] > 0
