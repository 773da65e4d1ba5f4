"""Prepare a document table for language-model training, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as Parquet and read
again as the next stage's ``docs``.  ``folder`` holds the other tables (labels, benchmark).  All
stages but the last return the columns of ``documents``; the last returns token ids.

    spark-submit corpus_pipeline.py FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import byte_bpe, decontamination, near_duplicates, repeated_passages, toxicity
from quire.llm.queries import tokenizer_file
from quire.llm.tables import stored

# Passages this long are cut from every document but the first that has them.
PASSAGE_WORDS = 50


def _with_verdict(docs: DataFrame, verdicts: DataFrame, passes: Column) -> DataFrame:
    """The documents whose verdict passes, with all their columns; rows without a doc_id stay.

    Refused ids are written first, so the planner knows their size.
    """
    refused = stored(verdicts.where(~passes).select(F.col("doc_id").alias("_refused")), "refused")
    return docs.join(refused, docs["doc_id"].cast("long") == refused["_refused"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects; all labels train it."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = toxicity.score_toxicity(docs, labels, F.lit(True))
    return _with_verdict(docs, scores, F.col("toxic_pred") == 0)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree by four fifths or more."""
    groups = near_duplicates.near_duplicates(docs, shingle_words=5, percent=80)
    return _with_verdict(docs, groups, F.col("kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop what becomes empty by it.

    Rows without a doc_id are neither earlier nor later than others and stay as they are.
    """
    found = repeated_passages.repeated_passages(docs, PASSAGE_WORDS, tuple(docs.columns))
    changed = F.col("n_removed") > 0
    columns = {c: F.col("carried").getField(c) for c in docs.columns}
    columns["text"] = F.when(changed, F.col("kept_text")).otherwise(columns["text"])
    if "n_chars" in columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(changed, length).otherwise(columns["n_chars"])
    cut = found.where(~changed | (F.col("n_removed") < F.col("n_words"))).select(
        *[value.alias(name) for name, value in columns.items()])
    return cut.unionByName(docs.where(F.col("doc_id").cast("long").isNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that share ten words in a row with a benchmark item."""
    overlap = decontamination.benchmark_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _with_verdict(docs, overlap, ~F.col("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document: ``doc_id`` and ``ids``, little-endian 32-bit integers."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``folder/documents.parquet``; returns the encoded documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
