"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, folder)``, reads the ``documents`` table and what else it needs there, and
returns one row per document.  Long values (texts, ids) are reported as lengths and checksums.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (
    byte_bpe,
    collocations,
    decontamination,
    host_rules,
    language_id,
    language_model,
    near_duplicates,
    quality_ranking,
    repeated_passages,
    source_divergence,
    source_mix,
    token_files,
    toxicity,
)
from quire.llm.tables import in_fold
from quire.session import scratch_path

WHITE_SPACE = " \t\n\r\x0b\x0c"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text; a fifth of the documents is held out from training."""
    held_out = in_fold("doc_id", 5, 0)
    found = language_id.identify_languages(_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every text; a quarter of the labels is held out from training."""
    found = toxicity.score_toxicity(
        _table(spark, folder, "documents"), _table(spark, folder, "labels"), ~in_fold("doc_id", 4, 2))
    return found.select(
        "doc_id", (~F.col("trained")).alias("held_out"), "score", F.col("toxic_pred").alias("predicted"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs agree by four fifths or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=2, percent=80)


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text without the passages of 13 words or more that an earlier one has."""
    found = repeated_passages.repeated_passages(_table(spark, folder, "documents"), window=13)
    kept = F.regexp_replace(F.btrim("kept_text", F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+", " ")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all texts to compact files and report each document as read back."""
    path = scratch_path(spark, "token-files")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        token_files.write_token_files(_table(spark, folder, "documents"), path, file.read(), end_id=0)
    found = token_files.read_token_files(spark, path)
    n_tokens = F.floor(F.octet_length("ids") / 4).cast("long")
    return found.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text with a many-language byte-level vocabulary and decode the ids again."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = byte_bpe.decode_texts(byte_bpe.encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    return found.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every text that it shares with benchmark items, in runs of ten or more."""
    found = decontamination.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every text; a seventh of the documents is held out from training."""
    found = language_model.language_model_scores(_table(spark, folder, "documents"), ~in_fold("doc_id", 7, 2))
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def document_host_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every text, and whether it and its host pass the rules."""
    return host_rules.host_rules(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failure_rate")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every text; a fifth of the labels is held out from training."""
    found = quality_ranking.rank_quality(
        _table(spark, folder, "documents"), _table(spark, folder, "labels"), ~in_fold("doc_id", 5, 0))
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "score", F.col("good").alias("predicted"))


def source_distances(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their terms, and the terms that each one favours."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources have target weights."""
    return source_mix.mix_sources(_table(spark, folder, "documents"))


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most firmly."""
    return collocations.collocations(_table(spark, folder, "documents"))
