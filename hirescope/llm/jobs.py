"""Corpus jobs over a folder of tables: each reads its table, applies one operator and returns the result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirescope.llm import bpe, languages, lexical, maintext, mixing, near_duplicates, quality, repeats, tokenfiles
from hirescope.session import run_folder

END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return maintext.extract_main_text(read_table(spark, folder, "pages"))


def run_token_files(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write all documents as token-id files, to ``path`` or a new working folder, and read them back."""
    path = path or run_folder(spark, "token-files")
    tokenfiles.write_token_files(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), path, END_ID)
    return tokenfiles.place_documents(tokenfiles.read_token_files(spark, path))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document, by trees trained on the labelled ones."""
    judged = quality.judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality_score")


def run_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of both."""
    return bpe.encoding_digests(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that their sources share the words by weight."""
    return mixing.mix_by_source(read_table(spark, folder, "documents")).drop("row")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents")).drop("row_id")


def run_repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    return repeats.repeat_digests(read_table(spark, folder, "documents"))


def run_language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; a checksum of the id holds out the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = languages.identify_languages(docs, languages.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def run_benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest in words to each benchmark item."""
    return lexical.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
