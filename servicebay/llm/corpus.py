"""Helpers for reading and joining corpus tables and locating tokenizer files."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, xxhash64, zeroifnull

from servicebay.llm.tasks import to_valid_utf8
from servicebay.operators.joins import look_up

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
ROW_KEY = ("key_id", "key_hash")


def read_table(spark: SparkSession, folder: str | os.PathLike, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table from any folder Spark can access."""
    return spark.read.parquet(f"{os.fspath(folder).rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | os.PathLike | None = None) -> Path:
    """Return a file's path in `folder` (default: `TOKENIZER_DIR`). Executors don't need access."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return Path(folder, name)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `ROW_KEY` join key that tolerates null or duplicate ids."""
    return docs.select(
        zeroifnull("doc_id").cast("long").alias("key_id"),
        xxhash64(isnull("doc_id"), "text").alias("key_hash"),
        "doc_id",
        "text",
    )


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Apply `with_row_key` and replace `text` with its UTF-8 bytes in a `data` column."""
    return with_row_key(docs).withColumn("data", to_valid_utf8("text")).drop("text")


def join_texts(
    texts: DataFrame,
    results: DataFrame,
    how: str = "inner",
    on: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Join each text to its result row. Results grow with the corpus, so are never broadcast."""
    return look_up(texts, results.hint("merge"), on, how)
