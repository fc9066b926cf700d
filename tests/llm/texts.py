"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "one",
    "a\x00b",
    "née\xa0中文 😀▁x",
    "tab\tand\x0bline\n\n",
]

# Column names that the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    """anchor bucket copies data first ids kept key key_hash key_id n_tokens party rank
row score secrets size target tile toggles words _0 a count group high length line phrase shard
windows""".split()
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"wö{rng.randrange(5000)}" for _ in range(n_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding columns with conflicting names."""
    rows = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    docs = spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(
        partitions
    )
    return with_conflicting_columns(
        docs.withColumns({"lang": lit("en"), "n_chars": length("text")})
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_rows(long_words: int = 60_000) -> list[tuple]:
    """Return rows with edge-case texts, a very long text, a duplicate row, a reused ID and null IDs."""
    duplicate_row = (20, generate_text(20, 60))
    invalid_id_rows = [
        (21, generate_text(21, 60)),
        (21, generate_text(22, 60)),
        (None, generate_text(23, 60)),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**62), generate_text(19, long_words)),
        duplicate_row,
        duplicate_row,
        *invalid_id_rows,
    ]


def sample(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    values = pq.read_table(data_dir / f"{table}.parquet").to_pydict()
    return list(zip(*(values[name] for name in columns)))


def run_corpus_sql(data_dir: Path, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return pa.table(conn.sql(query))
