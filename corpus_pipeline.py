"""Pipeline that turns raw documents into token ids for a training mix.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last return only the columns of the `documents` table. The filters treat
null text as empty text; the mixing stage then drops both, since they have no words to train on.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from servicebay.llm.corpus import DOCUMENT_COLUMNS, read_table
from servicebay.llm.mixing import mix_documents
from servicebay.llm.near_dedup import drop_near_duplicates
from servicebay.llm.near_links import SimilarityConfig
from servicebay.llm.queries import TRAINING_MIX, tokenize_documents, toxicity_model
from servicebay.llm.secret_scan import redact_secrets
from servicebay.llm.toxicity import score_toxicity
from servicebay.sources.scratch import RollingCheckpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    scored = score_toxicity(docs, toxicity_model(spark, sf_dir), keep=DOCUMENT_COLUMNS)
    return scored.where(col("predicted") == 0).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and keep the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(0.8, shingle_words=5)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars` for the affected rows. No rows are dropped."""
    masked = redact_secrets(docs, keep=DOCUMENT_COLUMNS)
    n_chars = when(col("n_secrets") > 0, length("text")).otherwise(col("n_chars"))
    return masked.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times according to the training mix, preserving its id."""
    return mix_documents(docs.select(*DOCUMENT_COLUMNS), TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece `ids`, token count, and digests of ids and decoded text."""
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint(spark)
    for _, stage in STAGES:
        docs = checkpoint.advance(partial(stage, spark, docs, sf_dir))
    return docs
