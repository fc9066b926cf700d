"""Queries that run each operator on a full corpus directory with production parameters.

The results are audit reports. They contain counts and SHA-256 digests instead of the full texts
and ids, so two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from servicebay.llm.byte_dedup import remove_repeated_bytes
from servicebay.llm.collocations import mine_collocations
from servicebay.llm.corpus import read_table, tokenizer_file
from servicebay.llm.line_dedup import remove_shared_lines
from servicebay.llm.mixing import MixConfig, plan_mix
from servicebay.llm.near_dedup import group_near_duplicates
from servicebay.llm.near_links import SimilarityConfig
from servicebay.llm.permutation_index import Search, nearest_neighbors
from servicebay.llm.piece_model import PieceModel
from servicebay.llm.secret_scan import SECRET_PATTERNS, SecretScanner, find_secrets
from servicebay.llm.sentence_pieces import round_trip
from servicebay.llm.token_counts import TokenCounter, count_tokens
from servicebay.llm.toxicity import fit_toxicity, is_held_out, score_toxicity
from servicebay.llm.toxicity_model import ToxicityModel
from servicebay.llm.word_dedup import remove_repeated_words

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)


def piece_round_trips(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return tokenize_documents(
        read_table(spark, corpus_dir, "documents"), tokenizer_dir
    ).drop("ids")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each row into training `ids`, with a token count and digests for validation."""
    model = PieceModel.read(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return round_trip(docs, model).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counter = TokenCounter.read(tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir))
    counts = count_tokens(read_table(spark, corpus_dir, "documents"), counter)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled size, in words."""
    plan = plan_mix(read_table(spark, corpus_dir, "documents"), TRAINING_MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document counts and a digest of known-pattern secrets, plus all secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(
        read_table(spark, corpus_dir, "documents"), SecretScanner(whole_matches=True)
    ).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the held-out test set."""
    labels = read_table(spark, corpus_dir, "labels").where(~is_held_out("doc_id"))
    return fit_toxicity(read_table(spark, corpus_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    scores = score_toxicity(
        read_table(spark, corpus_dir, "documents"), toxicity_model(spark, corpus_dir)
    )
    return scores.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted"
    )


def repeated_bytes(
    spark: SparkSession, corpus_dir: str, window: int = 200
) -> DataFrame:
    """Count each document's bytes and spans repeated in the corpus, and hash the remaining text."""
    return remove_repeated_bytes(
        read_table(spark, corpus_dir, "documents"), window
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, corpus_dir: str, window: int = 35) -> DataFrame:
    """Count each document's words in repeated sequences, and hash the remaining text."""
    return remove_repeated_words(
        read_table(spark, corpus_dir, "documents"), window
    ).select("doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(
    spark: SparkSession, corpus_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return group_near_duplicates(
        read_table(spark, corpus_dir, "documents"), SimilarityConfig(threshold)
    )


def embedding_neighbors(
    spark: SparkSession, corpus_dir: str, query_stride: int = 20, k: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbors among all embeddings for ids divisible by `query_stride`."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return nearest_neighbors(
        vectors.where(col("vec_id") % query_stride == 0), vectors, Search(k)
    )


def collocations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated two- or three-word phrases per language."""
    return mine_collocations(read_table(spark, corpus_dir, "documents"))


def shared_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's lines seen in an earlier document, and hash the remaining text."""
    return remove_shared_lines(read_table(spark, corpus_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept", 256).alias("kept_sha256")
    )


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")
