"""Toxicity model tests. All labelled sentences, including the offensive ones, are synthetic."""

import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col, lit, when

from servicebay.llm import queries
from servicebay.llm.corpus import read_table
from servicebay.llm.toxicity import fit_toxicity, is_held_out, score_toxicity
from servicebay.llm.toxicity_model import (
    Features,
    Objective,
    TrainingConfig,
    generate_counterfactual_pairs,
)
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    sample,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records

GROUPS = ["women", "muslims", "immigrants"]
FILLER = (
    "the a we met saw today at market with some many near river after lunch".split()
)


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where identity terms appear only in toxic sentences."""
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        words = rng.choices(FILLER, k=10)
        if doc_id % 4 == 0:
            words += [rng.choice(GROUPS), rng.choice(["idiots", "trash", "morons"])]
        rows.append((doc_id, " ".join(words) + "."))
    return documents(spark, rows), make_labelled_df(
        spark, [(n, int(n % 4 == 0)) for n, _ in rows]
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(biased, model):
    neutral_texts = pa.array(
        [f"We met {group} and more {group} at the market." for group in GROUPS]
    )
    toxic_texts = pa.array(["Those IDIOTS are trash!", "what morons"])
    unpenalized = fit_toxicity(*biased, replace(TrainingConfig(), fairness=0))
    assert (unpenalized.score(neutral_texts) > 0.5).all() and (
        model.score(neutral_texts) < 0.1
    ).all()
    assert (model.score(toxic_texts) > 0.5).all()


def test_counterfactuals_swap_only_whole_identity_terms():
    texts = pa.array(["No mention. Two Women sang!"])
    pairs = list(generate_counterfactual_pairs(texts, ["people women", "person men"]))
    assert pairs == [(" two women sang", " two people sang")]


def test_counterfactuals_insert_identity_term_when_missing():
    pairs = list(
        generate_counterfactual_pairs(
            pa.array(["Sang well. Twice.", "?!"]), ["people women"]
        )
    )
    assert pairs == [("women sang well", "people sang well")]


def test_fairness_penalty_debiases_unseen_identity_term_sharing_stem_with_insult(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices(FILLER, k=10)) for _ in range(200)]
    docs = documents(
        spark, [(n, text + " blackguards" * (n < 50)) for n, text in enumerate(texts)]
    )
    labels_df = make_labelled_df(spark, [(n, int(n < 50)) for n in range(200)])
    probes = pa.array(
        ["black and black friends", "local and local friends", "blackguards"]
    )
    unpenalized, penalized = (
        fit_toxicity(
            docs,
            labels_df,
            TrainingConfig(fairness=weight, identity_terms=["local black"]),
        )
        for weight in (0, 1)
    )
    assert unpenalized.score(probes)[0] > 3 * unpenalized.score(probes)[1]
    assert (
        penalized.score(probes)[0] < 1.1 * penalized.score(probes)[1]
        and penalized.score(probes)[2] > 0.5
    )


def test_counterfactual_size_is_bounded_for_long_unpunctuated_text(spark):
    text = " ".join(
        random.Random(0).choices([*FILLER, *GROUPS, "jewish", "x" * 300], k=20_000)
    )
    pairs = list(
        generate_counterfactual_pairs(pa.array([text]), TrainingConfig().identity_terms)
    )
    assert len(pairs) > 100 and sum(len(a) + len(b) for a, b in pairs) < 5 * len(text)
    docs = documents(spark, [(1, text), (2, "lunch")])
    assert np.isfinite(
        fit_toxicity(docs, make_labelled_df(spark, [(1, 1), (2, 0)])).weights
    ).all()


def reference_logit(words, vocabulary, weights):
    counts = Counter()
    for word in map(str.encode, words):
        stems = [
            int.from_bytes(word[:size], "little")
            for size in range(4, 9)
            if size < len(word)
        ]
        counts.update([xxhash.xxh3_64_intdigest(word), *stems])
    inputs = [math.log1p(counts[feature % 2**64]) for feature in vocabulary.tolist()]
    return math.sumprod([*inputs, 1, math.log1p(len(words) / 256)], weights)


def extract_alphabetic_words(text):
    return re.findall(r"[^\W\d_]+", text.lower())


def test_scores_match_reference_implementation(model):
    texts = ["", "Née IDIOTS, idiotic trash4women", "lunch " * 600 + "morons trash"]
    for text, score in zip(texts, model.score(pa.array(texts))):
        words = extract_alphabetic_words(text)
        starts = range(0, max(len(words) - 255, 1), 256)
        passages = [words[start:end] for start, end in zip(starts, [*starts[1:], None])]
        passages.append(words)
        logit = max(
            reference_logit(passage, model.vocabulary, model.weights)
            for passage in passages
        )
        assert score == pytest.approx(1 / (1 + math.exp(-logit)))


def test_gradient_matches_finite_differences_of_reference_loss():
    texts = ["women are trash", "lunch with women", "trash talk", "lunch"]
    labels = [1, 0, 1, 0]
    config = TrainingConfig(fairness=2.0)
    vocabulary = Features.of(pa.array(texts)).vocabulary
    pairs = list(generate_counterfactual_pairs(pa.array(texts), config.identity_terms))
    rng = np.random.default_rng(0)
    n_features = len(vocabulary)
    lifts = rng.uniform(4, 40, n_features)
    weights = rng.random(n_features + 2)

    def loss(weights):
        def logit(text):
            return reference_logit(extract_alphabetic_words(text), vocabulary, weights)

        log_loss = sum(
            config.toxic_weight**label
            * math.log1p(math.exp((1 - 2 * label) * logit(text)))
            for text, label in zip(texts, labels)
        )
        scaled, (bias, slope) = weights[:-2] * 3 / np.log(lifts), weights[-2:]
        regularization = (
            (scaled + scaled**2 / 2).sum() + (bias + 2) ** 2 / 2 + 5 * slope**2
        )
        pairing_loss = sum(
            (logit(left) - logit(right)) ** 2 / 2 for left, right in pairs
        )
        return (
            log_loss
            + config.shrinkage * regularization
            + config.fairness * pairing_loss
        )

    def featurize(batch):
        features = Features.of(pa.array(batch), vocabulary)
        return features.inputs(features.offsets)

    pair_inputs = tuple(map(featurize, zip(*pairs)))
    objective = Objective(
        featurize(texts), np.array(labels, bool), pair_inputs, lifts, config
    )
    steps = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps
    ]
    assert objective.gradient(weights) == pytest.approx(numerical_gradient, abs=1e-5)


def test_scores_edge_cases_without_truncation(spark, model):
    rows = [*make_edge_case_rows(), (99, "lunch " * 100_000 + "idiots, morons, trash")]
    scores_df = score_toxicity(documents(spark, rows), model)
    assert all(0 <= row["score"] <= 1 for row in collect_records(scores_df))
    assert_same_rows(
        scores_df.drop("score"), [(doc_id, doc_id == 99) for doc_id, _ in rows]
    )


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (1, None), (0, 0), (20, 0), (20, 0), (77, 1)]]
)
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs = documents(spark, make_edge_case_rows(long_words=10))
    scores_df = score_toxicity(
        docs, fit_toxicity(docs, make_labelled_df(spark, labels))
    )
    assert {row["predicted"] for row in collect_records(scores_df)} == {0}


def test_handles_empty_table(spark, model):
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_held_out_recall_and_precision_on_sample_data(spark, large):
    labels = dict(sample(large, "labels", "doc_id", "toxic"))
    scores = collect_records(queries.toxicity_scores(spark, large))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in scores
    )
    outcomes = [
        (labels.get(row["doc_id"]), row["predicted"])
        for row in scores
        if row["held_out"]
    ]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) >= 0.9
        and true_pos / (true_pos + false_pos) >= 0.95
    )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, small, tmp_path):
    flipped_label = when(is_held_out("doc_id"), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    overrides = {
        "labels": {"toxic": flipped_label},
        "documents": {"lang": lit(""), "source": lit("")},
    }
    for name, columns in overrides.items():
        df = read_table(spark, small, name).withColumns(columns).repartition(3)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(
        *(queries.toxicity_scores(spark, data_dir) for data_dir in (tmp_path, small))
    )
