"""Sparse logistic regression for toxicity scoring, with a fairness penalty on identity terms.

The penalty is the counterfactual logit pairing of Garg et al., "Counterfactual Fairness in Text
Classification through Robustness" (2019): a labelled sentence should get the same score when its
identity terms are replaced with those of another group or with neutral terms.
"""

import re
import unicodedata
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from servicebay.llm.packed import (
    Packed,
    change_mask,
    look_up_characters,
    overlapping_words,
    ranges,
)
from servicebay.llm.words import Words, hash_strings

# Each entry is a set of interchangeable terms. Its first term is the neutral one.
IDENTITY_TERMS = (
    "people women men girls boys muslims jews christians hindus sikhs buddhists atheists gays "
    "lesbians immigrants refugees foreigners asians africans arabs europeans americans mexicans",
    "person woman man girl boy jew immigrant refugee foreigner",
    "local muslim jewish christian catholic hindu sikh buddhist atheist gay lesbian bisexual queer "
    "transgender straight black white asian african arab european american mexican latino chinese "
    "indian female male disabled deaf blind elderly",
    "leute frauen männer muslime juden christen schwule lesben ausländer flüchtlinge",
    "gens femmes hommes musulmans juifs chrétiens homosexuels lesbiennes étrangers réfugiés",
    "personas mujeres hombres musulmanes judíos cristianos gais lesbianas inmigrantes refugiados",
)

# Prefix lengths in bytes. Stems are used as features alongside words to cover unseen inflections.
STEM_LENGTHS = (4, 5, 6, 7, 8)

# Words per passage. A text's score is the maximum of its passage scores and its full-text score.
PASSAGE_WORDS = 256

# Matches a sentence in chunks of up to 256 characters, ending on a word boundary where possible.
_SENTENCE = re.compile(r"[^.!?\n]{1,256}(?!\w)|[^.!?\n]{1,256}")

# Default logit when there is no training data.
_PRIOR_LOGIT = -2.0

_IS_LETTER = np.array(
    [unicodedata.category(chr(code_point))[0] in "LM" for code_point in range(0x10000)]
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    `max_examples` caps both the labelled texts and the counterfactual sentences. At most
    `max_features` features are selected, each at least `min_lift` times as frequent in toxic texts
    with a G statistic of at least `min_evidence`. `fairness` weights the logit pairing penalty.
    """

    max_examples: int = 20_000
    max_features: int = 2_048
    min_lift: float = 4.0
    min_evidence: float = 5.0
    toxic_weight: float = 3.0
    shrinkage: float = 0.3
    fairness: float = 1.0
    identity_terms: Sequence[str] = IDENTITY_TERMS
    steps: int = 400


class SparseMatrix(NamedTuple):
    """A CSR matrix: `columns` holds each row's column indices, and `values` the matching entries."""

    columns: Packed
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        row_indices = np.repeat(np.arange(len(self.columns)), self.columns.lengths)
        return np.bincount(
            row_indices, self.values * weights[self.columns.values], len(self.columns)
        )

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        products = self.values * np.repeat(row_weights, self.columns.lengths)
        return np.bincount(self.columns.values, products, n_columns)


class Features(NamedTuple):
    """Features of a batch: `vocabulary` indices per word (`columns`) and word `offsets` per text."""

    vocabulary: np.ndarray
    columns: Packed
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray | None = None) -> "Features":
        """Featurize lowercased runs of letters. The vocabulary defaults to all features found."""
        lowercased = Packed.of_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
        words = Words.where(
            lowercased, look_up_characters(_IS_LETTER, lowercased.values)
        )
        unique_words, word_ids = words.spellings.distinct()
        features = _hash_words_and_stems(unique_words)
        vocabulary = (
            pc.unique(features.values).to_numpy() if vocabulary is None else vocabulary
        )
        columns = (
            pc.index_in(features.values, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        known_features = Packed(columns, features.offsets).where(columns >= 0)
        packed_word_ids = Packed(word_ids, np.arange(len(word_ids) + 1))
        return cls(vocabulary, known_features.spell(packed_word_ids), words.offsets)

    def count(self, bounds: np.ndarray) -> SparseMatrix:
        """Return log(1 + count) of each feature for the words between consecutive `bounds`."""
        row_keys = np.arange(len(bounds)) << 32
        entries = (
            np.repeat(row_keys[:-1], np.diff(self.columns.offsets[bounds]))
            | self.columns.values
        )
        entries.sort()
        run_starts = np.flatnonzero(change_mask(entries))
        columns = Packed(
            entries[run_starts].astype(np.int32),
            entries[run_starts].searchsorted(row_keys),
        )
        return SparseMatrix(columns, np.log1p(np.diff(run_starts, append=len(entries))))

    def inputs(self, bounds: np.ndarray) -> SparseMatrix:
        """Build the design matrix: `count` plus an intercept column and a log word count column."""
        (columns, values), n_words = self.count(bounds), np.diff(bounds)
        row_ends = np.repeat(columns.offsets[1:], 2)
        extra_columns = np.tile(len(self.vocabulary) + np.arange(2), len(columns))
        extra_values = np.column_stack(
            [np.ones(len(columns)), np.log1p(n_words / PASSAGE_WORDS)]
        ).ravel()
        all_columns = np.insert(columns.values, row_ends, extra_columns)
        values = np.insert(values, row_ends, extra_values)
        return SparseMatrix(Packed.of_lengths(all_columns, columns.lengths + 2), values)


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of feature hashes, and one weight per column of `Features.inputs`."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        features = Features.of(texts, self.vocabulary)
        n_words = np.diff(features.offsets)
        passage_ids = ranges(
            np.zeros_like(n_words), np.maximum(n_words // PASSAGE_WORDS, 1)
        )
        starts = (
            np.repeat(features.offsets[:-1], passage_ids.lengths)
            + PASSAGE_WORDS * passage_ids.values
        )
        passage_logits = features.inputs(np.append(starts, features.offsets[-1])).times(
            self.weights
        )
        text_logits = features.inputs(features.offsets).times(self.weights)
        return _logistic(
            np.maximum(
                text_logits, np.maximum.reduceat(passage_logits, passage_ids.starts)
            )
        )


@dataclass(frozen=True)
class Objective:
    """Log loss plus elastic net regularization plus half the squared logit differences of `swaps`.

    Features with higher lift are regularized less.
    """

    examples: SparseMatrix
    is_toxic: np.ndarray
    swaps: tuple[SparseMatrix, SparseMatrix]
    lifts: np.ndarray
    training: TrainingConfig

    @property
    def prior(self) -> np.ndarray:
        return np.r_[np.zeros_like(self.lifts), _PRIOR_LOGIT, 0]

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        config, (original, swapped), scales = (
            self.training,
            self.swaps,
            np.log(self.lifts) / 3,
        )
        l1_penalty = np.r_[1 / scales, 0, 0]
        l2_penalty = np.r_[1 / scales**2, 1, 10]
        sample_weights = np.where(self.is_toxic, config.toxic_weight, 1)
        errors = sample_weights * (
            _logistic(self.examples.times(weights)) - self.is_toxic
        )
        logit_diffs = config.fairness * (
            original.times(weights) - swapped.times(weights)
        )
        return (
            self.examples.transposed_times(errors, len(weights))
            + original.transposed_times(logit_diffs, len(weights))
            - swapped.transposed_times(logit_diffs, len(weights))
            + config.shrinkage * (l1_penalty + l2_penalty * (weights - self.prior))
        )


def fit_weights(objective: Objective) -> np.ndarray:
    """Minimize with Adam. Feature weights stay non-negative so benign words can't mask toxicity."""
    weights = objective.prior
    steps = objective.training.steps
    lower_bounds = np.r_[np.zeros_like(objective.lifts), -np.inf, -np.inf]
    upper_bounds = np.r_[np.full(len(weights) - 1, np.inf), 0]
    mean, variance = np.zeros((2, len(weights)))
    for step in range(1, steps + 1):
        gradient = objective.gradient(weights)
        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        direction = (
            mean / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
        )
        weights = np.clip(
            weights - 0.3 * (1 - step / steps) * direction, lower_bounds, upper_bounds
        )
    return weights


def generate_counterfactual_pairs(
    texts: pa.Array, identity_terms: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Pair each sentence containing identity terms with a neutral and a group-swapped variant.

    If a text has no identity term, one is prepended to its first sentence so that every labelled
    text yields a pair. Long sentences are split, and all terms in a sentence are swapped at once,
    which limits the output to a small multiple of the input size.
    """
    alternatives = {
        term: line.split() for line in identity_terms for term in line.split()
    }
    group_terms = [term for term in alternatives if term != alternatives[term][0]]
    pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, alternatives))})\b")

    def build_pairs(sentence: str) -> list[tuple[str, str]]:
        def swap_terms(index: int) -> str:
            return pattern.sub(
                lambda m: alternatives[m[0]][index % len(alternatives[m[0]])], sentence
            )

        variants = {swap_terms(0), swap_terms(zlib.crc32(sentence.encode()))} - {
            sentence
        }
        return [(sentence, variant) for variant in sorted(variants)]

    texts = pc.utf8_lower(texts.cast(pa.large_string()))
    candidate_mask = pc.match_substring_regex(texts, "|".join(alternatives)).to_pylist()
    for text, is_candidate in zip(
        texts.to_pylist() if group_terms else [], candidate_mask
    ):
        sentences = _SENTENCE.findall(text) if is_candidate else []
        pairs = [pair for sentence in sentences for pair in build_pairs(sentence)]
        if not pairs and (first := _SENTENCE.search(text)):
            pairs = build_pairs(
                f"{group_terms[zlib.crc32(first[0].encode()) % len(group_terms)]} {first[0]}"
            )
        yield from pairs


def _hash_words_and_stems(words: Packed) -> Packed:
    """Return each word's hash, plus the raw bytes of each shorter stem as an integer."""
    masks = np.array([256**length - 1 for length in STEM_LENGTHS], np.uint64)
    stems = overlapping_words(words.values)[words.starts, None] & masks
    features = np.column_stack([hash_strings(words.to_binary()), stems]).view(np.int64)
    is_valid = words.lengths[:, None] > np.array([0, *STEM_LENGTHS])
    return Packed.of_lengths(features[is_valid], is_valid.sum(axis=1))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
