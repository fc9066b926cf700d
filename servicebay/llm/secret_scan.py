"""Detect and redact credentials using known patterns and entropy checks.

Each transform returns one row per input row, including duplicates, without a shuffle. Texts are
scanned in full, and a null or empty text has no secrets. Only the `keep` columns are passed
through, and an output column replaces a `keep` column of the same name.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from servicebay.llm.packed import (
    Packed,
    is_continuation,
    ranges,
    prefix_sums,
    find_true_runs,
)
from servicebay.llm.tasks import Columns, map_rows


class SecretPattern(NamedTuple):
    """A credential regex. Its last group is the secret and needs at least `shortest` characters."""

    kind: str
    pattern: str
    shortest: int


class CharacterClass(NamedTuple):
    """An entropy rule: flag a run of `alphabet` if any `window` reaches `bits` per character."""

    kind: str
    alphabet: str
    window: int
    bits: float


class Secret(NamedTuple):
    kind: str
    start: int
    end: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 16),
    SecretPattern("hex", r"([0-9a-f]{32,})", 32),
)

# Ordered from smallest to largest alphabet. About 99% of random windows reach their threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 2.85),
    CharacterClass("entropy_alnum", string.ascii_uppercase + string.digits, 20, 3.3),
    CharacterClass("entropy_alnum", string.ascii_lowercase + string.digits, 20, 3.3),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.6
    ),
)

# High-entropy false positives: numbers, UUIDs, placeholders, alphabet sequences, single words with
# leading or trailing digits, and identifiers or paths made of words.
ALLOWLIST_PATTERNS = (
    r"[0-9+/_-]+",
    r"(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    r"(?i:.*(example|placeholder|changeme|xxxxxx|abcdefgh|0123456789).*)",
    r"[0-9]*+([A-Z]*+[a-z]*+)[0-9]*+",
    r"[+/_-]*+(([A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|v?[0-9]++(?![A-Za-z]))[+/_-]*+)++",
)

# Sum entropies in fixed point so that rounding doesn't depend on the other texts in the batch.
_UNITS_PER_BIT = 1 << 20


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret detector. The same string may be reported under several kinds.

    The allowlist suppresses entropy findings only, never pattern matches. With `whole_matches`, a
    pattern's span covers the full match, such as `token = "` plus the value, not just the value.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed: Sequence[str] = ALLOWLIST_PATTERNS
    whole_matches: bool = False

    def scan(self, texts: pa.Array) -> list[list[Secret]]:
        """Return the secrets in each text, sorted by start offset and then by rule order."""
        findings = [[] for _ in range(len(texts))]
        for row, secret in chain(
            self._shaped(texts), self._random(Packed.of_bytes(texts))
        ):
            findings[row].append(secret)
        return [
            sorted(secrets, key=lambda secret: secret.start) for secrets in findings
        ]

    def _shaped(self, texts: pa.Array) -> Iterator[tuple[int, Secret]]:
        for rule in self.shapes:
            pattern = re.compile(rule.pattern, re.ASCII)
            # Prefilter with Arrow's regex engine, which is much faster but returns no offsets.
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, rule.pattern)
            ).tolist():
                for match in pattern.finditer(texts[row].as_py()):
                    if len(match[pattern.groups] or "") >= rule.shortest:
                        span = match.span(0 if self.whole_matches else pattern.groups)
                        yield row, Secret(rule.kind, *span)

    def _random(self, texts: Packed) -> Iterator[tuple[int, Secret]]:
        """Yield the row index and finding for each high-entropy run.

        A candidate is a maximal run of characters from any class. Each class slides a window over
        its own maximal runs within a candidate, so a prefix cannot hide a key. A run is reported
        under the first class that flags it, unless the run or its candidate is allowlisted.
        """
        alphabet = "".join(rule.alphabet for rule in self.classes)
        min_length = min((rule.window for rule in self.classes), default=1)
        candidates, candidate_starts = _find_alphabet_runs(texts, alphabet, min_length)
        continuations = np.flatnonzero(is_continuation(texts.values))
        seen = set()
        is_allowed = cache(lambda i: self._allows(candidates[i]))
        for rule in self.classes:
            runs, starts = _find_alphabet_runs(candidates, rule.alphabet, rule.window)
            for i in np.flatnonzero(
                max_window_entropies(runs, rule.window) >= rule.bits
            ):
                run = runs[i]
                candidate = candidates.owners(starts[i])
                offset = (
                    candidate_starts[candidate]
                    + starts[i]
                    - candidates.offsets[candidate]
                )
                if (
                    (offset, len(run)) in seen
                    or self._allows(run)
                    or is_allowed(candidate)
                ):
                    continue
                seen.add((offset, len(run)))
                row = texts.owners(offset)
                byte_offsets = np.array([texts.offsets[row], offset])
                (start,) = np.diff(
                    byte_offsets - continuations.searchsorted(byte_offsets)
                ).tolist()
                yield row, Secret(rule.kind, start, start + len(run))

    def _allows(self, data: np.ndarray) -> bool:
        return any(
            re.fullmatch(pattern, data.tobytes().decode()) for pattern in self.allowed
        )


def max_window_entropies(strings: Packed, window: int) -> np.ndarray:
    """Return the maximum sliding-window Shannon entropy of each string.

    Strings must be at least `window` bytes long. The entropy is
    log2(window) - sum(c * log2(c)) / window over the character counts c. Each step changes two
    counts, so the sum is updated incrementally from the characters entering and leaving the window.
    """
    data = strings.values
    if not len(data):
        return np.zeros(0)
    # Each character's count in the window just before it enters and just after it leaves.
    entry_counts, exit_counts = np.zeros((2, len(data)), np.int16)
    for distance in range(1, window):
        is_same = data[distance:] == data[:-distance]
        entry_counts[distance:] += is_same
        exit_counts[:-distance] += is_same
    counts = np.arange(window + 1)
    deltas = np.diff(
        np.rint(counts * np.log2(np.maximum(counts, 1)) * _UNITS_PER_BIT).astype(int)
    )
    sums = (
        prefix_sums(deltas[entry_counts])[window:]
        - prefix_sums(deltas[exit_counts])[:-window]
    )
    window_starts = ranges(strings.starts, strings.lengths - window + 1)
    min_sums = np.minimum.reduceat(sums[window_starts.values], window_starts.starts)
    return np.log2(window) - min_sums / (window * _UNITS_PER_BIT)


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan `text` and return the findings in a `secrets` column.

    Each finding has a kind, a start and an exclusive end in code points, but not the secret value.
    """

    def compute(texts: pa.Array) -> Columns:
        return [scanner.scan(texts)]

    output_ddl = "secrets array<struct<kind string, start long, end long>>"
    return map_rows(docs, compute, [make_valid_utf8("text")], output_ddl, keep)


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    mask: str = "[REDACTED]",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Replace the secrets in `text` with `mask` and count them in `n_secrets`.

    Overlapping secrets share one mask. Texts without secrets, including nulls, are unchanged.
    """

    def compute(texts: pa.Array) -> Columns:
        findings = scanner.scan(texts)
        counts = np.array([len(secrets) for secrets in findings])
        masked = [
            _mask_text(texts[row].as_py(), findings[row], mask)
            for row in np.flatnonzero(counts)
        ]
        return (
            pc.replace_with_mask(texts, counts > 0, pa.array(masked, texts.type)),
            counts,
        )

    return map_rows(
        docs, compute, [make_valid_utf8("text")], "text string, n_secrets long", keep
    )


def _mask_text(text: str, secrets: Sequence[Secret], mask: str) -> str:
    segments, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            segments.append(text[cursor : secret.start])
        cursor = max(cursor, secret.end)
    return mask.join([*segments, text[cursor:]])


def _find_alphabet_runs(
    texts: Packed, alphabet: str, min_length: int
) -> tuple[Packed, np.ndarray]:
    """Return the maximal `alphabet` runs of at least `min_length` bytes and their start offsets."""
    starts, ends = find_true_runs(
        Packed(_alphabet_mask(alphabet)[texts.values], texts.offsets)
    )
    is_long = ends - starts >= min_length
    positions = ranges(starts[is_long], (ends - starts)[is_long])
    return Packed(texts.values[positions.values], positions.offsets), starts[is_long]


def _alphabet_mask(alphabet: str) -> np.ndarray:
    return np.isin(np.arange(256), list(alphabet.encode("ascii")))
