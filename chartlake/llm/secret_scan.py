"""Detect and mask credentials using rules, plus a character-level network for ambiguous cases.

The network scores each candidate with its surrounding context. It is trained on a bounded sample of
labelled findings, while calibration and threshold selection use the full held-out set. Scanning is
a single pass over the documents with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.calibration import HeldOutScoreHistogram, LogisticModel, sigmoid
from chartlake.llm.char_network import CharNetwork, Example
from chartlake.llm.secret_candidates import Candidate, find_candidates
from chartlake.llm.texts import map_text_batches, sanitize_text
from chartlake.sources.scratch import materialize

# Longer findings are excluded from training, but are still scored and used to set the threshold.
MAX_TRAINING_EXAMPLE_LENGTH = 512

_EXAMPLES_PER_CALL = 4096
_KEYS_PER_SECRET = 8
_LETTER_CLASSES = ("aeiou", "bcdfghjklmnpqrstvwxyz")
_SECRET_SCHEMA = (
    "kind: string, start: bigint, end: bigint, probability: double, match_start: bigint"
)

# Values that are clearly not credentials: words, paths made of words, numbers and UUIDs.
_BENIGN_PATTERNS = (
    r"(?:[A-Z]?[a-z]{3,}+|[a-z]{1,2}+|[/_-]++[0-9]{0,4}+)++[0-9]{0,4}",
    r"[A-Z_]+",
    r"[0-9+/_-]+",
    r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
)


@dataclass(frozen=True)
class SecretModel:
    """Classifier that flags a candidate if its probability >= 0.5 or its logit >= ``floor``."""

    network: CharNetwork
    calibration: LogisticModel
    floor: float

    def judge(self, examples: list[Example]) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's calibrated probability and whether it is classified as a secret."""
        logits = self.network.logits(examples)
        probabilities = sigmoid(self.calibration.logits(logits[:, None]))
        return probabilities, (probabilities >= 0.5) | (logits >= self.floor)


def fit_secret_model(
    findings: DataFrame, recall: float = 0.99, sample_per_label: int = 5_000
) -> SecretModel | None:
    """Train a model on findings with ``before``, ``value``, ``after`` and ``is_secret`` columns.

    A quarter of the values are held out. The network is trained on at most ``sample_per_label`` of
    the remaining findings per class. The threshold is lowered until it reaches the target
    ``recall`` on the held-out set. Null text is treated as empty, unlabelled findings are ignored
    and duplicates are dropped. Returns None unless the training sample contains both classes.
    """
    text_columns = {"before": "before", "text": "value", "after": "after"}
    sanitized_columns = (
        sanitize_text(source).alias(name) for name, source in text_columns.items()
    )
    labelled = (
        findings.select(*sanitized_columns, F.col("is_secret").cast("boolean"))
        .dropna()
        .distinct()
    )
    labelled = materialize(labelled)
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    is_short = F.length(F.concat(*text_columns)) <= MAX_TRAINING_EXAMPLE_LENGTH
    train_set = labelled.filter(~is_held_out & is_short).orderBy(
        F.xxhash64(*text_columns)
    )
    samples = [
        [
            row[:3]
            for row in train_set.filter(F.col("is_secret") == label).take(
                sample_per_label
            )
        ]
        for label in (False, True)
    ]
    if not all(samples):
        return None
    network = CharNetwork.fit(*samples)

    def score_batch(values: pa.Array, before: pa.Array, after: pa.Array) -> list:
        parts = (column.to_pylist() for column in (before, values, after))
        return [network.logits(list(zip(*parts, strict=True)))]

    logit = map_text_batches(
        score_batch, "logit double", F.col("before"), F.col("after")
    )["logit"]
    histogram = HeldOutScoreHistogram.of(
        labelled.filter(is_held_out), logit, F.col("is_secret")
    )
    return SecretModel(
        network, histogram.calibration(), histogram.threshold_for_recall(recall)
    )


def generate_weak_labels(docs: DataFrame) -> DataFrame:
    """Generate weakly labelled findings for use until human-reviewed labels are available.

    Rule matches are positives, other candidates that match a benign pattern are negatives, and the
    rest stay unlabelled. A network trained only on these would just relearn the rules, so the data
    is augmented: every candidate also appears with random keys in place of its value, and every
    benign candidate with spelling variants.
    """

    def extract_candidates(texts: pa.Array) -> list:
        candidates_by_row = [[] for _ in range(len(texts))]
        for candidate in find_candidates(texts):
            candidates_by_row[candidate.row].append(
                (*candidate.example, candidate.kind != "model")
            )
        return [candidates_by_row]

    schema = "found array<struct<before: string, value: string, after: string, ruled: boolean>>"
    candidates = docs.select(
        map_text_batches(extract_candidates, schema)["found"].alias("found")
    ).select(F.inline("found"))
    is_benign = F.col("value").rlike(rf"\A(?:{'|'.join(_BENIGN_PATTERNS)})\z")
    seed = F.concat_ws(" ", "before", "value", "after")
    is_rule_match = F.col("ruled")
    value = F.col("value")

    def with_label(text: Column, is_secret: Column | bool) -> Column:
        return F.struct(text.alias("value"), F.lit(is_secret).alias("is_secret"))

    negatives = F.array(
        *(
            with_label(text, False)
            for text in (value, *_generate_word_variants(value, seed))
        )
    )
    base_examples = F.when(is_rule_match, F.array(with_label(value, True))).when(
        is_benign, negatives
    )
    key_indices = F.sequence(
        F.lit(1), F.when(is_rule_match, _KEYS_PER_SECRET).otherwise(1)
    )
    synthetic_keys = F.transform(
        key_indices, lambda i: with_label(_random_key(F.concat(seed, i)), True)
    )
    examples = F.flatten(F.array_compact(F.array(base_examples, synthetic_keys)))
    return candidates.select("before", "after", F.inline(examples))


def find_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Add a ``secrets`` column containing the spans of detected secrets.

    Each span has ``kind``, ``start``, ``end``, ``probability`` and ``match_start``. Offsets are in
    code points and end-exclusive. Spans may overlap and are ordered by start and kind. Rule-based
    spans are always included; the model adds spans of kind "model". If ``model`` is None, only
    rule-based spans are returned, with a null probability. The secret value begins at ``start``.
    ``match_start`` is the offset of the variable name for assignments, and ``start`` otherwise.

    Null or empty text produces no spans. Rows are scanned independently. Input columns are
    preserved, except that an existing ``secrets`` column is overwritten.
    """

    def extract_spans(texts: pa.Array) -> list:
        spans_by_row = [[] for _ in range(len(texts))]
        for secret, probability in _iter_secrets(texts, model):
            span = (
                secret.kind,
                secret.start,
                secret.end,
                probability,
                secret.match_start,
            )
            spans_by_row[secret.row].append(span)
        return [spans_by_row]

    return docs.withColumn(
        "secrets",
        map_text_batches(extract_spans, f"spans array<struct<{_SECRET_SCHEMA}>>")[
            "spans"
        ],
    )


def mask_secrets(
    docs: DataFrame, model: SecretModel | None, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace the spans that ``find_secrets`` detects in ``text`` with ``mask``.

    Overlapping spans share a single mask. All rows and other columns are preserved. Null text and
    text without secrets are left unchanged.
    """

    def mask_batch(texts: pa.Array) -> list:
        masked_texts: list[str | None] = [None] * len(texts)
        for row, row_secrets in groupby(
            _iter_secrets(texts, model), key=lambda pair: pair[0].row
        ):
            text, parts, cursor = texts[row].as_py(), [], 0
            for secret, _ in row_secrets:
                if secret.start >= cursor:
                    parts += [text[cursor : secret.start], mask]
                cursor = max(cursor, secret.end)
            masked_texts[row] = "".join([*parts, text[cursor:]])
        return [masked_texts]

    return docs.withColumn(
        "text", F.coalesce(map_text_batches(mask_batch, "text string")["text"], "text")
    )


def _iter_secrets(
    texts: pa.Array, model: SecretModel | None
) -> Iterator[tuple[Candidate, float]]:
    candidates = find_candidates(texts)
    while batch := list(islice(candidates, _EXAMPLES_PER_CALL)):
        defaults = [None] * len(batch), [False] * len(batch)
        predictions = (
            model.judge([candidate.example for candidate in batch])
            if model
            else defaults
        )
        for candidate, probability, is_secret in zip(batch, *predictions, strict=True):
            if is_secret or candidate.kind != "model":
                yield candidate, probability


def _generate_word_variants(word: Column, seed: Column) -> list[Column]:
    """Return the uppercased word and three letter-rotated variants: plain, doubled, delimited."""

    def rotate_letters(salt: int) -> Column:
        shift = F.pmod(F.hash(seed, F.lit(salt)), F.lit(2**16))
        rotated = (
            F.substr(F.lit(2 * letters), shift % len(letters) + 1, F.lit(len(letters)))
            for letters in _LETTER_CLASSES
        )
        return F.call_function(
            "translate", word, F.lit("".join(_LETTER_CLASSES)), F.concat(*rotated)
        )

    replacement = F.get(F.lit(["$0-", "$0_", "$0/"]), F.pmod(F.hash(seed), F.lit(3)))
    delimited = F.regexp_replace(rotate_letters(3), F.lit(".{5}(?=.)"), replacement)
    return [
        F.upper(word),
        rotate_letters(0),
        F.concat(rotate_letters(1), rotate_letters(2)),
        delimited,
    ]


def _random_key(seed: Column) -> Column:
    """Derive a synthetic key of 16 to 47 characters from the seed's hash, in a common encoding."""
    hex_digest = F.sha2(seed, 384)
    b64 = F.base64(F.unhex(hex_digest))
    alnum = F.translate(b64, "+/", "")
    encodings = (
        hex_digest,
        b64,
        F.translate(b64, "+/", "-_"),
        alnum,
        F.upper(alnum),
        F.lower(alnum),
    )
    encoded_key = F.get(
        F.array(*encodings), F.pmod(F.hash(seed), F.lit(len(encodings)))
    )
    return F.left(encoded_key, 16 + F.pmod(F.hash(hex_digest), F.lit(32)))
