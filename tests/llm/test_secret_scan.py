"""Test secret detection rules against reference regexes, and the model on held-out keys.

All passwords, keys and tokens here are synthetic.
"""

import hashlib
import re
import string
from random import Random

import numpy as np
import pytest

from chartlake.llm import char_network, queries
from chartlake.llm.calibration import HeldOutScoreHistogram, LogisticModel, sigmoid
from chartlake.llm.char_network import CharNetwork
from chartlake.llm.secret_scan import (
    SecretModel,
    find_secrets,
    fit_secret_model,
    mask_secrets,
    generate_weak_labels,
)
from chartlake.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import table, values

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

TEXTS = [
    *EDGE_CASE_TEXTS,
    f"😀 é Token' : \"{'ab12' * 6}\" and API_KEY=AKIA{'Q7' * 8}",
    f"password=short secret=token:longenough paſſword=longenough AKIA{'Q' * 15} {'f' * 23}",
    f"AKIAKIA{'Z' * 13}x{'0' * 100_000}",
]


def expected_spans_by_rule(text, group=2):
    """Return the expected rule spans. Assignments span the value, or the full match if group=0."""
    text = text or ""
    assignment_spans = [
        m.span(group)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    access_key_spans = [
        m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    hex_spans = [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    spans_by_kind = {
        "assign": assignment_spans,
        "access": access_key_spans,
        "hex": hex_spans,
    }
    return sorted(
        ((kind, *span) for kind in spans_by_kind for span in spans_by_kind[kind]),
        key=lambda s: s[1],
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_secret_model(
        generate_weak_labels(read_table(spark, sample_dir, "documents"))
    )


@pytest.mark.parametrize("with_model", [False, True])
def test_reports_rule_spans_with_or_without_model(spark, model, with_model):
    docs = with_conflicting_columns(
        documents(spark, [*TEXTS, (7, TEXTS[7]), (None, TEXTS[7])])
    )
    rows = find_secrets(docs, model if with_model else None).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert [
            span[:3] for span in row.secrets if span.kind != "model"
        ] == expected_spans_by_rule(row.text)


def test_model_detects_keys_missed_by_rules_and_ignores_long_words(spark, model):
    rng = Random(1)

    def embed_in_text(value):
        return " ".join([*random_words(rng, 6), value, *random_words(rng, 6)])

    alphabet = string.ascii_letters + string.digits
    keys = [
        prefix + "".join(rng.choices(alphabet, k=32))
        for prefix in ("", "sk_", "tok-") * 50
    ]
    non_secrets = ["".join(random_words(rng, 5)) for _ in range(147)]
    non_secrets += [
        "internationalization",
        "Donaudampfschifffahrt",
        "state-of-the-art-design",
    ]
    scanned_df = find_secrets(
        documents(spark, map(embed_in_text, keys + non_secrets)), model
    )
    flagged_ids = [
        id for (id,) in values(scanned_df.filter("size(secrets) > 0"), "doc_id")
    ]
    assert sum(id < 150 for id in flagged_ids) >= 145
    assert sum(id >= 150 for id in flagged_ids) <= 3


def test_merges_overlapping_spans_into_one_mask(spark, model):
    masked_df = mask_secrets(documents(spark, [TEXTS[7], None, "", "plain"]), model)
    expected = '😀 é Token\' : "<SECRET>" and API_KEY=<SECRET>'
    assert values(masked_df) == [(0, expected), (1, None), (2, ""), (3, "plain")]


def test_fit_returns_none_when_a_label_class_is_missing(spark):
    schema = {
        "before": "string",
        "value": "string",
        "after": "string",
        "is_secret": "boolean",
    }
    findings_df = table(
        spark, schema, [{"value": "a", "is_secret": True}, {"value": "b"}, {}]
    )
    empty_df = documents(spark, [])
    assert (
        fit_secret_model(findings_df)
        is fit_secret_model(generate_weak_labels(empty_df))
        is None
    )
    assert find_secrets(empty_df, None).collect() == []


def test_gradients_match_finite_differences_and_tiling_preserves_logits(monkeypatch):
    rng = np.random.default_rng(1)
    initial_params = CharNetwork.untrained(rng).parameters
    network = CharNetwork(
        *(param + rng.normal(0, 0.05, param.shape) for param in initial_params)
    )
    examples = [("key=", "aB3é", ""), ("", "word", " and")]
    labels = np.array([1.0, 0.0])
    untiled_logits = network.logits(examples)
    monkeypatch.setattr(char_network, "TILE_CHARACTERS", 7)
    assert network.logits(examples) == pytest.approx(untiled_logits)

    def compute_loss():
        logits = network.logits(examples)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradients = network.gradients(examples, labels)
    for param, gradient in zip(network.parameters, gradients, strict=True):
        perturbation = rng.normal(0, 1e-7, param.shape)
        loss_before = compute_loss()
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )


def test_calibration_recovers_true_probabilities_and_threshold_meets_target_recall():
    scores = np.arange(-10.0, 11.0)
    positives = np.round(1000 * sigmoid(scores / 2 - 1))
    counts = np.concatenate([positives, 1000 - positives])
    histogram = HeldOutScoreHistogram(
        np.tile(scores, 2), np.repeat([True, False], 21), counts
    )
    calibrator = histogram.calibration()
    assert (calibrator.weights[0], calibrator.bias) == pytest.approx(
        (0.5, -1), abs=0.03
    )
    threshold = histogram.threshold_for_recall(0.99)
    positive_fractions = positives / positives.sum()
    assert (
        positive_fractions[scores >= threshold].sum()
        >= 0.99
        > positive_fractions[scores > threshold].sum()
    )


def test_query_hashes_and_counts_rule_spans(spark, sample_dir):
    texts = dict(values(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    rows = queries.secret_scan(spark, sample_dir).collect()
    assert len(rows) == len(texts) and sum(row.n_model for row in rows) <= 2
    for row in rows:
        expected_spans = ",".join(
            ":".join(map(str, span))
            for span in expected_spans_by_rule(texts[row.doc_id], group=0)
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row[1:4] == tuple(map(expected_spans.count, ("assign", "access", "hex")))
        assert row.n_model or row.spans == expected_spans


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    spans_by_text = {
        None: "",
        "token=short": "",
        "password=hunter2": "assign:0:16",
        f"😀 é Token' : \"{'ab12' * 6}\"": "assign:4:38,hex:14:38",
        f"my_API_KEY=AKIA{'Q7' * 8}": "assign:3:31,access:11:31",
        f"{'0' * 23}apikey: abcdef": "hex:0:24,assign:23:37",
        "secret=token:longenough passwd = 'abcdef'": "assign:24:40",
    }
    documents(spark, spans_by_text).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.secret_scan(spark, str(tmp_path)).collect())
    for row, expected_spans in zip(rows, spans_by_text.values(), strict=True):
        assert (
            ",".join(s for s in row.spans.split(",") if not s.startswith("model"))
            == expected_spans
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row[1:4] == tuple(map(expected_spans.count, ("assign", "access", "hex")))


def test_model_spans_are_unique_and_follow_rule_spans_with_same_start(
    spark, tmp_path, monkeypatch
):
    network = CharNetwork.untrained(np.random.default_rng(1))
    always_positive_model = SecretModel(
        network, LogisticModel(np.ones(1), 0.0), floor=-np.inf
    )
    monkeypatch.setattr(
        queries, "fit_secret_model", lambda findings: always_positive_model
    )
    texts = ["key: token=abcdefgh!", f"Bearer {'Zq' * 10}"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = values(queries.secret_scan(spark, str(tmp_path)), "doc_id", "spans")
    assert actual == [(0, "assign:5:19,model:5:20"), (1, "model:7:27")]
