"""All credentials in these tests are synthetic."""

import random
import re
import string

import numpy as np
import pytest

from epitally.llm import char_cnn, secret_scan
from tests.llm.corpus import documents

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"


def make_findings(
    seed: int, count: int, ambiguous_fraction: float = 0.0
) -> list[tuple]:
    """Generate random values labelled by prefix; `ambiguous_fraction` of them get a random label."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        before, after = (
            "".join(rng.choices("abcdefgh  ", k=rng.randint(0, 30))) for _ in range(2)
        )
        value = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(14, 60))
        )
        is_secret = rng.random() < 0.5
        prefix = rng.choice(["Bearer ", "pwd="] if is_secret else ["trace ", "id="])
        if rng.random() < ambiguous_fraction:
            prefix, is_secret = "key ", rng.random() < 0.25
        rows.append((f"{before} {prefix}", value, f" {after}", is_secret))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "value", None, False),
        ("a", None, "b", True),
        ("a", "value", "b", None),
    ] * 2
    return secret_scan.fit(
        documents(spark, make_findings(1, 1500) + edge_cases, FINDINGS_SCHEMA)
    )


def rule_spans(text: str) -> list[tuple]:
    keyword_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    assignments = re.finditer(
        keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text
    )
    spans = [("assign", *match.span(1)) for match in assignments if len(match[1]) >= 6]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_spans_match_reference_regexes(spark, model):
    fragments = [
        "PassWord",
        "toKen",
        "toKen",
        "api_key",
        "apikey",
        "=",
        " : ",
        '"',
        " ",
        "é😀",
        "\n",
    ]
    fragments += ["AKIA", "AKIA" + "Z9" * 8, "c0ffee" * 4, "c0ffee", "short"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(600)]
    scanned = secret_scan.scan(documents(spark, enumerate(texts)), model).collect()
    for doc_id, spans in scanned:
        rule_matches = [span[:3] for span in spans if span.kind != "model"]
        assert rule_matches == rule_spans(texts[doc_id])
        for model_span in (span for span in spans if span.kind == "model"):
            assert all(
                model_span.end <= start or model_span.start >= end
                for _, start, end in rule_matches
            )
    assert {span.kind for _, spans in scanned for span in spans} >= set(
        secret_scan.RULE_KINDS
    )


def test_span_reports_start_offset_of_full_match(spark, model):
    docs = documents(spark, [(1, f"é😀 Token = '{'c0ffee' * 4}'")])
    spans = secret_scan.scan(docs, model).first().spans
    offsets = [(span.kind, span.match_start, span.start, span.end) for span in spans]
    assert offsets == [("assign", 3, 12, 36), ("hex", 12, 12, 36)]


def test_model_detects_held_out_secrets_from_context(spark, model):
    held_out = make_findings(3, 400)
    docs = documents(spark, enumerate("".join(finding[:3]) for finding in held_out))
    num_correct = 0
    for doc_id, spans in secret_scan.scan(docs, model).collect():
        before, value, _, is_secret = held_out[doc_id]
        expected = [("model", len(before), len(before + value))] * is_secret
        num_correct += [span[:3] for span in spans] == expected
    assert num_correct >= 0.98 * len(held_out)
    assert [row.value for row in secret_scan.extract_candidates(docs).collect()] == [
        f[1] for f in held_out
    ]


def test_probabilities_are_calibrated_and_threshold_meets_target_recall(spark):
    labelled_df = spark.createDataFrame(make_findings(4, 8000, 0.4), FINDINGS_SCHEMA)
    model = secret_scan.fit(labelled_df, min_recall=0.95)
    held_out = make_findings(5, 3000, 0.4)
    probabilities = model.probabilities([finding[:3] for finding in held_out])
    is_ambiguous = np.array([finding[0].endswith("key ") for finding in held_out])
    is_secret = np.array([finding[3] for finding in held_out])
    assert (
        probabilities[is_ambiguous].mean() == pytest.approx(0.25, abs=0.05)
        and model.threshold < 0.5
    )
    assert (probabilities[is_secret] >= model.threshold).mean() == pytest.approx(
        0.95, abs=0.025
    )


@pytest.mark.parametrize("min_recall", [0.95, 1.0])
def test_threshold_meets_min_recall_on_full_held_out_set_with_small_sample(
    spark, min_recall
):
    labelled_df = spark.createDataFrame(make_findings(7, 8000, 0.4), FINDINGS_SCHEMA)
    model = secret_scan.fit(labelled_df, min_recall, sample_bytes=20_000)
    secrets = (
        labelled_df.filter(secret_scan.is_held_out()).filter("is_secret").collect()
    )
    detected = model.probabilities([row[:3] for row in secrets]) >= model.threshold
    assert len(secrets) > 700 and min_recall <= detected.mean() < min_recall + 0.01


def test_edge_case_rows(spark, model):
    long_text = "plain words " * 200_000 + "token=" + "Zz9" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (None, "secret: hunter2"),
        (3, long_text),
        (3, long_text),
    ]
    scanned = secret_scan.scan(documents(spark, rows), model).collect()
    actual = [(doc_id, [span[:3] for span in spans]) for doc_id, spans in scanned]
    assert actual == [(doc_id, rule_spans(text or "")) for doc_id, text in rows]
    assert secret_scan.scan(documents(spark, []), model).collect() == []


def test_only_rules_apply_without_training_data(spark):
    untrained_model = secret_scan.fit(documents(spark, [], FINDINGS_SCHEMA))
    docs = documents(spark, [(1, "Bearer abcDEF123456xyz token=abcdef")])
    assert [
        span.kind for span in secret_scan.scan(docs, untrained_model).first().spans
    ] == ["assign"]


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(6)
    examples = make_findings(6, 8)
    network = char_cnn.Network(
        *(param.astype(float) for param in char_cnn.Network.untrained(rng))
    )
    windows, example_indices = char_cnn.encode(example[:3] for example in examples)
    targets = np.array([example[3] for example in examples])[example_indices]

    def loss(perturbed: char_cnn.Network) -> float:
        logits = perturbed.logits(windows)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in network.gradient(windows, targets)._asdict().items():
        step, param = rng.normal(0, 1e-7, gradient.shape), getattr(network, name)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: param + sign * step})) for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
