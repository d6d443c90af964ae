"""Detect passwords, tokens and keys in text with regex rules and a character-level CNN.

Three rules catch the obvious cases. Any other string that does not look like a word is a candidate,
which the CNN classifies together with its context. The network is trained on labelled findings.
A held-out set is used to calibrate its output into a probability and to choose a threshold that
meets a target recall.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, octet_length, pmod, xxhash64

from epitally.llm import char_cnn
from epitally.llm.arrays import rebatch_by_size
from epitally.llm.fitting import fit_logistic_regression, sigmoid
from epitally.llm.frames import bounded_sample, select_id_and_text, map_rows

SAMPLE_BYTES = 4 << 20
MODEL = "model"


class _Pattern(NamedTuple):
    """A detection pattern. Its span is the last matched group, or else the whole match.

    Spans shorter than `least_length` are discarded. `hint` is a much cheaper prefilter regex that
    matches every text containing a span.
    """

    kind: str
    regex: re.Pattern
    least_length: int
    hint: str


_ASSIGNMENT_REGEX = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_RULES = (
    _Pattern(
        "assign",
        re.compile(_ASSIGNMENT_REGEX + r"([A-Za-z0-9+/_.=-]+)", re.I | re.A),
        6,
        "[:=]",
    ),
    _Pattern("access", re.compile("AKIA[A-Z0-9]+"), 20, "AKIA"),
    _Pattern("hex", re.compile("[0-9a-f]{24,}"), 24, "[0-9a-f]{24}"),
)
RULE_KINDS = tuple(rule.kind for rule in _RULES)

# Matches any assigned value, and key-like strings with a digit or a non-initial uppercase letter.
_CANDIDATE_PATTERN = _Pattern(
    MODEL,
    re.compile(
        r"""[:=]\x20{0,4}["']?(?!//)([\w+/!#$%*^~.-]{5,}[\w+/!#$%*^~]=*+)(?![\w=])"""
        r"|(?<![\w+/-])(?=[\w+/-]{12})([\w+/-][a-z_+/-]*+[A-Z0-9][\w+/-]*+(?:\.[\w+/-]{8,})*+=*)",
        re.A,
    ),
    6,
    r"[:=]|[\w+/-][A-Z0-9]",
)

_BATCH_BYTES = 2 << 20
_CALIBRATION_FOLDS = 4
# Together these limit the histogram of held-out logits to about 8,000 bins per label.
_SUREST_LOGIT, _BIN_WIDTH = 64, 1 / 64

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "match_start": pa.int64(),
}
_CONTEXT_FIELDS = dict.fromkeys(("before", "value", "after"), pa.string())
_CANDIDATE_SCHEMA = pa.schema({"doc_id": pa.int64(), **_SPAN_FIELDS, **_CONTEXT_FIELDS})
_SPANS_TYPE = pa.list_(pa.struct({**_SPAN_FIELDS, "probability": pa.float64()}))
_SCAN_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": _SPANS_TYPE})
_LOGIT_BIN_SCHEMA = pa.schema({"bin": pa.int64(), "is_secret": pa.bool_()})


class SecretModel(NamedTuple):
    """A trained network with its calibration (intercept and slope) and decision threshold."""

    network: char_cnn.Network
    calibration: np.ndarray
    threshold: float

    def probabilities(self, findings: Sequence[tuple[str, str, str]]) -> np.ndarray:
        """Return the probability that the value in each (before, value, after) is a secret."""
        return sigmoid(
            _with_intercept(_predict_logits(self.network, findings)) @ self.calibration
        )


def extract_candidates(docs: DataFrame) -> DataFrame:
    """Extract every string that `scan` would score, ready to be labelled for `fit`.

    Each row has `doc_id`, `kind`, `start`, `end`, `match_start`, the `value`, and the text `before`
    and `after` it.
    """

    def extract_from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            doc_ids = batch["doc_id"].to_pylist()
            for row, *candidate in _find_candidates(batch["text"]):
                yield doc_ids[row], *candidate

    return map_rows(select_id_and_text(docs), extract_from_batches, _CANDIDATE_SCHEMA)


def fit(
    findings: DataFrame, min_recall: float = 0.98, sample_bytes: int = SAMPLE_BYTES
) -> SecretModel:
    """Train and calibrate a model on `findings` (`before`, `value`, `after`, `is_secret`).

    A quarter of the values is held out, and the network is trained on at most `sample_bytes` of the
    rest. The full held-out set is then used to calibrate it and choose the threshold: 0.5, or lower
    if needed to reach `min_recall` on the held-out secrets.

    Findings with a null value or label are dropped, null context is treated as empty, and duplicates
    count once. If the held-out set has no secrets, recall is unknown and the model adds no spans.
    """
    if not 0 < min_recall <= 1:
        raise ValueError("min_recall must be within (0, 1]")
    labelled = findings.select(*_CONTEXT_FIELDS, col("is_secret").cast("boolean"))
    labelled = labelled.dropna(subset=["value", "is_secret"]).fillna("")
    row_bytes = octet_length(concat(*_CONTEXT_FIELDS))
    train_rows = bounded_sample(
        labelled.filter(~is_held_out()), row_bytes, sample_bytes
    )
    windows, finding_indices = char_cnn.encode(row[:3] for row in train_rows)
    network = char_cnn.train(
        windows, np.array([row.is_secret for row in train_rows])[finding_indices]
    )
    return _calibrate_model(
        network, labelled.filter(is_held_out()).distinct(), min_recall
    )


def is_held_out() -> Column:
    """Return whether `fit` holds a finding out of training. Equal values get the same split."""
    return pmod(xxhash64("value"), _CALIBRATION_FOLDS) == 0


def scan(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Scan the full text of each row of `docs`, returning `doc_id` and the `spans` of its secrets.

    Each span has a `kind`, `start` and `end` (exclusive) in code points, and the model's
    `probability`. Rule spans are always reported. The model adds spans of kind `model` that meet
    its threshold and overlap no other span. Spans are sorted by start, then in `RULE_KINDS` order.

    `start` is the offset of the secret itself, and `match_start` that of the rule's full match.
    They differ only for an assignment, whose match begins with the keyword, such as `password`.

    Rows are processed independently, so ids may be null or duplicated. Null or empty texts have no
    spans. Other columns are ignored, and empty input gives empty output.
    """
    return map_rows(
        select_id_and_text(docs), partial(_scan_batches, model), _SCAN_RESULT_SCHEMA
    )


def _scan_batches(
    model: SecretModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        candidates = list(_find_candidates(batch["text"]))
        probabilities = model.probabilities(
            [candidate[-3:] for candidate in candidates]
        )
        spans = [[] for _ in range(len(batch))]
        for (row, kind, start, end, match_start, *_), probability in zip(
            candidates, probabilities
        ):
            if kind != MODEL or probability >= model.threshold:
                spans[row].append((kind, start, end, match_start, probability))
        yield from zip(batch["doc_id"].to_pylist(), spans)


def _find_candidates(texts: pa.Array) -> Iterator[tuple]:
    """Yield (row, kind, start, end, match_start, before, value, after) per rule span or candidate."""
    hint_masks = {
        pattern: pc.match_substring_regex(texts, pattern.hint).to_numpy(
            zero_copy_only=False
        )
        for pattern in (*_RULES, _CANDIDATE_PATTERN)
    }
    for row in np.flatnonzero(np.any(list(hint_masks.values()), axis=0)):
        text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
        rule_spans = [
            span
            for rule in _RULES
            if hint_masks[rule][row]
            for span in _find_spans(rule, text)
        ]
        rule_spans.sort(key=lambda span: span[1])
        rule_starts = [start for _, start, _, _ in rule_spans]
        running_max_end = [0, *accumulate((end for _, _, end, _ in rule_spans), max)]
        non_overlapping = [
            (kind, start, end, start)
            for kind, start, end, _ in _find_spans(_CANDIDATE_PATTERN, text)
            if running_max_end[bisect_left(rule_starts, end)] <= start
        ]
        for kind, start, end, match_start in sorted(
            rule_spans + non_overlapping, key=lambda span: span[1]
        ):
            before = text[max(start - char_cnn.BEFORE, 0) : start]
            after = text[end : end + char_cnn.AFTER]
            yield row, kind, start, end, match_start, before, text[start:end], after


def _find_spans(pattern: _Pattern, text: str) -> Iterator[tuple[str, int, int, int]]:
    for match in pattern.regex.finditer(text):
        start, end = match.span(match.lastindex or 0)
        if end - start >= pattern.least_length:
            yield pattern.kind, start, end, match.start()


def _calibrate_model(
    network: char_cnn.Network, findings: DataFrame, min_recall: float
) -> SecretModel:
    """Fit Platt scaling and choose the threshold from a logit histogram of all `findings`."""
    binned = findings.withColumn("text", concat(*_CONTEXT_FIELDS))
    binned = map_rows(binned, partial(_bin_logits, network), _LOGIT_BIN_SCHEMA)
    histogram = sorted(binned.groupBy(*_LOGIT_BIN_SCHEMA.names).count().collect())
    bins, labels, counts = np.array(histogram, np.int64).reshape(-1, 3).T
    logits = bins * _BIN_WIDTH
    identity_calibration = np.array([0.0, 1.0])
    calibration = fit_logistic_regression(
        _with_intercept(logits), labels, counts, identity_calibration, 1.0
    )
    if not labels.any():
        return SecretModel(network, calibration, np.inf)

    # Use each bin's lower-probability edge so that every secret in the bin meets the threshold.
    lower_bounds = sigmoid(
        _with_intercept(logits) @ calibration - abs(calibration[1]) * _BIN_WIDTH / 2
    )
    sort_order = np.argsort(lower_bounds)
    cumulative_secrets = np.cumsum((counts * labels)[sort_order])
    cutoff_index = sort_order[
        np.searchsorted(
            cumulative_secrets, cumulative_secrets[-1] * (1 - min_recall), side="right"
        )
    ]
    return SecretModel(
        network, calibration, min(0.5, float(lower_bounds[cutoff_index]))
    )


def _bin_logits(
    network: char_cnn.Network, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        logits = _predict_logits(
            network, list(zip(*(batch[name].to_pylist() for name in _CONTEXT_FIELDS)))
        )
        yield from zip(
            np.rint(logits / _BIN_WIDTH).astype(int), batch["is_secret"].to_pylist()
        )


def _predict_logits(network: char_cnn.Network, findings: Sequence[tuple]) -> np.ndarray:
    """Return the maximum logit across each finding's windows."""
    windows, finding_indices = char_cnn.encode(findings)
    logits = np.full(len(findings), -np.inf)
    np.maximum.at(logits, finding_indices, network.logits(windows))
    return logits.clip(-_SUREST_LOGIT, _SUREST_LOGIT)


def _with_intercept(logits: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(logits)), logits], axis=1)
