"""Tag toxic spans with a conditional random field (CRF) and score documents for toxicity.

The CRF assigns each word a probability of being toxic. Consecutive high-probability words form the
toxic spans, and a logistic regression scores each text from its top probabilities and its length.
Both models are fitted on a bounded sample and then applied to all rows in one pass.

Words are delimited by ASCII whitespace, punctuation and control characters, with A-Z lower-cased.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm import crf
from epitally.llm.arrays import (
    WHITESPACE_AND_PUNCTUATION,
    TokenizedTexts,
    combine_hashes,
    rebatch_by_size,
    tokenize,
)
from epitally.llm.fitting import fit_logistic_regression, sigmoid
from epitally.llm.frames import (
    bounded_sample,
    select_id_and_text,
    prepare_skew_join,
    stored,
)

SAMPLE_BYTES = 10 << 20

_WORD_PATTERN = re.compile(f"[^{re.escape(WHITESPACE_AND_PUNCTUATION.decode())}]+")
_BATCH_BYTES = 1 << 19
_TAGGER_L2 = 0.3
_SCORER_L2 = 0.3
# Under the prior, a text's score depends only on its most toxic word.
_SCORER_PRIOR = np.array([-2.0, 2.0, 0.0, 0.0, 0.0])
_MAX_PROBABILITY = 0.999
_TYPICAL_WORD_COUNT = 256

# Thresholds for selecting cue words and affixes from document-level labels: the minimum ratio of
# toxic to clean frequency, the minimum log-likelihood ratio, and the cap on occurrences per text.
_CUE_LIFT = 15.0
_CUE_EVIDENCE = 9.0
_CUE_USES_PER_TEXT = 4

_SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "probability": pa.float64()}
)
_SCORED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


class ToxicityModel(NamedTuple):
    """A fitted word tagger and document scorer.

    The length feature is capped at `longest`, its training maximum, so padding cannot mask toxicity.
    """

    tagger: crf.Tagger
    scorer: np.ndarray
    longest: float


def fit(labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> ToxicityModel:
    """Fit a model on `labelled` (`text`, `toxic` as 0 or 1, and optionally `toxic_spans`).

    `toxic_spans` is an array of (`start`, `end`) code point offsets; words overlapping a span are
    labelled toxic. If a toxic text has no spans, its words are labelled by whether they or their
    affixes are far more frequent in toxic texts than in clean ones.

    At most `sample_bytes` of text are used, half for each class. Unlabelled rows are skipped, null
    text is treated as empty, and duplicate rows count once. Without toxic examples, the model flags
    nothing as toxic.
    """
    spans = col("toxic_spans") if "toxic_spans" in labelled.columns else lit(None)
    examples = labelled.where(col("toxic").isNotNull()).select(
        coalesce("text", lit("")).alias("text"),
        col("toxic").cast("boolean"),
        spans.cast("array<struct<start: long, end: long>>").alias("spans"),
    )
    examples = stored(examples, "toxicity-examples")
    class_counts = dict(examples.groupBy("toxic").count().collect())
    sample, sample_weights = [], []
    for toxic, row_count in sorted(class_counts.items()):
        class_examples = examples.where(col("toxic") == toxic)
        class_sample = bounded_sample(
            class_examples, octet_length("text"), sample_bytes // 2
        )
        sample += class_sample
        sample_weights += [row_count / len(class_sample) for _ in class_sample]
    return _fit_sample(sample, np.array(sample_weights))


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `text` and `toxic` for labelled documents. Conflicting labels resolve to toxic."""
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return (
        select_id_and_text(docs)
        .join(prepare_skew_join(doc_labels, "labels"), "doc_id")
        .drop("doc_id")
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and the toxic `spans` for each row of `docs`.

    A span has `start` and `end` (exclusive) code point offsets and its maximum word `probability`.
    The score depends only on the full text, so ids may be null or duplicated and identical texts
    score the same. Text that is null or has no words scores 0. Other columns are ignored, and empty
    input yields empty output.
    """

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, marginals, scores in _score_batches(model, batches):
            spans = list(map(_extract_spans, batch["text"], marginals))
            yield pa.record_batch(
                [batch["doc_id"], scores, spans], schema=_SCORED_SCHEMA
            )

    return select_id_and_text(docs).mapInArrow(
        score_partition, from_arrow_schema(_SCORED_SCHEMA)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` whose text scores below `threshold`, preserving all columns."""

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, scores in _score_batches(model, batches):
            yield batch.filter(scores < threshold)

    # Rename columns by position to avoid problems with dotted or duplicate column names.
    safe_names = [
        name if name == "text" else f"column_{i}" for i, name in enumerate(docs.columns)
    ]
    renamed = docs.toDF(*safe_names)
    return renamed.mapInArrow(filter_partition, renamed.schema).toDF(*docs.columns)


def _score_batches(
    model: ToxicityModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Yield batches of rows with each text's word marginals and toxicity score."""
    for batch, marginals in _tag_batches(model.tagger, batches):
        features = _build_scorer_features(marginals)
        features[:, -1] = np.minimum(features[:, -1], model.longest)
        yield batch, marginals, sigmoid(features @ model.scorer) * (features[:, -1] > 0)


def _tag_batches(
    tagger: crf.Tagger, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    weights = tagger.dense()
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        words = tokenize(batch["text"], WHITESPACE_AND_PUNCTUATION)
        yield batch, _split_by_text(
            words, crf.compute_marginals(crf.Chain.of(words), weights)
        )


def _fit_sample(sample: Sequence[Row], sample_weights: np.ndarray) -> ToxicityModel:
    # A tagger is overconfident on its own training data, so fit the scorer on out-of-fold
    # predictions: each half of the sample is tagged by a model trained on the other half.
    features = np.zeros((len(sample), len(_SCORER_PRIOR)))
    for fold in (0, 1):
        tagged = _tag_batches(
            _train_tagger(sample[1 - fold :: 2]), _to_text_batches(sample[fold::2])
        )
        features[fold::2] = _build_scorer_features(
            [probs for _, marginals in tagged for probs in marginals]
        )
    labels = np.array([row.toxic for row in sample], np.bool_)
    sample_weights = sample_weights * len(sample) / max(sample_weights.sum(), 1)
    scorer = fit_logistic_regression(
        features, labels, sample_weights, _SCORER_PRIOR, _SCORER_L2
    )
    return ToxicityModel(_train_tagger(sample), scorer, features[:, -1].max(initial=1))


def _train_tagger(sample: Sequence[Row]) -> crf.Tagger:
    token_batches = [
        tokenize(batch["text"], WHITESPACE_AND_PUNCTUATION)
        for batch in rebatch_by_size(_to_text_batches(sample), _BATCH_BYTES)
    ]
    chains = [crf.Chain.of(words) for words in token_batches]
    return crf.train(
        chains, list(_infer_word_labels(sample, token_batches, chains)), _TAGGER_L2
    )


def _to_text_batches(sample: Sequence[Row]) -> list[pa.RecordBatch]:
    return [
        pa.record_batch({"text": pa.array([row.text for row in sample], pa.string())})
    ]


def _infer_word_labels(
    sample: Sequence[Row],
    token_batches: Sequence[TokenizedTexts],
    chains: Sequence[crf.Chain],
) -> Iterator[np.ndarray]:
    """Yield a boolean mask of toxic words for each batch of the sample."""
    is_cue = _find_cue_features(sample, token_batches, chains)
    rows = iter(sample)
    for words, chain in zip(token_batches, chains):
        tags = is_cue[chain.spelling].any(axis=1)[chain.ids]
        for text_tags, row in zip(_split_by_text(words, tags), rows):
            if not row.toxic:
                text_tags[:] = False
            elif row.spans:
                starts, ends = _word_offsets(row.text).T
                overlaps = [(starts < end) & (ends > start) for start, end in row.spans]
                text_tags[:] = np.any(overlaps, axis=0)
        yield tags


def _find_cue_features(
    sample: Sequence[Row],
    token_batches: Sequence[TokenizedTexts],
    chains: Sequence[crf.Chain],
) -> np.ndarray:
    """Return a mask of the spelling features that are significantly overrepresented in toxic texts.

    Occurrences are deduplicated per class by trigram (a word and its two neighbours), so that near
    duplicates and repeated lines do not make a toxic text's rare words look like cues.
    """
    labels = np.array([row.toxic for row in sample], np.int64)
    feature_counts = np.zeros((2, 1 << crf.FEATURE_BITS), np.int32)
    class_totals = np.ones(2)
    seen, text_offset = np.empty(0, np.uint64), 0
    for words, chain in zip(token_batches, chains):
        text_ids = text_offset + np.repeat(np.arange(len(words.lengths)), words.lengths)
        text_offset += len(words.lengths)
        hashes = words.vocabulary_hashes()[words.ids]
        contexts = combine_hashes(
            combine_hashes(np.roll(hashes, 1), hashes), np.roll(hashes, -1)
        )
        contexts, first_indices = np.unique(
            contexts + labels[text_ids].astype(np.uint64), return_index=True
        )
        is_new = np.searchsorted(seen, contexts) == np.searchsorted(
            seen, contexts, side="right"
        )
        seen = np.sort(np.append(seen, contexts[is_new]))
        first_indices = first_indices[is_new]

        pair_keys = (
            text_ids[first_indices, None] << crf.FEATURE_BITS
            | chain.spelling[chain.ids[first_indices]]
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        pair_text_ids, feature_ids = np.divmod(pair_keys, 1 << crf.FEATURE_BITS)
        capped_counts = np.minimum(counts, _CUE_USES_PER_TEXT).astype(
            feature_counts.dtype
        )
        np.add.at(
            feature_counts.ravel(),
            labels[pair_text_ids] << crf.FEATURE_BITS | feature_ids,
            capped_counts,
        )
        class_totals += np.bincount(labels[text_ids[first_indices]], minlength=2)

    candidates = np.flatnonzero(feature_counts[1])
    counts = feature_counts[:, candidates]
    class_priors = (class_totals / class_totals.sum())[:, None]
    llr = (
        counts * np.log(np.maximum(counts, 1) / counts.sum(axis=0) / class_priors)
    ).sum(axis=0)
    clean_rate, toxic_rate = counts / class_priors
    is_cue = np.zeros(feature_counts.shape[1], np.bool_)
    is_cue[candidates] = (toxic_rate >= _CUE_LIFT * clean_rate) & (llr >= _CUE_EVIDENCE)
    is_cue[crf.ABSENT] = False
    return is_cue


def _split_by_text(words: TokenizedTexts, values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, words.bounds[1:-1])


def _build_scorer_features(chances: Sequence[np.ndarray]) -> np.ndarray:
    """Build per-text features: intercept, -log(1 - p) of the top three words, and log length."""
    features = np.zeros((len(chances), len(_SCORER_PRIOR)))
    for row, probs in zip(features, chances):
        top_probs = np.sort(probs)[:-4:-1]
        row[1 : 1 + len(top_probs)], row[4] = top_probs, len(probs)
    features[:, 0] = 1
    features[:, 1:4] = -np.log1p(-_MAX_PROBABILITY * features[:, 1:4])
    features[:, 4] = np.log1p(features[:, 4] / _TYPICAL_WORD_COUNT)
    return features


def _extract_spans(
    text: pa.Scalar, chances: np.ndarray
) -> list[tuple[int, int, float]]:
    is_toxic = chances >= 0.5
    if not is_toxic.any():
        return []
    offsets = _word_offsets(text.as_buffer().to_pybytes().decode(errors="replace"))
    runs = np.flatnonzero(np.diff(is_toxic, prepend=False, append=False)).reshape(-1, 2)
    return [
        (offsets[start, 0], offsets[end - 1, 1], chances[start:end].max())
        for start, end in runs
    ]


def _word_offsets(text: str) -> np.ndarray:
    return np.array(
        [word.span() for word in _WORD_PATTERN.finditer(text)], np.int64
    ).reshape(-1, 2)
