"""Document quality classifier: an SVM over Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is a set of hashed n-grams: word 1-2-grams and word-shape 1-4-grams. Shapes capture case,
digits, punctuation and repeated words in any language. Each binary feature is scaled by the log-count
ratio of the two classes, and a hinge-loss model is fitted by dual coordinate descent.

Feature counts are aggregated in Spark over all labelled documents, and scoring runs on the executors.
Only SVM training uses a sample, bounded by ``max_examples`` and ``max_bytes``.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from filingtime.llm.batches import (
    decode_utf8,
    lengths_to_offsets,
    run_starts,
    split_batches,
)
from filingtime.llm.columns import text_bytes
from filingtime.llm.svm import calibrate, fit_linear_svm, logistic
from filingtime.llm.words import MARK, WordSplitter, hash_ngrams, mix_hashes
from filingtime.sources.scratch import Workspace
from filingtime.sources.tables import read_table, write_complete

MAX_EXAMPLES = 20_000
MAX_BYTES = 32 << 20

_FEATURE_BITS = 20
_FEATURES = 1 << _FEATURE_BITS
_FOLDS = 3
_BROADCAST_LABELS = 1_000_000


class QualityModel(NamedTuple):
    """Per-feature log-count ratios and calibrated weights, plus the calibrated bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table to an unused path."""
        columns = self._asdict() | {
            "feature": np.arange(_FEATURES),
            "bias": np.full(_FEATURES, self.bias),
        }
        write_complete(spark.createDataFrame(pa.table(columns)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        table = read_table(spark, path).toArrow().sort_by("feature")
        return cls(
            table["ratios"].to_numpy(),
            table["weights"].to_numpy(),
            table["bias"][0].as_py(),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 1.0,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_BYTES,
) -> QualityModel:
    """Train a classifier on ``text`` alone to predict the binary ``label_col``, joined on ``doc_id``.

    The SVM is fitted on a deterministic random sample of at most ``max_examples`` distinct texts and
    ``max_bytes`` of text, but at least one text. Scores are calibrated by cross-validation on that sample.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are dropped. Null text is treated as empty.
    With a single class or no labels, every text is scored with the smoothed positive rate.
    """
    valid_labels = labels.filter(col(label_col).cast("double").isin(0, 1)).select(
        "doc_id", col(label_col).cast("int").alias("y")
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("y").alias("y"), F.max("y").alias("most"))
        .filter("y = most")
    )
    with Workspace(docs.sparkSession) as workspace:
        doc_labels, num_labels = workspace.store_counted(consistent_labels.drop("most"))
        doc_labels = (
            broadcast(doc_labels) if num_labels <= _BROADCAST_LABELS else doc_labels
        )
        examples = (
            docs.select("doc_id", text_bytes().alias("text"))
            .join(doc_labels, "doc_id")
            .drop("doc_id")
        )
        counts = _count_features(examples)
        sample, classes = _draw_sample(examples, max_examples, max_bytes)

    margins = np.zeros(len(sample))
    folds = np.argsort(np.argsort(classes, kind="stable")) % _FOLDS
    for fold in range(_FOLDS):
        held_out, train_counts = np.flatnonzero(folds == fold), counts.copy()
        for i in held_out:
            train_counts[classes[i], sample[i]] -= 1
        model = _fit_svm(
            [sample[i] for i in np.flatnonzero(folds != fold)],
            classes[folds != fold],
            train_counts,
            cost,
        )
        margins[held_out] = [
            model.weights[sample[i]] @ _normalize_features(0, sample[i], model.ratios)
            + model.bias
            for i in held_out
        ]
    slope, intercept = calibrate(margins, classes)
    model = _fit_svm(sample, classes, counts, cost)
    return QualityModel(
        model.ratios,
        (slope * model.weights).astype(np.float32),
        slope * model.bias + intercept,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability of label 1, for each row of ``docs``.

    Texts are not truncated. Null and empty texts have no features and are scored by the bias alone. Null
    and duplicate ids pass through, other columns are ignored, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios, weights, bias = broadcast_model.value
        for batch, row_indices, features in _extract_features(batches):
            margins = np.bincount(
                row_indices,
                weights.take(features)
                * _normalize_features(row_indices, features, ratios),
                len(batch),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": logistic(margins + bias)}
            )

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(score_batches, "doc_id long, score double")


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed log-count ratios from per-class document frequencies. Unseen features get 0."""
    seen = counts.any(axis=0)
    probabilities = counts[:, seen] + 1.0
    probabilities /= probabilities.sum(axis=1, keepdims=True)
    ratios = np.zeros(counts.shape[1], np.float32)
    ratios[seen] = np.log(probabilities[1] / probabilities[0])
    return ratios


def _fit_svm(
    sample: list[np.ndarray], classes: np.ndarray, counts: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(counts)
    examples = [
        (features, _normalize_features(0, features, ratios).astype(np.float32))
        for features in sample
    ]
    return QualityModel(ratios, *fit_linear_svm(examples, classes, _FEATURES, cost))


def _normalize_features(
    row_indices: np.ndarray | int, features: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return the features' ratios, L2-normalised separately for each text's word and shape features."""
    values = ratios.take(features)
    group_ids = 2 * row_indices + (features >> _FEATURE_BITS - 1)
    return values / np.sqrt(np.bincount(group_ids, values * values) + 1e-12).take(
        group_ids
    )


def _extract_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield sub-batches with their distinct (row, feature) pairs. Shapes use the upper half of the feature space."""
    splitter = WordSplitter()
    for batch in split_batches(batches, "text"):
        tokens = splitter.split(decode_utf8(batch["text"]), marks=True)
        word_indices = np.flatnonzero(tokens.first_kinds != MARK)
        shape_codes = (8 * tokens.first_kinds + tokens.last_kinds)[word_indices].astype(
            np.uint64
        )
        shape_codes[1:][
            (np.diff(tokens.hashes[word_indices]) == 0)
            & (np.diff(tokens.owners[word_indices]) == 0)
        ] += 64
        shape_hashes = tokens.hashes.copy()
        shape_hashes[word_indices] = mix_hashes(shape_codes)

        pairs = []
        for feature_group, (symbols, max_n) in enumerate(
            [(tokens.hashes, 2), (shape_hashes, 4)]
        ):
            for n in range(1, max_n + 1):
                hashes, row_indices = hash_ngrams(symbols, tokens.owners, n)
                pairs.append(
                    (2 * row_indices + feature_group) << _FEATURE_BITS - 1
                    | (hashes >> 65 - _FEATURE_BITS).view(np.int64)
                )
        pairs = np.sort(np.concatenate(pairs))
        pairs = pairs.take(run_starts(pairs))
        yield batch, pairs >> _FEATURE_BITS, pairs & _FEATURES - 1


def _count_features(examples: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2 * _FEATURES, np.int64)
        for batch, row_indices, features in _extract_features(batches):
            np.add.at(
                doc_freqs, batch["y"].to_numpy()[row_indices] * _FEATURES + features, 1
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    totals = (
        examples.mapInArrow(count_partition, "cell long, texts long")
        .groupBy("cell")
        .sum("texts")
        .toArrow()
    )
    counts = np.zeros(2 * _FEATURES, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts.reshape(2, _FEATURES)


def _draw_sample(
    examples: DataFrame, max_examples: int, max_bytes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, row_indices, features in _extract_features(batches):
            offsets = lengths_to_offsets(
                np.bincount(row_indices, minlength=len(batch))
            ).astype(np.int32)
            feature_lists = pa.ListArray.from_arrays(offsets, features.astype(np.int32))
            yield pa.record_batch(
                {"ticket": batch["ticket"], "y": batch["y"], "features": feature_lists}
            )

    examples = examples.withColumn("ticket", xxhash64("text", "y"))
    candidates = (
        examples.select("ticket", length("text"))
        .distinct()
        .orderBy("ticket")
        .take(max_examples)
    )
    if not candidates:
        return [], np.empty(0, np.int32)
    num_within_limit = sum(
        total <= max_bytes for total in accumulate(size for _, size in candidates)
    )
    sampled = examples.filter(
        col("ticket") <= candidates[max(num_within_limit, 1) - 1].ticket
    ).distinct()
    table = sampled.mapInArrow(
        featurize_batches, "ticket long, y int, features array<int>"
    ).toArrow()
    order = np.argsort(table["ticket"].to_numpy())
    return [table["features"][i].values.to_numpy() for i in order], table[
        "y"
    ].to_numpy()[order]
