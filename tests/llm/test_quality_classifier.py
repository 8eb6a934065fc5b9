"""Test the classifier's held-out accuracy and its solver's optimality. The low-quality texts are synthetic."""

import numpy as np
import pytest

from filingtime.llm import queries, svm
from filingtime.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    log_count_ratios,
    score_quality,
)
from filingtime.sources.tables import read_table, create_small_table
from tests.building import collect_sorted_rows
from tests.comparing import get_dataset_dir
from tests.llm.building import EDGE_CASE_ROWS, corpus, generate_text


def labels(spark, rows):
    return create_small_table(spark, rows, "doc_id long, quality int")


def test_log_count_ratios():
    ratios = log_count_ratios(np.array([[3, 0, 0], [1, 7, 0]]))
    assert ratios == pytest.approx(
        [np.log((2 / 10) / (4 / 5)), np.log((8 / 10) / (1 / 5)), 0]
    )


def test_svm_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(80, 3))
    targets = (features @ [1, -2, 0] + 0.5 + rng.normal(size=80) > 0).astype(int)
    weights, bias = svm.fit_linear_svm(
        [(np.arange(3), row) for row in features], targets, 3, cost=0.5
    )

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + 0.5
            * np.maximum(
                0, 1 - (2 * targets - 1) * (features @ params[:3] + params[3])
            ).sum()
        )

    fitted_params = np.append(weights, bias)
    assert (
        objective(fitted_params)
        < min(
            objective(fitted_params + noise) for noise in rng.normal(0, 0.05, (2000, 4))
        )
        + 0.01
    )


def test_calibration_recovers_logistic_parameters():
    rng = np.random.default_rng(2)
    margins = rng.normal(size=20_000)
    targets = (rng.random(20_000) < svm.logistic(2 * margins - 1)).astype(int)
    assert svm.calibrate(margins, targets) == pytest.approx((2, -1), abs=0.1)


def test_held_out_accuracy(spark):
    dataset_dir = get_dataset_dir("sf0.01")
    scored_df = queries.quality_scores(spark, dataset_dir).join(
        read_table(spark, f"{dataset_dir}/labels.parquet"), "doc_id"
    )
    predictions = collect_sorted_rows(
        scored_df.filter("held_out"), "quality", "predicted"
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predicted == quality
                    for label, predicted in predictions
                    if label == quality
                ]
            )
            >= 0.9
        )


def test_model_trained_on_small_sample_scores_unseen_and_edge_case_texts(
    spark, tmp_path
):
    def make_text(doc_id: int) -> str:
        return " ".join(
            word
            for word in generate_text(40, doc_id).split()
            for _ in range(1 if doc_id % 2 else 6)
        )

    rows = [*((doc_id, make_text(doc_id)) for doc_id in range(200)), *EDGE_CASE_ROWS]
    invalid_labels = [(None, 1), (150, None), (151, 5), (152, 0), (152, 1), (5555, 0)]
    labels_df = labels(
        spark,
        [*((doc_id, doc_id % 2) for doc_id in range(100)), (1, 1), *invalid_labels],
    )
    fit_quality_model(corpus(spark, rows), labels_df, max_examples=60).save(
        spark, str(tmp_path / "model")
    )
    model = QualityModel.load(spark, str(tmp_path / "model"))

    scored_rows = collect_sorted_rows(score_quality(corpus(spark, rows), model))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert [round(scores[doc_id]) for doc_id in range(100, 200)] == [0, 1] * 50
    assert scores[9001] == scores[9002] and scores[9007] < 0.3 < scores[2**62]
    assert collect_sorted_rows(
        score_quality(corpus(spark, [(1, make_text(120))]), model)
    ) == [(1, scores[120])]


@pytest.mark.parametrize("known, score", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_score_is_constant_with_fewer_than_two_classes(spark, known, score):
    docs_df = corpus(spark, [(1, "a b"), (2, "c"), (3, None)])
    model = fit_quality_model(docs_df, labels(spark, known))
    assert [
        actual for _, actual in collect_sorted_rows(score_quality(docs_df, model))
    ] == pytest.approx([score] * 3)
    assert score_quality(corpus(spark, []), model).count() == 0
