"""The toxic terms in this module are synthetic test data."""

from dataclasses import astuple

import numpy as np
import pytest

from ledgerflow.llm.convnet import ConvNet, HashedTexts
from ledgerflow.llm.queries import toxicity_scores
from ledgerflow.llm.text_blocks import TextBlock
from ledgerflow.llm.toxicity import (
    ToxicityFilter,
    calibrate_thresholds,
    select_training_sample,
)
from ledgerflow.runtime import create_local_df
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, random_text
from tests.support.results import as_multiset, read_table


def hash_texts(texts: list[str]) -> HashedTexts:
    return HashedTexts.of(TextBlock.of(texts))


def test_holdout_set_has_high_recall_and_low_false_positive_rate(
    spark, large_sample_dir
):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table(large_sample_dir, "labels")
    }
    rows = [
        row
        for row in toxicity_scores(spark, large_sample_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    confusion_matrix = as_multiset((labels[row.doc_id], row.predicted) for row in rows)
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_wide_convolution_filters_learn_word_order():
    texts = [
        f"{random_text(n, 4)} {'you rotter' if n % 2 else 'rotter you'} {random_text(-n, 4)}"
        for n in range(600)
    ]
    labels = np.arange(600) % 2
    model = ConvNet.train(TextBlock.of(texts[:500]), labels[:500])
    scores = model.scores(hash_texts(texts[500:]))
    assert ((scores >= 0.5) == labels[500:]).mean() >= 0.95
    assert [
        model.scores(hash_texts([text]))[0] for text in texts[500:505]
    ] == pytest.approx(scores[:5], abs=1e-5)


def test_gradients_match_finite_differences():
    model = ConvNet(
        *(
            weights.astype(float)
            for weights in astuple(ConvNet.train(TextBlock.of([]), np.zeros(0)))
        )
    )
    model.embeddings[:] = np.random.default_rng(0).normal(
        0, 0.1, model.embeddings.shape
    )
    texts = hash_texts([random_text(1, 9), "two words"])
    labels = np.array([1, 0])

    def compute_loss() -> float:
        return -np.log(np.abs(model.scores(texts) - 1 + labels)).mean()

    *dense_grads, (row_indices, row_grads) = model.gradients(texts, labels)
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)
    for weights, gradient in zip(
        vars(model).values(), [embedding_grads, *dense_grads], strict=True
    ):
        index = np.abs(gradient).argmax()
        baseline_loss = compute_loss()
        weights.flat[index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient.flat[index], rel=1e-3
        )


def test_training_sample_is_deduplicated_and_within_row_and_size_limits(spark):
    rows = [
        (digest, 100 if digest % 2 else 1, digest % 2) for digest in range(1000)
    ] * 2
    sample = select_training_sample(
        create_local_df(spark, rows, "digest bigint, size int, toxic int"), 300, 2000
    ).collect()
    assert len(set(sample)) == len(sample) and as_multiset(
        row[1:] for row in sample
    ) == {(0,): 150, (1,): 10}


def test_edge_case_rows_are_scored_untruncated_and_identically_after_reload(
    spark, corpus, tmp_path
):
    training_rows = [
        (n, random_text(n, 30) + "Rotter! " * (n % 2) + random_text(-n, 30))
        for n in range(400)
    ]
    labels = [(n, n % 2) for n in range(400)] + [(1, 0), (None, 1), (9001, None)]
    labels = create_local_df(spark, labels, "doc_id bigint, toxic int")
    toxicity_filter = ToxicityFilter.fit(
        corpus(training_rows + EDGE_CASE_ROWS), labels, max_rows=300
    )

    docs = corpus(
        [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} “ROTTER”"), (2, "you rotter", None)]
    )
    scored = toxicity_filter.score(docs).collect()
    assert all(0 <= row.score <= 1 for row in scored)
    expected = [(1, True), (2, True), *((row[0], False) for row in EDGE_CASE_ROWS)]
    assert as_multiset((row.doc_id, row.rejected) for row in scored) == as_multiset(
        expected
    )
    assert as_multiset(toxicity_filter.drop_toxic(docs)) == as_multiset(
        corpus(EDGE_CASE_ROWS)
    )

    toxicity_filter.save(str(tmp_path))
    assert as_multiset(
        ToxicityFilter.load(spark, str(tmp_path)).score(docs)
    ) == as_multiset(scored)


def test_calibrates_thresholds_per_language(spark):
    rows = [
        ("harsh", 0, 0.705),
        ("harsh", 1, 0.9),
        ("mild", 0, 0.1),
        ("mild", 1, 0.3),
        ("even", 1, 1.0),
    ] * 20
    scored = create_local_df(
        spark, [*rows, ("rare", 1, 0.2)], "lang string, toxic int, score double"
    )
    assert dict(calibrate_thresholds(scored).collect()) == {
        "harsh": 0.71,
        "mild": 0.3,
        "even": 0.5,
        "rare": 0.5,
    }


def test_filter_fitted_on_empty_data_rejects_nothing(spark, corpus):
    toxicity_filter = ToxicityFilter.fit(
        corpus([]), create_local_df(spark, [], "doc_id bigint, toxic int")
    )
    assert toxicity_filter.score(corpus([])).collect() == []
    assert toxicity_filter.drop_toxic(corpus(EDGE_CASE_ROWS)).count() == len(
        EDGE_CASE_ROWS
    )
