"""Tests for the quality classifier's gradients and held-out accuracy. The low-quality texts are synthetic."""

import numpy as np
import pytest

from skyledger.llm import byte_cnn
from skyledger.llm.quality import filter_by_quality, score_quality, train_quality_model
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def sample_text(doc_id: int) -> str:
    text = generate_text(doc_id, 20 + doc_id % 7 * 150)
    return (text.upper().replace(" ", "!! "), text.replace(" ", " | "), *[text] * 4)[
        doc_id % 6
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [*((i, sample_text(i)) for i in range(120)), *EDGE_CASE_ROWS], "quality"
    )
    labels = [
        *((i, int(i % 6 > 1)) for i in range(120)),
        (0, 0),
        (1, None),
        (None, 1),
        (77_777, 0),
        (900, 0),
    ]
    return train_quality_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), steps=200
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = byte_cnn.Network(
        *(weights.astype(np.float64) for weights in byte_cnn._init_network(rng))
    )
    chunks = rng.integers(257, size=(6, 40))
    targets = np.array([0.0, 1.0, 1.0])

    def compute_loss(perturbed: byte_cnn.Network) -> float:
        logits = (
            perturbed.judged(perturbed.convolved(chunks)[1].max(axis=0))[1]
            .reshape(3, 2)
            .mean(axis=1)
        )
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in (
        byte_cnn.compute_gradients(network, chunks, targets)._asdict().items()
    ):
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


@pytest.mark.parametrize("n_bytes", [0, 255, 256, 257, 496, 497, 10_000])
def test_chunks_overlap_and_cover_the_whole_text(n_bytes):
    starts = byte_cnn.chunk_starts(n_bytes)
    assert starts[0] == 0 and starts[-1] + byte_cnn.CHUNK_BYTES >= n_bytes
    assert (np.diff(starts) <= byte_cnn.CHUNK_BYTES - 5).all()


def test_marks_repeated_ngrams_only_after_first_occurrence():
    text = b"once upon a time, once upon a tide"
    marked_chunk = byte_cnn._mark_repeats(byte_cnn._sliding_chunks(text))[0]
    assert np.flatnonzero(marked_chunk == byte_cnn._REPEAT).tolist() == [18, 19, 20]


def test_drops_unseen_low_quality_text_even_with_clean_prefix(spark, model):
    rows = [(i, sample_text(i)) for i in range(600, 720)]
    rows.append(
        (
            0,
            generate_text(1, 1000)
            + generate_text(2, 100_000).upper().replace(" ", "!! "),
        )
    )
    docs_df = documents(spark, rows, "score")
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert {row.doc_id for row in filtered_df.collect()} == {
        i for i in range(600, 720) if i % 6 > 1
    }


def test_edge_case_scores_match_model_probability(spark, model):
    results = score_quality(documents(spark, EDGE_CASE_ROWS, "score"), model).collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score == pytest.approx(model.probability((row.text or "").encode()))
        for row in results
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, [(doc_id, "text") for doc_id, _ in labels])
    constant_model = train_quality_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert constant_model.probability(b"any") == score
    assert score_quality(docs_df, constant_model).count() == len(labels)
