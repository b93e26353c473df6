"""Document quality scoring with a byte-level CNN trained on labelled examples."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.byte_cnn import CHUNK_BYTES, Network, fit
from skyledger.llm.texts import apply_text_udf

DEFAULT_MIN_SCORE = 0.7

# Size of each segment sampled from a long training text.
_SEGMENT_BYTES = 4 * CHUNK_BYTES


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 6000,
    max_example_bytes: int = 4096,
    steps: int = 800,
    seed: int = 0,
) -> Network:
    """Train a text-only classifier on ``labels``, which has ``doc_id`` and ``quality`` (0 or 1) columns.

    Training uses a random sample of at most ``max_examples`` labelled documents. Texts longer than
    ``max_example_bytes`` are reduced to that limit by sampling evenly spaced segments. Null labels and labels with
    no matching document are ignored. If a document has multiple labels, the minimum is used.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn(
            "text",
            apply_text_udf(
                lambda text: _sample_segments(text, max_example_bytes), "binary"
            ),
        )
        .distinct()
        .limit(max_examples)
        .collect()
    )
    examples.sort()
    return fit(
        [row.text for row in examples], [row.quality for row in examples], steps, seed
    )


def score_quality(docs: DataFrame, model: Network) -> DataFrame:
    """Add ``score``, the probability that the full text has label 1. Null and empty texts are also scored."""
    return docs.withColumn("score", _score(model))


def filter_by_quality(
    docs: DataFrame, model: Network, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return docs.filter(_score(model) >= min_score)


def _score(model: Network) -> Column:
    return apply_text_udf(model.probability, "double")


def _sample_segments(text: bytes, max_bytes: int) -> bytes:
    if len(text) <= max_bytes:
        return text
    size = min(_SEGMENT_BYTES, max_bytes)
    starts = np.linspace(0, len(text) - size, max_bytes // size).astype(int)
    return b"".join(text[start : start + size] for start in starts)
