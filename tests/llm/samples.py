"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sé", "vo", "dañ", "ix", "pe", "ol", "zu")

# Covers null and duplicate IDs, duplicate rows, null/empty/blank texts, and 1- to 4-byte UTF-8 characters.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (None, "a text without an id"),
    (None, "another text without an id"),
    (None, None),
    (903, "a row that comes twice"),
    (903, "a row that comes twice"),
    (904, "one text under a shared id"),
    (904, "an entirely different one"),
    (-5, "Ünï cödé 漢字 🙂 \x00 end"),
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds rarely share n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_deleted] = [f"new{seed}x{i}"] * n_inserted
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding ``extra_columns`` with a constant value."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    return docs_df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
