"""Access to the corpus tables in a directory, plus the settings shared by the named queries and the pipeline."""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.mixing import MixConfig, cyclic_weights
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.sources.scratch import scratch_folder

END_OF_DOCUMENT = 0


@dataclass(frozen=True)
class Corpus:
    """Reader for the corpus tables stored at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Documents, with ``doc_id``, ``text``, ``source`` and any additional columns."""
        return self._read("documents")

    @property
    def training_labels(self) -> DataFrame:
        """Labels (``doc_id``, ``quality``), excluding the holdout set."""
        return self._read("labels").filter(~is_held_out())

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items (``item_id``, ``text``) that must be excluded from the training data."""
        return self._read("benchmark")

    @property
    def conversations(self) -> DataFrame:
        """Conversation turns, with ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._read("conversations")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids whose labels are held out from training for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def build_default_mix_config(docs: DataFrame) -> MixConfig:
    """Build the default mix: source weights 5, 2, 1, 5, ..., a budget of 1.5x the corpus words, at most 2 epochs."""
    return MixConfig(cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2)


def export_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read them back as ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    Uses the ``byte_bpe_50k.json`` tokenizer in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env var.
    If ``folder`` is omitted, the files are written to a new subdirectory of the shared checkpoint directory.
    """
    folder = folder or scratch_folder(docs.sparkSession, "tokens")
    tokenizer_file = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    write_token_files(docs, folder, tokenizer_file, END_OF_DOCUMENT)
    return read_token_files(docs.sparkSession, folder, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
