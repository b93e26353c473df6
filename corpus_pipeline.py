"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the SparkSession, the previous stage's output, and the corpus directory. Stage outputs are
materialized as Parquet, so a downstream failure does not recompute them. Every stage except the last preserves the
input schema. See each operator for how it handles null, empty and duplicate rows.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.corpus import Corpus, export_tokens, build_default_mix_config
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.jaccard_join import drop_near_duplicates
from skyledger.llm.mixing import mix_sources
from skyledger.llm.quality import filter_by_quality, train_quality_model
from skyledger.llm.steps import stored
from skyledger.session import build_session
from skyledger.sources.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    return filter_by_quality(
        docs, train_quality_model(docs, Corpus(spark, sf_dir).training_labels)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark test item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Upsampled copies keep their ``doc_id``."""
    return mix_sources(docs, build_default_mix_config(docs))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location, length and checksum."""
    return export_tokens(docs, folder)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages and write the token files to ``folder``, which defaults to the checkpoint directory."""
    *preprocessing_stages, (_, encode_stage) = STAGES
    with scratch_scope():
        return encode_stage(
            spark, _after(preprocessing_stages, spark, sf_dir), sf_dir, folder
        )


def _after(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Return the documents after applying ``stages``. Each stage's input is freed once its output is materialized."""
    if not stages:
        return Corpus(spark, sf_dir).documents
    *upstream_stages, (name, stage) = stages
    with scratch_scope() as in_parent_scope:
        return in_parent_scope(
            stored, stage(spark, _after(upstream_stages, spark, sf_dir), sf_dir), name
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, read the token files back, and print document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token files")
    args = parser.parse_args(argv)
    manifest_df = run(build_session(), args.corpus, args.output)
    n_documents, n_tokens = manifest_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    print(f"{n_documents} documents, {n_tokens} tokens")


if __name__ == "__main__":
    main()
