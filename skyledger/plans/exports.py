"""Export documents as line-delimited JSON, partitioned by date."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import timestamp_ntz_literal
from skyledger.functions.json_text import extract_city
from skyledger.functions.paths import extract_partition_date
from skyledger.operators.date_ranges import ALL_DATES, DateRange
from skyledger.operators.documents import (
    filter_documents,
    filter_skipped_files,
    unpack_files,
)
from skyledger.operators.nesting import nest_days
from skyledger.schemas import DATE, INT, QUARANTINED_FILES, TEXT, VARIANT, columns
from skyledger.session import cached, small_tasks, tuned
from skyledger.sources.publishing import publishing
from skyledger.sources.scratch import materialize
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse

_BUNDLE_LINE = columns(date=TEXT, source_file=TEXT, doc_index=INT, payload=VARIANT)
_DOCUMENT_LINE = columns(date=DATE, body=TEXT)


def bundles_table(warehouse: Warehouse) -> Table:
    """Return the bundles table, stored as JSON Lines with ``source_file``, ``doc_index`` and ``payload``."""
    return warehouse.table(
        "exports.bundles", _BUNDLE_LINE, partition_by=["date"], file_format="json"
    )


def unbundled_files_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table that holds files with no documents to bundle, including their raw text."""
    return warehouse.table("quarantine.unbundled_files", QUARANTINED_FILES)


def documents_table(warehouse: Warehouse) -> Table:
    """Return the exported documents table, stored as gzip files with one document per line.

    Uncompressed, the documents take twenty times as much space as silver.
    """
    return warehouse.table(
        "exports.documents",
        _DOCUMENT_LINE,
        partition_by=["date"],
        file_format="text",
        options={"compression": "gzip"},
    )


def bundle_files(files_df: DataFrame, warehouse: Warehouse, run_time: datetime) -> None:
    """Compact the documents from many small landed files into a few large files per date partition.

    Each line records its document's source file and position. Existing bundles are overwritten.
    """
    with cached(unpack_files(files_df)) as unpacked_df:
        documents_df = filter_documents(unpacked_df).withColumnRenamed(
            "file_path", "source_file"
        )
        bundles_table(warehouse).replace(
            documents_df.withColumn("date", extract_partition_date("source_file"))
        )
        unbundled_files_table(warehouse).replace(
            filter_skipped_files(unpacked_df).withColumn(
                "load_ts", timestamp_ntz_literal(run_time)
            )
        )


def read_bundles(warehouse: Warehouse) -> DataFrame:
    """Return one row per bundled document, with its city and its payload as a JSON string."""
    return (
        bundles_table(warehouse)
        .read()
        .select(
            extract_partition_date("source_file").alias("folder_date"),
            "source_file",
            "doc_index",
            F.to_json("payload").alias("payload"),
            extract_city("payload").alias("city"),
        )
    )


def export_documents(
    silver_df: DataFrame, warehouse: Warehouse, date_range: DateRange = ALL_DATES
) -> DataFrame:
    """Export silver as nested daily documents and return them with their summary columns.

    Only the exported date partitions are overwritten. The files can be read back with a line-delimited load.
    """
    spark = warehouse.spark
    with small_tasks(spark), tuned(
        spark, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        documents_df = materialize(
            nest_days(silver_df.filter(date_range.contains())), "documents"
        )
    with publishing(documents_table(warehouse)) as batch:
        batch.replace_partitions(documents_table(warehouse), documents_df)
    return documents_df
