"""Ingest files from the landing folder into bronze."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import timestamp_ntz_literal
from skyledger.functions.date_sets import Dates, collect_dates
from skyledger.functions.paths import parse_partition_date
from skyledger.operators.documents import (
    MALFORMED,
    document_validation_error,
    json_lines_to_array,
    filter_documents,
    filter_skipped_files,
    unpack_files,
)
from skyledger.plans.run_log import add_run_counts
from skyledger.schemas import INT, TEXT, VARIANT, columns
from skyledger.session import (
    SHUFFLE_BYTES_PER_TASK,
    cached,
    run_concurrently,
    small_tasks,
    tuned,
)
from skyledger.sources.landing import Landing
from skyledger.sources.publishing import Backlog, Batch, read_progress, publishing
from skyledger.sources.scratch import scratch_scope
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse

ACCEPTED_DOCUMENTS = columns(file_path=TEXT, doc_index=INT, payload=VARIANT)
REJECTED_DOCUMENTS = columns(file_path=TEXT, doc_index=INT, reason=TEXT, raw_text=TEXT)

# Key in bronze's progress metadata: the data files whose rows are already indexed in the seen-files table.
_INDEXED_FILES = "indexed_files"

# Let AQE use a shuffled hash join when the seen-path partitions are small, which avoids sorting the files.
_SHUFFLED_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": SHUFFLE_BYTES_PER_TASK
}


class MalformedFilesError(ValueError):
    """Raised when a strict load encounters files that are not valid JSON."""


@scratch_scope()
def load_new_files(
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime,
    *,
    reload_changed: bool = False,
    line_delimited: bool = False,
    strict: bool = False,
) -> int:
    """Append documents from previously unseen files to bronze and return the number of documents loaded.

    Each file goes to exactly one table: bronze, or the file quarantine if it contains no documents. Both are
    published in the same batch as the seen-files table. If bronze has a ``doc_index`` column, it is populated
    with each document's position in its file.

    A quarantined file is retried once it has been modified. ``reload_changed`` also reloads modified files that
    were already loaded, and bronze keeps both versions. ``line_delimited`` reads one document per line.
    ``strict`` fails the entire load if any file is malformed.
    """
    _index_external_changes(warehouse)
    with small_tasks(warehouse.spark), tuned(
        warehouse.spark, _SHUFFLED_HASH_JOIN_CONF
    ), publishing(warehouse.bronze) as batch:
        files_df = landing.with_bodies(
            find_unseen_files(landing.files(), warehouse, reload_changed)
        )
        unpacked_df = unpack_files(
            json_lines_to_array(files_df) if line_delimited else files_df
        )
        with cached(
            unpacked_df.withColumn("load_ts", timestamp_ntz_literal(run_time))
        ) as timestamped_df:
            n_files, n_documents = _stage_load(timestamped_df, warehouse, batch, strict)
        if n_files:
            add_run_counts(batch.progress, run_time, n_files, n_documents)
    return n_documents


def find_unseen_files(
    files_df: DataFrame, warehouse: Warehouse, reload_changed: bool = False
) -> DataFrame:
    """Return files that are new or modified since last seen.

    Unless ``reload_changed`` is set, loaded files are matched by path alone. Only the seen-files partitions
    for the input files' dates are read, so loads do not slow down as bronze grows.
    """
    seen_table = warehouse.seen_files
    if not seen_table.partitions():
        return files_df
    history_df = seen_table.read(
        seen_table.partitions_of(
            files_df.agg(collect_dates(parse_partition_date("file_path"))).first()[0]
        )
    )
    is_final = F.isnull("reason") & F.lit(not reload_changed)
    seen_df = history_df.select(
        F.col("file_path").alias("seen_path"), "seen_until", is_final.alias("is_final")
    )
    return files_df.join(
        seen_df,
        F.expr("file_path = seen_path AND (is_final OR modified_at <= seen_until)"),
        "left_anti",
    )


def get_loaded_files(warehouse: Warehouse, dates: Dates) -> DataFrame:
    """Return the ``source_file`` paths loaded into bronze, covering at least the folders for ``dates``. Read-only."""
    seen_table = warehouse.seen_files
    bronze_table = warehouse.bronze
    backlog = Backlog(
        bronze_table,
        bronze_table.files(),
        set(read_progress(bronze_table).get(_INDEXED_FILES, ())),
    )
    indexed_df = seen_table.read(
        [] if backlog.rewritten else seen_table.partitions_of(dates)
    ).filter(F.isnull("reason"))
    return (
        backlog.rows(backlog.unread_or_rewritten)
        .select("source_file")
        .union(indexed_df.select("file_path"))
    )


def reload_and_report(
    landing: Landing, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Load new and modified files, and report each landed file's status and its previous and added bronze row counts."""
    bronze_table = warehouse.bronze
    old_files = bronze_table.files()
    load_new_files(landing, warehouse, run_time, reload_changed=True)

    is_old = F.col("is_old")
    load_stats_df = (
        bronze_table.read(old_files)
        .withColumn("is_old", F.lit(True))
        .union(
            bronze_table.read(bronze_table.files() - old_files).withColumn(
                "is_old", F.lit(False)
            )
        )
        .groupBy(F.col("source_file").alias("file_path"))
        .agg(
            F.max(F.when(is_old, F.col("load_ts"))).alias("last_load"),
            F.count_if(is_old).alias("rows_before"),
            F.count_if(~is_old).alias("rows_added"),
        )
    )
    status = (
        F.when(F.col("last_load").isNull(), "new")
        .when(F.col("modified_at") > F.col("last_load"), "changed")
        .otherwise("unchanged")
    )
    return (
        landing.files()
        .join(load_stats_df, "file_path", "left")
        .select(
            "file_path",
            status.alias("status"),
            "last_load",
            "rows_before",
            "rows_added",
        )
        .fillna(0, ["rows_before", "rows_added"])
    )


def validate_files(
    files_df: DataFrame, accepted_table: Table, rejected_table: Table
) -> None:
    """Split landed files into valid weather documents and rejects with a reason, overwriting both tables."""
    reason = F.when(F.col("reason") == MALFORMED, MALFORMED).otherwise(
        document_validation_error()
    )
    validated_df = (
        unpack_files(files_df)
        .filter(F.col("payload").isNotNull() | (F.col("reason") == MALFORMED))
        .withColumns({"reason": reason, "doc_index": F.coalesce("doc_index", F.lit(0))})
    )
    with cached(validated_df):
        rejected_df = validated_df.filter(F.col("reason").isNotNull())
        accepted_table.replace(validated_df.filter(F.col("reason").isNull()))
        rejected_table.replace(
            rejected_df.withColumn("raw_text", F.coalesce("body", F.to_json("payload")))
        )


def _stage_load(
    unpacked_df: DataFrame, warehouse: Warehouse, batch: Batch, strict: bool
) -> tuple[int, int]:
    """Stage appends to the seen-files, bronze and quarantine tables. Return the file and document counts."""
    seen_result = batch.append(
        warehouse.seen_files,
        _build_seen_file_rows(
            unpacked_df.filter("coalesce(doc_index, 0) = 0"), "modified_at"
        ),
        skipped=F.count("reason"),
        malformed=F.min(F.when(F.col("reason") == MALFORMED, F.col("file_path"))),
    )
    if strict and seen_result["malformed"] is not None:
        raise MalformedFilesError(
            f"nothing was loaded: {seen_result['malformed']} is not well-formed JSON"
        )
    if not seen_result["rows"]:
        return 0, 0

    documents_df = filter_documents(unpacked_df).withColumnRenamed(
        "file_path", "source_file"
    )
    bronze_result, _ = run_concurrently(
        warehouse.spark,
        lambda: batch.append(warehouse.bronze.widened(), documents_df),
        lambda: seen_result["skipped"]
        and batch.append(
            warehouse.quarantined_files, filter_skipped_files(unpacked_df)
        ),
    )
    batch.progress[_INDEXED_FILES] += bronze_result["files"]
    return seen_result["rows"], bronze_result["rows"]


def _index_external_changes(warehouse: Warehouse) -> None:
    """Sync the seen-files table with external changes to bronze, such as an import, INSERT or TRUNCATE."""
    with publishing(warehouse.bronze) as batch:
        backlog = batch.catch_up(warehouse.bronze, _INDEXED_FILES)
        if backlog.present == backlog.read:
            return
        backlog_df = backlog.rows(backlog.unread_or_rewritten)
        loaded_df = _build_seen_file_rows(
            backlog_df.selectExpr(
                "source_file AS file_path", "load_ts", "string(null) AS reason"
            ),
            "load_ts",
        )
        if backlog.rewritten:
            quarantined_df = _build_seen_file_rows(
                warehouse.quarantined_files.read(), "modified_at"
            )
            batch.replace(warehouse.seen_files, loaded_df.union(quarantined_df))
        else:
            batch.append(warehouse.seen_files, loaded_df)


def _build_seen_file_rows(files_df: DataFrame, seen_until_col: str) -> DataFrame:
    """Build rows for the seen-files table. A file modified after its ``seen_until_col`` value counts as changed."""
    partition_date = parse_partition_date("file_path").alias("day")
    return files_df.select(
        "file_path", F.col(seen_until_col).alias("seen_until"), "reason", partition_date
    )
