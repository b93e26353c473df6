"""The tables of a single deployment, stored under one root directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources.storage import Folder
from skyledger.sources.table import Table


@dataclass(frozen=True)
class Warehouse:
    """Defines the warehouse tables. Each is registered in the catalog on first write and reads as empty until then.

    Warehouses that share a catalog each need a distinct ``prefix``, which is prepended to every namespace.
    """

    spark: SparkSession
    root: str
    name: str = "weather"
    prefix: str = ""

    def exists(self) -> bool:
        """Return whether any job has written to the bronze, silver or operations namespace."""
        return not {"bronze", "silver", "operations"}.isdisjoint(
            Folder(self.spark, self.root).names()
        )

    def table(self, name: str, schema: StructType, **options) -> Table:
        """Return the table ``<namespace>.<table>``, passing ``options`` to :class:`Table`."""
        return Table(
            self.spark, self.prefix + name, self.folder(name), schema, **options
        )

    def folder(self, name: str) -> str:
        """Return the storage path of a namespace or table."""
        return f"{self.root.rstrip('/')}/{name.replace('.', '/')}"

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location."""
        return self.folder(f"checkpoints.{stream_name}")

    @property
    def bronze(self) -> Table:
        """Raw documents with their source file and load timestamp. Append-only."""
        return self.table(
            "bronze.weather_bronze",
            schemas.BRONZE,
            defaults={"load_ts": "localtimestamp()"},
        )

    @property
    def silver(self) -> Table:
        """Typed hourly rows, partitioned by date."""
        return self.table(
            "silver.weather_silver", schemas.SILVER, partition_by=["date"]
        )

    @property
    def quarantined_files(self) -> Table:
        """Landed files that yielded no documents, with the reason and their raw text."""
        return self.table("quarantine.files", schemas.QUARANTINED_FILES)

    @property
    def unreadable_values(self) -> Table:
        """Values that failed to parse and became null in silver, by file and column."""
        return self.table("quarantine.unreadable_values", schemas.UNREADABLE_VALUES)

    @property
    def keyless_rows(self) -> Table:
        """Hourly rows quarantined by an upsert because their location, date or hour is missing."""
        return self.table("quarantine.keyless_rows", schemas.KEYLESS_ROWS)

    @property
    def quarantined_responses(self) -> Table:
        """API responses that failed validation, with the validation result and their raw body."""
        return self.table("quarantine.responses", schemas.QUARANTINED_RESPONSES)

    @property
    def response_log(self) -> Table:
        """One row per HTTP attempt made by a fetch."""
        return self.table("operations.api_responses", schemas.API_RESPONSES)

    @property
    def seen_files(self) -> Table:
        """Files already loaded or quarantined (with a reason), partitioned by the date in their path."""
        return self.table(
            "operations.seen_files", schemas.SEEN_FILES, partition_by=["day"]
        )

    @property
    def arrivals(self) -> Table:
        """Landed files queued for streaming ingestion. Small data files keep micro-batch sizes bounded."""
        return self.table(
            "operations.arrivals",
            schemas.ARRIVALS,
            options={"maxRecordsPerFile": "100000"},
        )

    @property
    def run_log(self) -> Table:
        """One start row and one end row per load task attempt."""
        return self.table("operations.run_log", schemas.RUN_LOG, file_format="json")

    def run_history(self) -> DataFrame:
        """Return the current state of the latest attempt per run and task, plus all failed attempts."""
        newest_first = (F.desc("run_id"), F.col("run_state") == schemas.EXECUTING)
        row_number = F.row_number().over(
            Window.partitionBy("graph_run_id", "task_name").orderBy(*newest_first)
        )
        ranked_df = self.run_log.read().withColumn("place", row_number)
        return ranked_df.filter(
            (F.col("place") == 1) | (F.col("run_state") == schemas.FAILED)
        ).drop("place")
