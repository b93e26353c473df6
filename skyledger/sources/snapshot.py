"""A point-in-time view of a deployment: either a directory of Parquet exports or a live warehouse's current state.

Reports read a snapshot directly. Jobs that write run on a working copy in the shared checkpoint directory,
so a load or repair can be tested on real data without modifying the snapshot.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.session import run_concurrently, small_tasks, ensure_parallelism
from skyledger.sources.copying import copy_rows
from skyledger.sources.landing import LandingFolder
from skyledger.sources.scratch import scratch_folder, scratch_root
from skyledger.sources.storage import Folder
from skyledger.sources.table import get_catalog_location
from skyledger.sources.warehouse import Warehouse

# Default current time for jobs that run on a snapshot, fixed so that their results are reproducible.
DEFAULT_RUN_TIME = datetime(2026, 1, 1, 1)


@dataclass(frozen=True)
class Snapshot:
    """Reads the tables at ``<folder>/<name>.parquet`` with their declared schemas.

    If ``folder`` is a warehouse root, its bronze, silver and two log tables are read instead of those exports.
    """

    spark: SparkSession
    folder: str

    @property
    def extract_configs(self) -> DataFrame:
        """One row per configured daily extract."""
        return self._read("extract_configs", schemas.EXTRACT_CONFIGS)

    @property
    def api_responses(self) -> DataFrame:
        """One row per HTTP attempt."""
        return self._read("api_responses", schemas.API_RESPONSES)

    @property
    def api_replies(self) -> DataFrame:
        """One row per reply that the API returns for a given request attempt."""
        return self._read("api_replies", schemas.API_REPLIES)

    @property
    def stage_files(self) -> DataFrame:
        """One row per file in the landing folder."""
        return ensure_parallelism(self._read("stage_files", schemas.STAGE_FILES))

    @property
    def bronze(self) -> DataFrame:
        """The ingested documents. Exports store them as JSON strings."""
        return ensure_parallelism(self._read("weather_bronze", schemas.BRONZE_TEXT))

    @property
    def silver(self) -> DataFrame:
        """The hourly rows from previous loads."""
        return self._read("weather_silver", schemas.SILVER)

    @property
    def task_runs(self) -> DataFrame:
        """One row per run of a load task."""
        return self._read("task_runs", schemas.TASK_RUNS)

    @property
    def date_filters(self) -> DataFrame:
        """The date ranges selected on the dashboard."""
        return self._read("date_filters", schemas.DATE_FILTERS)

    def working_warehouse(
        self, *, bronze: bool = False, silver: bool = False
    ) -> Warehouse:
        """Create a scratch warehouse with unique namespaces, seeding the selected layers from the snapshot."""
        prefix = f"trial_{uuid.uuid4().hex[:12]}_"
        warehouse = Warehouse(
            self.spark, scratch_folder(self.spark, "warehouse"), prefix=prefix
        )
        self.copy_into(warehouse, bronze=bronze, silver=silver)
        return warehouse

    def plainly_named_warehouse(self) -> Warehouse:
        """Return the single unprefixed scratch warehouse. It cannot take over a real warehouse's namespaces."""
        bronze_location = (
            get_catalog_location(self.spark, "bronze.weather_bronze") or ""
        )
        is_working_copy = bronze_location.startswith(
            f"{Folder(self.spark, scratch_root(self.spark)).uri}/"
        )
        root = (
            bronze_location.rsplit("/", 2)[0]
            if is_working_copy
            else scratch_folder(self.spark, "warehouse")
        )
        return Warehouse(self.spark, root)

    def copy_into(
        self, warehouse: Warehouse, *, bronze: bool = True, silver: bool = True
    ) -> None:
        """Append the selected layers to a warehouse. The copied bronze rows are left pending for the next merge."""
        with small_tasks(self.spark):
            run_concurrently(
                self.spark,
                lambda: bronze and warehouse.bronze.append(self.bronze),
                lambda: silver and copy_rows(warehouse.silver, self.silver),
            )

    def working_landing(self, *, restore: bool = False) -> LandingFolder:
        """Create a scratch landing folder, populated with the snapshot's files if ``restore`` is set."""
        landing = LandingFolder(self.spark, scratch_folder(self.spark, "landing"))
        if restore:
            landing.write(self.stage_files.select("file_path", "body"))
        return landing

    def working_installation(
        self, *, silver: bool = False
    ) -> tuple[LandingFolder, Warehouse]:
        """Concurrently restore the landing folder and seed a scratch warehouse with bronze and, optionally, silver."""
        landing, warehouse = run_concurrently(
            self.spark,
            lambda: self.working_landing(restore=True),
            lambda: self.working_warehouse(bronze=True, silver=silver),
        )
        return landing, warehouse

    @cached_property
    def _live_tables(self) -> dict[str, Callable[[], DataFrame]]:
        warehouse = Warehouse(self.spark, self.folder)
        if not warehouse.exists():
            return {}
        return {
            "api_responses": warehouse.response_log.read,
            "weather_bronze": warehouse.bronze.read,
            "weather_silver": warehouse.silver.read,
            "task_runs": warehouse.run_history,
        }

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if name in self._live_tables:
            return self._live_tables[name]().select(schema.names)
        return self.spark.read.schema(schema).parquet(
            f"{self.folder.rstrip('/')}/{name}.parquet"
        )
