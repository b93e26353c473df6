"""Create and truncate a warehouse, and inspect it through the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.flatten import flatten
from skyledger.schemas import SILVER
from skyledger.sources.publishing import publishing
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse


def create_warehouse(warehouse: Warehouse) -> None:
    """Create the bronze and silver namespaces if missing, and create or replace their tables as empty tables."""
    check_silver_schema(warehouse.bronze.read())
    truncate_warehouse(warehouse)
    warehouse.bronze.recreate()
    warehouse.silver.recreate()


def truncate_warehouse(warehouse: Warehouse) -> None:
    """Truncate the load's tables, except the run log, and clear the checkpoints of loaded and pending files.

    Bronze is truncated first so that, if the job is interrupted, no stale document can reach the empty silver table.
    """
    for layer_tables in (
        (warehouse.bronze, warehouse.seen_files, warehouse.quarantined_files),
        (warehouse.silver, warehouse.unreadable_values, warehouse.keyless_rows),
    ):
        with publishing(layer_tables[0]) as batch:
            batch.progress.clear()
            for table in layer_tables:
                batch.truncate(table)


def count_catalog_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count and last write time per ``layer`` and ``day``, as currently visible to SQL queries."""
    counts = warehouse.spark.sql(
        f"""SELECT 'bronze' AS layer, date(load_ts) AS day, count(*) AS row_count, max(load_ts) AS last_written
        FROM {warehouse.bronze.name} GROUP BY day
        UNION ALL
        SELECT 'silver', date, count(*), max(updated_at) FROM {warehouse.silver.name} GROUP BY date"""
    )
    return materialize(counts, "counts")


def describe_catalog(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of the bronze and silver catalog tables, with the table's row count.

    Positions follow the declared schema, whereas Spark's ``SELECT *`` moves partition columns to the end.
    """

    def describe_layer(layer: str) -> DataFrame:
        table = getattr(warehouse, layer).widened()
        df = warehouse.spark.table(table.name).select(table.schema.names)
        fields = [
            F.struct(
                F.lit(position).alias("position"),
                F.lit(name).alias("column_name"),
                F.lit(dtype).alias("data_type"),
            )
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        ]
        count_df = df.agg(F.count("*").alias("row_count"))
        return count_df.select(
            F.lit(layer).alias("layer"), F.inline(F.array(*fields)), "row_count"
        )

    return describe_layer("bronze").union(describe_layer("silver"))


def check_silver_schema(bronze: DataFrame) -> None:
    """Raise ``TypeError`` unless flattening ``bronze`` produces exactly the silver schema. No rows are read."""
    actual_schema = (
        flatten(bronze)
        .withColumn("updated_at", F.localtimestamp())
        .schema.simpleString()
    )
    if actual_schema != SILVER.simpleString():
        raise TypeError(
            f"flattening gives {actual_schema}, but silver is {SILVER.simpleString()}"
        )
