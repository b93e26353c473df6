"""Publish the dashboard's datasets."""

from functools import partial

from pyspark.sql import DataFrame

from skyledger.operators.date_ranges import ALL_DATES, DateRange
from skyledger.reports import dashboard
from skyledger.session import run_concurrently
from skyledger.sources.publishing import read_progress, publishing
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse


def refresh_dashboard(
    silver_df: DataFrame, warehouse: Warehouse, date_range: DateRange = ALL_DATES
) -> dict[str, DataFrame]:
    """Write the datasets for ``date_range`` to the ``dashboard`` namespace and return them keyed by name.

    A DataFrame's file list is fixed when it is created, so all datasets use the same snapshot of silver. They
    are published in one batch. Sorted datasets retain their order when their files are read in filename order.
    """
    datasets = _compute_datasets(silver_df, date_range)
    tables = _get_dataset_tables(warehouse, datasets)
    with publishing(tables["overview"]) as batch:

        def write_dataset(name: str) -> None:
            batch.progress[name] = batch.replace(tables[name], datasets[name])["rows"]

        run_concurrently(
            warehouse.spark, *(partial(write_dataset, name) for name in datasets)
        )
    return _read_datasets(tables)


def read_dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the datasets from the latest refresh, keyed by name."""
    return _read_datasets(
        _get_dataset_tables(
            warehouse, _compute_datasets(warehouse.silver.read([]), ALL_DATES)
        )
    )


def _compute_datasets(
    silver_df: DataFrame, date_range: DateRange
) -> dict[str, DataFrame]:
    return {
        "extract": dashboard.extract(silver_df, date_range),
        "sun_cycle": dashboard.sun_cycle(silver_df, date_range),
        "map_points": dashboard.map_points(silver_df, date_range),
        "overview": dashboard.with_labels(
            dashboard.range_overview(silver_df, date_range)
        ),
    }


def _get_dataset_tables(
    warehouse: Warehouse, datasets: dict[str, DataFrame]
) -> dict[str, Table]:
    return {
        name: warehouse.table(f"dashboard.{name}", df.schema)
        for name, df in datasets.items()
    }


def _read_datasets(tables: dict[str, Table]) -> dict[str, DataFrame]:
    """Read the stored datasets and derive ``hourly_series`` and ``headline`` without rescanning silver.

    Spark does not guarantee file scan order, so sorted datasets are re-sorted on read.
    """
    if not (row_counts := read_progress(tables["overview"])):
        raise FileNotFoundError(
            f"no dashboard was published at {tables['overview'].root}"
        )
    datasets = {name: table.read() for name, table in tables.items()}
    return datasets | {
        "extract": dashboard.extract(datasets["extract"]),
        "hourly_series": dashboard.hourly_series(datasets["extract"]),
        "sun_cycle": datasets["sun_cycle"].orderBy("date"),
        "headline": dashboard.headline(
            datasets["overview"], row_counts["sun_cycle"], row_counts["map_points"]
        ),
    }
