"""Load existing data into the warehouse tables and profile them."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame

from tripwright.plans.steps import log_report, run_concurrently
from tripwright.sources.datasets import load, get_table_path
from tripwright.sources.postgres import read_postgres_table
from tripwright.sources.warehouse import Warehouse

_INITIAL_LOAD = "initial-load"


def register_external_tables(
    warehouse: Warehouse, data_dir: str, names: Iterable[str] | None = None
) -> Warehouse:
    """Create missing main tables backed by a dataset's files, without copying or ever modifying those files."""
    for name in warehouse.main_tables if names is None else names:
        warehouse.main_tables[name].create(adopt=get_table_path(data_dir, name))
    return warehouse.create_missing()


def load_tables(
    warehouse: Warehouse, data_dir: str, names: Iterable[str] | None = None
) -> dict[str, int]:
    """Copy main tables unchanged from a dataset and return the loaded row counts. Each table is loaded only once."""
    spark = warehouse.spark
    tables = warehouse.main_tables
    names = list(tables if names is None else names)
    load_steps = [
        partial(tables[name].append, load(spark, data_dir, name), _INITIAL_LOAD)
        for name in names
    ]
    return log_report(
        dict(zip(names, run_concurrently(spark, *load_steps), strict=True))
    )


def import_from_postgres(
    warehouse: Warehouse, url: str, source_table: str, name: str
) -> int:
    """Copy a Postgres table into the main table ``name`` and return the row count. Each table is loaded only once."""
    table = warehouse.main_tables[name]
    return table.append(
        read_postgres_table(warehouse.spark, url, source_table, table.spec.schema),
        _INITIAL_LOAD,
    )


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each main table, with its position, the table's row count and its null count."""
    profiles = []
    for name, table in warehouse.main_tables.items():
        df = table.read()
        stats_sql = ", ".join(
            f"struct('{column}' AS column_name, {position} AS position, count(*) AS row_count,"
            f" count_if({column} IS NULL) AS null_count)"
            for position, column in enumerate(df.columns, start=1)
        )
        column_stats = df.selectExpr(f"array({stats_sql}) AS columns")
        profiles.append(
            column_stats.selectExpr(f"'{name}' AS table_name", "inline(columns)")
        )
    return reduce(DataFrame.union, profiles)
