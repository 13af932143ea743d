"""Read input tables for reporting jobs from a data directory or a loaded warehouse."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.schemas import STORED_SCHEMAS
from matchlake.sources.tables import read_table_or_empty, read_tables
from matchlake.warehouse.schema import STORED_TABLE_NAMES
from matchlake.warehouse.store import Warehouse

_STAR_NAMES_BY_STORED_NAME = {
    stored_name: star_name for star_name, stored_name in STORED_TABLE_NAMES.items()
}


def read_history(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read stored tables, or their star schema equivalents if ``data_dir`` is a warehouse root."""
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.exists():
        return read_tables(spark, data_dir, *table_names)
    return [
        warehouse.read(_STAR_NAMES_BY_STORED_NAME[name]).select(*STORED_SCHEMAS[name])
        for name in table_names
    ]


def read_current_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table_name: str
) -> DataFrame:
    """Read a stored table from the warehouse, or from ``data_dir`` before the first load."""
    if warehouse_dir and Warehouse(spark, warehouse_dir).is_started():
        return read_history(spark, warehouse_dir, table_name)[0]
    return read_table_or_empty(spark, data_dir, table_name)
