"""Readers for the input tables, which always apply the declared schema."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.schemas import INPUT_SCHEMAS, LANDING_SCHEMAS, ColumnTypes, to_ddl
from matchlake.sources.json_lines import find_jsonl_dir, read_jsonl_payloads
from matchlake.sources.storage import Location

# Below the first threshold, parsing payloads is cheaper than shuffling them. Below the second,
# shuffling them is cheaper than checking how they are partitioned.
_TINY_TABLE_BYTES = 2**19
_SMALL_TABLE_BYTES = 2**25

# Landing tables with at least this many files are never repartitioned.
_FILE_COUNT_THRESHOLD = 64


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without repartitioning. Landing tables use ``NAME.jsonl`` if present."""
    if jsonl_dir := find_jsonl_dir(spark, data_dir, name):
        return read_jsonl_payloads(spark.read, jsonl_dir, name)
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def _should_repartition(df: DataFrame, num_cores: int) -> bool:
    files = df.inputFiles()
    if len(files) >= min(num_cores, _FILE_COUNT_THRESHOLD):
        return False
    total_bytes = sum(Location(df.sparkSession, unquote(file)).size() for file in files)
    if total_bytes < _SMALL_TABLE_BYTES:
        return total_bytes > _TINY_TABLE_BYTES
    # A large file's splits depend on its row groups; counting rows reads only the Parquet footer.
    return df.groupBy(F.spark_partition_id()).count().count() * 2 <= num_cores


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning landing tables that have too little parallelism.

    Parsing JSON costs far more than reading it, so payloads are repartitioned evenly when their
    file layout would leave most cores idle. Landing tables with many files are not shuffled.
    """
    df = scan_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if name in LANDING_SCHEMAS and _should_repartition(df, num_cores):
        return df.repartition(num_cores)
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty one if it doesn't exist yet. Other read errors propagate."""
    if Location(spark, table_path(data_dir, name)).exists():
        return read_table(spark, data_dir, name)
    return empty_table(spark, INPUT_SCHEMAS[name])


def empty_table(spark: SparkSession, schema: ColumnTypes) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_cols = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {null_cols} WHERE false")
