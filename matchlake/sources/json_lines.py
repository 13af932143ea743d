"""Reader for payloads landed as JSON Lines files, with one response body per line."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from matchlake.functions.times import epoch_to_timestamp
from matchlake.schemas import LANDING_SCHEMAS
from matchlake.sources.storage import Location


def find_jsonl_dir(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Return the ``TABLE.jsonl`` directory of a landing table, or None if there isn't one."""
    jsonl_dir = f"{data_dir}/{table}.jsonl"
    return (
        jsonl_dir
        if table in LANDING_SCHEMAS and Location(spark, jsonl_dir).exists()
        else None
    )


def read_jsonl_payloads(
    reader: DataFrameReader | DataStreamReader, path: str, table: str
) -> DataFrame:
    """Read a JSON Lines directory as the landing table ``table``, leaving each line unchanged.

    The batch and team come from the ``batch_id=N/`` and ``team_id=N/`` partition directories. Only
    listings need the team, and the batch defaults to 0. Lines have no request sequence number, so
    within a batch they are ordered by file modification time, then path. ``fetch_id`` is a hash
    that identifies duplicates within a file and orders the file's lines deterministically.
    """
    partition_cols = {
        name: F.regexp_extract(
            "_metadata.file_path", f"/{name}=(-?[0-9]+)/", 1
        ).try_cast("bigint")
        for name in ("batch_id", "team_id")
    }
    modified_at = F.col("_metadata.file_modification_time")
    file_path = F.col("_metadata.file_path")
    metadata_cols = {
        "fetched_at": epoch_to_timestamp(F.unix_seconds(modified_at)),
        "landed_as": F.concat(F.lpad(F.unix_millis(modified_at), 15, "0"), file_path),
    }
    return (
        reader.schema("raw_json string")
        .text(path, recursiveFileLookup=True)
        .withColumns(partition_cols | metadata_cols)
        .fillna({"batch_id": 0})
        .withColumn("fetch_id", F.xxhash64(file_path, "raw_json"))
        .select(*LANDING_SCHEMAS[table])
    )
