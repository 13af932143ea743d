"""Materialize DataFrames for reuse as scratch tables that survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from matchlake.sources.storage import Location, generate_scratch_path

# Maximum size of a broadcast lookup table.
BROADCAST_BYTES = 64 * 2**20

# Location of each DataFrame returned by ``materialize``. Only these paths are ever deleted.
_scratch_tables: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_step_scratch_locations: ContextVar[list[Location]] = ContextVar("made_in_step")


def write_measured(
    rows: DataFrame, path: str, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write rows to a new path; return them read back, with the metrics observed on write."""
    observation = Observation()
    metric_cols = [F.expr(f"{expr} AS {name}") for name, expr in measures.items()]
    (rows.observe(observation, *metric_cols) if metric_cols else rows).write.parquet(
        path
    )
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df, observation.get if metric_cols else {}


def materialize_with_metrics(
    rows: DataFrame, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute the SQL aggregates in ``measures`` in the same pass."""
    path = generate_scratch_path(rows.sparkSession, "table")
    materialized, metrics = write_measured(rows, path, **measures)
    _scratch_tables[materialized] = Location(rows.sparkSession, path)
    _scratch_tables[materialized].remove_at_exit()
    _step_scratch_locations.get([]).append(_scratch_tables[materialized])
    return materialized, metrics


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and return them with the row count."""
    materialized, metrics = materialize_with_metrics(rows, rows_written="count(*)")
    return materialized, metrics["rows_written"]


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage by writing the rows as a table in the shared checkpoint directory.

    Unlike a checkpoint, a table gives the planner an accurate size and supports column pruning.
    It persists until it is released or the application exits.
    """
    return materialize_with_metrics(rows)[0]


def release_materialized(*tables: DataFrame) -> None:
    """Delete materialized tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if location := _scratch_tables.pop(table, None):
            location.remove()


@contextmanager
def scratch_step() -> Iterator[None]:
    """Release all tables materialized in the context on exit. Results must be written elsewhere."""
    locations: list[Location] = []
    token = _step_scratch_locations.set(locations)
    try:
        yield
    finally:
        _step_scratch_locations.reset(token)
        for location in locations:
            location.remove()


def _memory_size_expr(rows: DataFrame) -> str:
    """Build a SQL aggregate estimating in-memory bytes for numbers, strings and numeric arrays."""
    size_exprs = [f"{8 * (2 + rows.schema.simpleString().count(':'))}L"]
    for name, data_type in rows.dtypes:
        if data_type in ("string", "binary"):
            size_exprs.append(f"ifnull(octet_length({name}), 0)")
        elif data_type.startswith("array"):
            size_exprs.append(f"8 * ifnull(array_size({name}), 0)")
    return f"ifnull(sum({' + '.join(size_exprs)}), 0)"


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a materialized table to check whether it is small enough to broadcast."""
    return df.selectExpr(_memory_size_expr(df)).first()[0] <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is small enough.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    materialized, metrics = materialize_with_metrics(
        lookup, size=_memory_size_expr(lookup)
    )
    if metrics["size"] > BROADCAST_BYTES:
        return materialized
    broadcast_df = F.broadcast(materialized)
    _scratch_tables[broadcast_df] = _scratch_tables.pop(materialized)
    return broadcast_df


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    A broadcast collects the whole table on the driver, and in a loop it does so every iteration.
    """
    return df.hint("merge")
