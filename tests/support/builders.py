"""Builders for small input tables from Python values. Columns omitted from a row are null."""

import json
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from matchlake.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write one Parquet file with the declared schema of ``table_name``."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_SCHEMAS[table_name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict] | None) -> str:
    """Write the input tables to ``data_dir``. Omitted tables are empty; None skips the table."""
    for name in INPUT_SCHEMAS:
        if (rows := tables.get(name, [])) is not None:
            write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_payload(fetch_id: int, body: Any, batch_id: int = 1, team_id: int = 1) -> dict:
    """Build a landing row fetched ``fetch_id`` hours into July 2024. Strings and None skip JSON encoding."""
    return {
        "fetch_id": fetch_id,
        "batch_id": batch_id,
        "fetched_at": datetime(2024, 7, 1) + timedelta(hours=fetch_id),
        "team_id": team_id,
        "raw_json": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_payloads(*bodies: Any) -> list[dict]:
    """Build one batch of landing rows, with fetch ids starting at 1."""
    return [make_payload(fetch_id, body) for fetch_id, body in enumerate(bodies, 1)]


def make_player_entry(
    account_id: int | None, slot: int | None = 0, hero_id: int | None = 1, **fields
) -> dict:
    """Build a player entry for a match document."""
    return {"account_id": account_id, "player_slot": slot, "hero_id": hero_id, **fields}


def match(match_id: int, *players: dict | None, **fields) -> dict:
    """Build a match document in which team 1 beats team 2, unless overridden by ``fields``."""
    team_fields = {"radiant_team_id": 1, "dire_team_id": 2, "radiant_win": True}
    return {
        "match_id": match_id,
        "start_time": match_id,
        **team_fields,
        "players": players,
        **fields,
    }
