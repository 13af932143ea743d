"""Match listings: one JSON array of ``match_id`` and ``start_time`` per team and fetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.strict_json import parse_object_array
from matchlake.operators.keys import first_per_key, latest_per_key
from matchlake.sources.documents import ARRIVAL_ORDER
from matchlake.sources.layouts import BIGINT, EPOCH

# Maximum number of entries that an incremental run reads from each listing.
HISTORY_DEPTH = 100

_ENTRIES_EXPR = parse_object_array(
    "raw_json", "struct<match_id: string, start_time: string>"
)


def _explode_entries(
    listings: DataFrame, entries_expr: str, *passthrough_cols: str
) -> DataFrame:
    return listings.selectExpr(
        *passthrough_cols, f"posexplode({entries_expr}) AS (offset, entry)"
    ).selectExpr(
        *passthrough_cols,
        f"{BIGINT.convert('entry.match_id')} AS match_id",
        "offset + 1 AS list_position",
        f"{EPOCH.convert('entry.start_time')} AS start_time",
    )


def parse_all_listed_matches(payloads: DataFrame) -> DataFrame:
    """Return all listing entries with a match id, at any depth. Invalid start times become null."""
    return _explode_entries(payloads, _ENTRIES_EXPR, "team_id", "fetched_at").dropna(
        subset="match_id"
    )


def parse_latest_listings(payloads: DataFrame, depth: int = HISTORY_DEPTH) -> DataFrame:
    """Return the valid entries among the first ``depth`` of each team's latest well-formed listing.

    The limit applies in source order, before incomplete and duplicate entries are dropped, and
    ``list_position`` is the original position. If a fetch failed, the previous listing is used.
    """
    # The generator blocks predicate pushdown, which would parse the JSON twice.
    entries = F.explode(F.array(F.slice(F.expr(_ENTRIES_EXPR), 1, depth))).alias(
        "entries"
    )
    listings = payloads.select("team_id", *ARRIVAL_ORDER, entries).dropna(
        subset="entries"
    )
    latest_listings = latest_per_key(listings, ["team_id"], ARRIVAL_ORDER)
    complete_entries = _explode_entries(latest_listings, "entries", "team_id").dropna()
    return first_per_key(complete_entries, ["team_id", "match_id"], ["list_position"])
