"""Quarantine invalid payloads and rows with a rejection reason instead of failing the load."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.keys import anti_join
from matchlake.operators.reuse import materialize
from matchlake.sources.documents import (
    DEDUP_KEY,
    parse_and_validate,
    deduplicate_classified,
    classify_payloads,
)
from matchlake.sources.layouts import DocumentKind
from matchlake.warehouse.store import Warehouse

REJECTED_ROW_KEY = ["fetch_id", "table_name", "list_position"]


class RejectedPayloadError(ValueError):
    """Raised when a strict load encounters an invalid payload."""


def require_valid_payloads(payloads: DataFrame, kind: DocumentKind) -> None:
    """Raise ``RejectedPayloadError`` for the first invalid payload found, if any."""
    if (
        rejected := parse_and_validate(payloads, kind)
        .select("fetch_id", "reason")
        .dropna()
        .first()
    ):
        raise RejectedPayloadError(
            f"{kind.name} fetch {rejected.fetch_id}: {rejected.reason}"
        )


def rejected_payloads(warehouse: Warehouse, kind: DocumentKind) -> DataFrame:
    """Return the quarantined payloads of one kind, with their rejection reason and raw JSON."""
    return warehouse.read("rejected_payloads").filter(F.col("source") == kind.name)


def route_payloads(
    warehouse: Warehouse,
    classified: DataFrame,
    kind: DocumentKind,
    table_name: str,
    known_keys: DataFrame,
) -> None:
    """Append valid payloads to ``table_name`` and quarantine the rest, in a single write.

    Skips fetches that are already quarantined and valid payloads whose key is in the single-column
    DataFrame ``known_keys``.
    """
    quarantined = rejected_payloads(warehouse, kind).selectExpr("false", "fetch_id")
    existing = known_keys.selectExpr("true", "*").union(quarantined).toDF(*DEDUP_KEY)
    routes = {"true": table_name, "false": "rejected_payloads"}
    warehouse.append_routed(
        anti_join(classified, existing, *DEDUP_KEY), "is_valid", routes
    )


def filter_valid_documents(
    warehouse: Warehouse,
    payloads: DataFrame,
    kind: DocumentKind,
    ignore: Iterable[str] = (),
) -> DataFrame:
    """Quarantine invalid payloads and return the first valid document per key, without staging it.

    The result excludes ``raw_json`` and the columns in ``ignore``.
    """
    rejected_json = F.when(~F.col("is_valid"), F.col("raw_json"))
    pruned = (
        classify_payloads(payloads, kind)
        .withColumn("raw_json", rejected_json)
        .drop(*ignore)
    )
    deduplicated = materialize(deduplicate_classified(pruned))
    rejected = deduplicated.filter(~F.col("is_valid")).drop(*kind.columns, *DEDUP_KEY)
    newly_rejected = anti_join(rejected, rejected_payloads(warehouse, kind), "fetch_id")
    warehouse.append("rejected_payloads", newly_rejected)
    return deduplicated.filter("is_valid").drop(
        "raw_json", "reason", "source", *DEDUP_KEY
    )


def quarantine_rows(
    warehouse: Warehouse, table_name: str, candidates: DataFrame
) -> None:
    """Append candidates with a ``reason`` to ``rejected_rows`` as JSON, unless already present."""
    rejected = candidates.filter("reason IS NOT NULL").selectExpr(
        f"'{table_name}' AS table_name",
        "fetch_id",
        "list_position",
        "reason",
        "to_json(struct(* EXCEPT (fetch_id, list_position, reason))) AS row_json",
    )
    newly_rejected = anti_join(
        rejected, warehouse.read("rejected_rows"), *REJECTED_ROW_KEY
    )
    warehouse.append("rejected_rows", newly_rejected.hint("rebalance"))
