"""Streaming jobs that track the latest player profiles and delivery status of listed matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.dimensions import player_rows
from matchlake.operators.keys import prefilter_history, anti_join
from matchlake.operators.merge import union_all
from matchlake.schemas import columns
from matchlake.sources.documents import ARRIVAL_ORDER, parse_documents
from matchlake.sources.layouts import MATCH, PLAYER
from matchlake.sources.listings import parse_all_listed_matches
from matchlake.streaming.increments import (
    aggregate_incrementally,
    append_summary,
    run_available_increments,
)
from matchlake.warehouse.store import Warehouse

# A listed match is on time if its document lands within this many hours.
DELIVERY_SLA_HOURS = 24

PROFILE_VERSIONS_SCHEMA = columns(
    """account_id bigint, batch_id bigint, landed_as string, fetch_id bigint, player_name string,
    country_code string, is_pro boolean"""
)
LATEST_PROFILES_SCHEMA = PROFILE_VERSIONS_SCHEMA | columns("fetches bigint")


def stream_profiles(payloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Maintain each account's latest valid profile in ``latest_profiles``, in any arrival order.

    Each micro-batch appends one row per changed account. An account's rows are merged on read and
    compacted periodically. ``profile_versions`` stores every distinct fetch, so redelivered
    fetches are not counted twice.
    """
    warehouse.declare(
        {
            "profile_versions": PROFILE_VERSIONS_SCHEMA,
            "latest_profiles": LATEST_PROFILES_SCHEMA,
        }
    )
    fields = ", ".join(
        column for column in PROFILE_VERSIONS_SCHEMA if column != "account_id"
    )
    latest_expr = (
        f"max_by(struct({fields}), struct({', '.join(ARRIVAL_ORDER)})) AS latest"
    )

    def merge_profiles(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("account_id").agg(
            F.expr(latest_expr), F.sum("fetches").alias("fetches")
        )
        return merged_df.select("account_id", "latest.*", "fetches")

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        profiles = player_rows(parse_documents(batch_df, PLAYER), *ARRIVAL_ORDER)
        existing_versions = prefilter_history(
            warehouse.read("profile_versions"), batch_df, "fetch_id"
        )
        new_versions = anti_join(
            profiles.select(*PROFILE_VERSIONS_SCHEMA).distinct(),
            existing_versions,
            "fetch_id",
        )
        new_versions = warehouse.append("profile_versions", new_versions)
        changes = merge_profiles(new_versions.withColumn("fetches", F.lit(1)))
        append_summary(
            warehouse, "latest_profiles", changes, merge_profiles, micro_batch_id
        )

    run_available_increments(payloads, warehouse, "latest_profiles", process_batch)
    return merge_profiles(warehouse.read("latest_profiles"))


def _aggregate_first_seen_times(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("match_id").agg(
        F.min("listed_at").alias("listed_at"), F.min("landed_at").alias("landed_at")
    )


def stream_fulfilment(
    listing_payloads: DataFrame,
    match_payloads: DataFrame,
    warehouse: Warehouse,
    stored_matches: DataFrame,
) -> DataFrame:
    """Classify each listed match that isn't already stored as on time, late or missing.

    A stream-stream outer join requires a watermark, which drops late data. Unioning the streams
    and taking each match's earliest timestamp on each side joins them without one.
    """
    listed_matches = parse_all_listed_matches(listing_payloads).select(
        "match_id", "fetched_at"
    )
    landed_matches = parse_documents(match_payloads, MATCH).select(
        "match_id", "fetched_at"
    )
    sightings = union_all(
        [
            listed_matches.toDF("match_id", "listed_at"),
            landed_matches.toDF("match_id", "landed_at"),
        ]
    )
    first_seen = aggregate_incrementally(
        sightings,
        warehouse,
        "match_sightings",
        _aggregate_first_seen_times,
        _aggregate_first_seen_times,
    )
    deadline = F.timestamp_add("HOUR", F.lit(DELIVERY_SLA_HOURS), "listed_at")
    status = F.when(F.isnull("landed_at"), "missing").when(
        F.col("landed_at") > deadline, "late"
    )
    expected_matches = anti_join(
        first_seen.dropna(subset="listed_at"), stored_matches, "match_id"
    )
    return expected_matches.withColumn("status", status.otherwise("on_time"))
