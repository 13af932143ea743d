"""Read-only data quality jobs for landed payloads and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import audits, integrity
from matchlake.operators.merge import union_all
from matchlake.plans.inputs import read_history, read_current_table
from matchlake.sources.layouts import MATCH, PLAYER, TEAM
from matchlake.sources.tables import read_table, read_tables
from matchlake.warehouse.schema import STORED_TABLE_NAMES


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact table row counts and the number of matches missing team or player facts."""
    fact_table_names = "match_history", "team_match_history", "player_match_history"
    return integrity.summarize_load(*read_history(spark, data_dir, *fact_table_names))


def pending_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored matches that have no team facts."""
    tables = read_history(spark, data_dir, "match_history", "team_match_history")
    return integrity.find_pending_matches(*tables)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IDs in the stored facts that have no parent row, for all six foreign keys."""
    tables = dict(
        zip(
            STORED_TABLE_NAMES,
            read_history(spark, data_dir, *STORED_TABLE_NAMES.values()),
        )
    )
    return integrity.find_orphans(tables).replace(
        STORED_TABLE_NAMES, subset=["child_table"]
    )


def reconcile_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the team facts whose gold, XP or assists differ from the sum of their player facts."""
    facts = read_history(spark, data_dir, "team_match_history", "player_match_history")
    return integrity.find_team_total_mismatches(*facts)


def invalid_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values in landed match, team and player documents that don't match their types."""
    return union_all(
        audits.find_invalid_values(
            read_table(spark, data_dir, f"{kind.name}_payloads"), kind
        )
        for kind in (MATCH, TEAM, PLAYER)
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in landed data that would violate the warehouse's primary keys."""
    payloads = read_tables(
        spark, data_dir, "match_payloads", "team_payloads", "player_payloads"
    )
    return audits.find_duplicate_keys(*payloads)


def roster_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed matches that lack five players per side with distinct heroes and accounts."""
    return audits.find_invalid_rosters(read_table(spark, data_dir, "match_payloads"))


def resent_match_conflicts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report conflicts between the retained version of a match and its duplicates."""
    match_history = read_current_table(spark, data_dir, warehouse_dir, "match_history")
    return audits.find_resend_conflicts(
        read_table(spark, data_dir, "match_payloads"), match_history
    )


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys of match documents per batch to detect schema drift."""
    return audits.profile_json_keys(read_table(spark, data_dir, "match_payloads"))


def late_arrival_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the late-arriving matches per batch that a strict high-water mark would skip."""
    match_history = read_current_table(spark, data_dir, warehouse_dir, "match_history")
    return audits.find_late_arrivals(
        read_table(spark, data_dir, "match_payloads"), match_history
    )
