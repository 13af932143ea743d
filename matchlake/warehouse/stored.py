"""Read the stored tables of a data directory as star schema tables."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators.dimensions import with_team_statistics
from matchlake.operators.facts import with_player_metrics, with_team_metrics
from matchlake.sources.tables import read_table, read_table_or_empty
from matchlake.warehouse.schema import STORED_TABLE_NAMES


def with_computed_columns(
    table_name: str, stored_df: DataFrame, data_dir: str
) -> DataFrame:
    """Add the derived columns of a star table that its stored table omits."""
    if table_name == "fact_player_match_stats":
        return with_player_metrics(stored_df)
    if table_name == "fact_team_match_stats":
        return with_team_metrics(stored_df)
    if table_name == "dim_teams":
        team_facts = read_table_or_empty(
            stored_df.sparkSession, data_dir, "team_match_history"
        )
        return with_team_statistics(stored_df, team_facts)
    return stored_df


def read_stored_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the six star tables directly from ``data_dir``, keyed by table name."""
    return {
        name: with_computed_columns(
            name, read_table(spark, data_dir, stored_name), data_dir
        )
        for name, stored_name in STORED_TABLE_NAMES.items()
    }
