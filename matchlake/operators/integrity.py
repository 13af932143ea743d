"""Primary and foreign key constraints for the star schema, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.keys import with_exists_flag, semi_join, anti_join
from matchlake.operators.merge import union_all

Tables = Mapping[str, DataFrame]

PRIMARY_KEYS = {
    "dim_players": ["account_id"],
    "dim_heroes": ["hero_id"],
    "dim_teams": ["team_id"],
    "fact_matches": ["match_id"],
    "fact_team_match_stats": ["match_id", "team_id"],
    "fact_player_match_stats": ["match_id", "account_id"],
}

# The parent table referenced by each id column.
PARENT_TABLES = {
    "match_id": "fact_matches",
    "account_id": "dim_players",
    "team_id": "dim_teams",
    "hero_id": "dim_heroes",
}


class ForeignKey(NamedTuple):
    """A foreign key: ON DELETE CASCADE if ``cascades`` is true, otherwise ON DELETE SET NULL."""

    child: str
    column: str
    cascades: bool


FOREIGN_KEYS = [
    ForeignKey("fact_team_match_stats", "match_id", cascades=True),
    ForeignKey("fact_team_match_stats", "team_id", cascades=True),
    ForeignKey("fact_player_match_stats", "match_id", cascades=True),
    ForeignKey("fact_player_match_stats", "account_id", cascades=True),
    ForeignKey("fact_player_match_stats", "hero_id", cascades=False),
    ForeignKey("fact_player_match_stats", "team_id", cascades=False),
]


class IntegrityError(RuntimeError):
    """Raised when a primary or foreign key constraint is violated."""


def find_primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their row count in ``copies``."""
    conditions = ["copies > 1", *(f"{key} IS NULL" for key in keys)]
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .filter(" OR ".join(conditions))
    )


def _find_orphans_for_key(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    child, column, _ = foreign_key
    id_counts = tables[child].filter(f"{column} IS NOT NULL").groupBy(column).count()
    return anti_join(id_counts, tables[PARENT_TABLES[column]], column).selectExpr(
        f"'{child}' AS child_table",
        f"'{column}' AS child_column",
        f"{column} AS missing_id",
        "count AS child_rows",
    )


def find_orphans(tables: Tables) -> DataFrame:
    """Return non-null foreign key values with no parent row, aggregating before the join."""
    return union_all(_find_orphans_for_key(tables, fk) for fk in FOREIGN_KEYS)


def validate_integrity(tables: Tables) -> None:
    """Raise ``IntegrityError`` listing any violated primary or foreign key constraints."""
    pk_violations = [
        find_primary_key_violations(tables[name], keys).select(
            F.lit(f"key of {name}").alias("constraint")
        )
        for name, keys in PRIMARY_KEYS.items()
    ]
    fk_name = F.concat_ws(".", "child_table", "child_column").alias("constraint")
    counts = (
        union_all([*pk_violations, find_orphans(tables).select(fk_name)])
        .groupBy("constraint")
        .count()
    )
    if violations := dict(counts.collect()):
        raise IntegrityError(f"Offending ids per constraint: {violations}")


def resolve_delete_ids(requests: DataFrame, tables: Tables, column: str) -> DataFrame:
    """Return the distinct requested ids that exist in the parent table, ignoring unknown ids."""
    requested_ids = requests.select(column).distinct()
    return semi_join(
        tables[PARENT_TABLES[column]].select(column), requested_ids, column
    )


def nullify_foreign_key(
    df: DataFrame, deleted_ids: DataFrame, column: str
) -> DataFrame:
    """Set deleted ids to null and flag the affected rows in a column such as ``hero_cleared``."""
    flag_col = column.replace("_id", "_cleared")
    flagged = with_exists_flag(df, deleted_ids, column, flag_col)
    return flagged.withColumn(column, F.when(~F.col(flag_col), F.col(column)))


def cascade_deletes(table_name: str, df: DataFrame, deleted_ids: Tables) -> DataFrame:
    """Apply deletes to a star schema table, given ``deleted_ids`` keyed by id column.

    Returns the remaining rows with a ``cleared`` flag for those that had a foreign key set to null.
    """
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.child == table_name]
    cascade_cols = [fk.column for fk in foreign_keys if fk.cascades]
    remaining = df
    for column in cascade_cols or PRIMARY_KEYS[table_name]:
        remaining = anti_join(remaining, deleted_ids[column], column)
    for fk in foreign_keys:
        if not fk.cascades:
            remaining = nullify_foreign_key(
                remaining, deleted_ids[fk.column], fk.column
            )
    flag_cols = [column for column in remaining.columns if column not in df.columns]
    is_cleared = F.array_max(F.array(F.lit(False), *flag_cols))
    return remaining.select(*df.columns, is_cleared.alias("cleared"))


def find_pending_matches(matches: DataFrame, team_facts: DataFrame) -> DataFrame:
    """Return matches with no team facts. A match with a row for only one side is not pending."""
    return anti_join(matches, team_facts.select("match_id").distinct(), "match_id")


def audit_match_references(
    reloaded: DataFrame,
    previous: DataFrame,
    team_facts: DataFrame,
    player_facts: DataFrame,
) -> DataFrame:
    """Return fact row counts and the post-reload status of every match id in any input table.

    Ids in the reloaded table are ``reloaded``, ``mended`` (their facts were orphaned) or ``added``.
    All others are ``dropped`` (no facts reference them), ``new_orphan`` or ``old_orphan``.
    """
    sources = {
        "now": reloaded,
        "before": previous,
        "team_rows": team_facts,
        "player_rows": player_facts,
    }
    tagged = union_all(
        df.selectExpr("match_id", f"1 AS {name}") for name, df in sources.items()
    )
    counts = tagged.groupBy("match_id").agg(
        *[F.count(name).alias(name) for name in sources]
    )
    status_expr = """CASE
        WHEN now > 0 AND before > 0 THEN 'reloaded'
        WHEN now > 0 THEN if(team_rows + player_rows > 0, 'mended', 'added')
        WHEN team_rows + player_rows = 0 THEN 'dropped'
        ELSE if(before > 0, 'new_orphan', 'old_orphan')
    END AS status"""
    pending_expr = "now > 0 AND team_rows = 0 AS pending"
    return counts.selectExpr(
        "match_id", status_expr, "team_rows", "player_rows", pending_expr
    )


def summarize_load(
    matches: DataFrame, team_facts: DataFrame, player_facts: DataFrame
) -> DataFrame:
    """Return one row with fact table sizes, counts of incomplete matches and the high-water mark."""
    has_team = (F.greatest("radiant_team_id", "dire_team_id") > 0).alias("has_team")
    count_cols = ["match_rows", "team_rows", "player_rows"]
    per_match = (
        union_all(
            [
                matches.select(
                    "match_id", F.lit(1).alias("match_rows"), "start_time", has_team
                ),
                team_facts.select("match_id", F.lit(1).alias("team_rows")),
                player_facts.select("match_id", F.lit(1).alias("player_rows")),
            ]
        )
        .groupBy("match_id")
        .agg(
            *[F.count(name).alias(name) for name in count_cols],
            F.max("start_time").alias("start_time"),
            F.max("has_team").alias("has_team"),
        )
    )
    is_stored = F.col("match_rows") > 0
    is_pending = is_stored & (F.col("team_rows") == 0)
    return per_match.agg(
        *[F.sum(name).alias(name) for name in count_cols],
        F.count_if(is_pending).alias("pending_matches"),
        F.count_if(is_pending & F.col("has_team")).alias("loadable_matches"),
        F.count_if(is_stored & (F.col("player_rows") == 0)).alias("playerless_matches"),
        F.max("start_time").alias("high_water_mark"),
    ).fillna(0)


def find_team_total_mismatches(
    team_facts: DataFrame, player_facts: DataFrame
) -> DataFrame:
    """Return team facts whose totals differ from the sum of their player facts.

    Status ``short`` is caused by anonymous players. ``excess`` means the player sum exceeds the
    team total, so the two tables were loaded from different versions of the match.
    """
    comparisons = {
        "gold_gap": ("gold_earned", "total_gold"),
        "xp_gap": ("xp_earned", "total_xp"),
        "assists_gap": ("total_assists", "assists"),
    }
    player_totals = player_facts.groupBy("match_id", "team_id").agg(
        F.count("*").alias("player_rows"),
        *[
            F.sum(player_col).alias(player_col)
            for _, player_col in comparisons.values()
        ],
    )
    diffs = team_facts.join(player_totals, ["match_id", "team_id"], "left").selectExpr(
        "match_id",
        "team_id",
        "ifnull(player_rows, 0) AS player_rows",
        *[
            f"ifnull({team_col}, 0) - ifnull({player_col}, 0) AS {diff_col}"
            for diff_col, (team_col, player_col) in comparisons.items()
        ],
    )
    has_excess = F.least(*comparisons) < 0
    status = F.when(F.col("player_rows") == 0, "no_players").when(has_excess, "excess")
    mismatches = diffs.filter(has_excess | (F.greatest(*comparisons) > 0))
    return mismatches.withColumn("status", status.otherwise("short"))
