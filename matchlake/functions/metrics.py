"""Game predicates and metrics, expressed over the columns of the fact tables.

The two predicates return SQL strings so they also work inside a lambda over a player array.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.rounding import percentage, round_scaled_ratio
from matchlake.schemas import ITEM_SLOTS

# Conventions of the match documents: the placeholder account id for a player with a private
# profile, and the lowest player slot on the dire side.
ANONYMOUS_ACCOUNT_ID = 4_294_967_295
FIRST_DIRE_SLOT = 128

# Match documents don't report a side's gold spent, so estimate it as this share of gold earned.
GOLD_SPENT_SHARE = "0.85"


def is_identified(account_id: str = "account_id") -> str:
    """Return a SQL predicate that checks for a real, non-anonymous account; null for a null id."""
    return f"({account_id} > 0 AND {account_id} != {ANONYMOUS_ACCOUNT_ID})"


def is_on_side(side: str, player_slot: str = "player_slot") -> str:
    """Return a SQL predicate that checks whether a slot is on ``side`` (``radiant`` or ``dire``).

    The predicate is null for a null slot.
    """
    return f"({player_slot} {'<' if side == 'radiant' else '>='} {FIRST_DIRE_SLOT})"


def kda_hundredths() -> Column:
    """Return (kills + assists) / deaths in integer hundredths, treating 0 deaths as 1."""
    return round_scaled_ratio(
        "bigint(kills) + assists", "if(deaths = 0, 1, deaths)", 100
    )


def player_kda() -> Column:
    """Return a player's KDA to two decimal places; null if kills, deaths or assists is null."""
    return kda_hundredths() / 100


def mean_kda(total_hundredths: str, num_games: str) -> Column:
    """Return the mean per-game KDA to two decimal places, given the sum of KDAs in hundredths."""
    return round_scaled_ratio(total_hundredths, num_games) / 100


def objective_kills() -> Column:
    """Return the sum of tower, ancient and Roshan kills, treating nulls as 0."""
    return F.expr(
        "ifnull(tower_kills, 0L) + ifnull(ancient_kills, 0L) + ifnull(roshan_kills, 0L)"
    )


def estimated_gold_spent() -> Column:
    """Estimate a side's gold spent, using decimal arithmetic and rounding down."""
    return F.expr(f"bigint(floor(gold_earned * {GOLD_SPENT_SHARE}))")


def per_minute(total: str) -> Column:
    """Convert a per-match total to a per-minute rate; null if ``duration`` is 0."""
    return F.expr(f"try_divide(60D * {total}, duration)")


def held_items() -> Column:
    """Return the distinct item codes in a player's six slots, in slot order."""
    slots = ", ".join(f"greatest({slot}, 0)" for slot in ITEM_SLOTS)
    return F.expr(f"array_distinct(array_remove(array({slots}), 0))")


def count_wins() -> Column:
    """Aggregate: count the wins. A null ``win_flag`` is neither a win nor a loss."""
    return F.expr("count_if(win_flag)")


def count_losses() -> Column:
    """Aggregate: count the losses."""
    return F.expr("count_if(NOT win_flag)")


def win_percentage() -> Column:
    """Aggregate: compute wins as a percentage of all rows, including those with a null result."""
    return percentage("count_if(win_flag)", "count(*)")
