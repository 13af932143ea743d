"""Layouts (JSON schemas) of match, team and player documents.

A layout maps each key to a ``ScalarType``, a nested object's layout, or a one-element list for an
array. Missing keys and JSON nulls are read as null, unknown keys are ignored, and integers and
booleans may be quoted. Any other type mismatch makes the document invalid.
"""

from dataclasses import dataclass
from functools import reduce
from operator import getitem

from matchlake.functions.times import MAX_EPOCH
from matchlake.schemas import ITEM_SLOTS, ColumnTypes


@dataclass(frozen=True)
class ScalarType:
    """A leaf field's Spark type, optional regex (``spelling``) and SQL constraint (``limit``)."""

    data_type: str
    spelling: str | None = None
    limit: str | None = None

    def convert(self, string_expr: str) -> str:
        """Build SQL that casts a string expression to this type, yielding null if invalid."""
        cast_expr = f"try_cast({string_expr} AS {self.data_type})"
        if self.limit:
            cast_expr = f"if({self.limit.format(cast_expr)}, {cast_expr}, NULL)"
        if self.spelling:
            cast_expr = (
                rf"if({string_expr} RLIKE r'\A({self.spelling})\z', {cast_expr}, NULL)"
            )
        return cast_expr


TEXT = ScalarType("string")
INT = ScalarType("int", "-?[0-9]+")
BIGINT = ScalarType("bigint", "-?[0-9]+")
BOOLEAN = ScalarType("boolean", "true|false")
EPOCH = ScalarType("bigint", "-?[0-9]+", f"{{}} BETWEEN 0 AND {MAX_EPOCH}")
COUNTRY = ScalarType("string", limit="length({}) <= 2")

# An array of any element type; the parsed document keeps only its length.
COUNT_ONLY_ARRAY = [TEXT]

Layout = ScalarType | dict[str, "Layout"] | list["Layout"]


def to_spark_type(layout: Layout, as_text: bool = False) -> str:
    """Convert a layout to a Spark DDL type. With ``as_text``, all leaf fields are strings."""
    if isinstance(layout, ScalarType):
        return "string" if as_text else layout.data_type
    if isinstance(layout, list):
        return f"array<{to_spark_type(layout[0], as_text)}>"
    fields = ", ".join(
        f"{key}: {to_spark_type(field_layout, as_text)}"
        for key, field_layout in layout.items()
    )
    return f"struct<{fields}>"


@dataclass(frozen=True)
class DocumentKind:
    """A document type, defined by its name in reports, its key path and its layout."""

    name: str
    key_path: str
    layout: dict[str, Layout]

    @property
    def key(self) -> str:
        """The name of the key column."""
        return self.key_path.rpartition(".")[2]

    @property
    def columns(self) -> ColumnTypes:
        """The column types of a parsed document, taken from the object that contains the key."""
        parent_layout = reduce(getitem, self.key_path.split(".")[:-1], self.layout)
        return {
            name: "int" if layout is COUNT_ONLY_ARRAY else to_spark_type(layout)
            for name, layout in parent_layout.items()
        }


PLAYER_ENTRY_LAYOUT = {
    "account_id": BIGINT,
    "hero_id": BIGINT,
    "personaname": TEXT,
    "name": TEXT,
    "player_slot": INT,
    "kills": INT,
    "deaths": INT,
    "assists": INT,
    "total_gold": INT,
    "total_xp": INT,
    "tower_kills": INT,
    "ancient_kills": INT,
    "roshan_kills": INT,
    "hero_damage": INT,
    "actions_per_min": INT,
    **dict.fromkeys(ITEM_SLOTS, INT),
}

MATCH = DocumentKind(
    "match",
    "match_id",
    {
        "match_id": BIGINT,
        "start_time": EPOCH,
        "duration": INT,
        "game_mode": INT,
        "radiant_team_id": BIGINT,
        "dire_team_id": BIGINT,
        "radiant_win": BOOLEAN,
        "radiant_score": INT,
        "dire_score": INT,
        "first_blood_time": INT,
        "version": INT,
        "patch": INT,
        "tower_status_radiant": INT,
        "tower_status_dire": INT,
        "barracks_status_radiant": INT,
        "barracks_status_dire": INT,
        "teamfights": COUNT_ONLY_ARRAY,
        "players": [PLAYER_ENTRY_LAYOUT],
    },
)

TEAM = DocumentKind("team", "team_id", {"team_id": BIGINT, "name": TEXT})

PLAYER = DocumentKind(
    "player",
    "profile.account_id",
    {
        "profile": {
            "account_id": BIGINT,
            "personaname": TEXT,
            "name": TEXT,
            "is_pro": BOOLEAN,
            "last_login": EPOCH,
            "full_history_time": EPOCH,
            "last_match_time": EPOCH,
            "loccountrycode": COUNTRY,
            "profileurl": TEXT,
        }
    },
)
