"""A small edge-case dataset with ties, nulls, extreme values, hot keys and malformed documents.

All names, ids and corrupted bodies are synthetic test data.
"""

import json
import random
from collections.abc import Sequence
from datetime import datetime
from typing import Any

from matchlake.schemas import INPUT_SCHEMAS
from matchlake.sources.layouts import INT, MATCH, PLAYER_ENTRY_LAYOUT
from tests.support.builders import make_payload, make_payloads

NAMES = [
    None,
    "",
    "Ann",
    "ann",
    "Ann ",
    "Zo\u00eb",
    "Zoe\u0308",
    "\U0001f600",
    "\uff21",
    'a"b',
]
TEAMS = [2163] * 5 + [1, 2, 3, 4, 5, 6, 0, -4, None]
HEROES = [1] * 4 + [2, 3, 4, 5, 6, 7, 8, 0, -1, None]
HOT_ACCOUNT = 1
INT_MAX = 2**31 - 1

MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "{}",
    "[]",
    "7",
    '{"error": "rate limit"}',
    "<html>\n<body>502</body>\n</html>",
    '{"match_id": 5, "team_id": 5, "players": [{"account_id": 1',
    '[{"match_id": 5, "start_time": 9, "id": 5}, {"id"',
    '{"match_id": 5, "team_id": 5} trailing',
    '{"match_id": 5, "team_id": 5},{"match_id": 6}',
    "{'match_id': 5, 'team_id': 5}",
]
BAD_VALUES = [1.5, 2.0, "n/a", "", " 7", "+7", "7\n", True, [], {"a": 1}, 2**63, "1e3"]

# Start times at, just before and just after session, series and ten-week window boundaries.
_BOUNDARY_OFFSETS = [
    0,
    7_200,
    14_400,
    10_800,
    6_048_000,
    -6_048_000,
    -3_400_000,
    -20_000_000,
]
START_TIMES = [
    1_713_484_800 + offset + delta
    for offset in _BOUNDARY_OFFSETS
    for delta in (-1, 0, 1)
] + [None, 0]


def _random_metric(rng: random.Random) -> int | None:
    return rng.choices([rng.randrange(12), 0, None, -3, INT_MAX], [40, 6, 3, 1, 0.3])[0]


def _random_stored_row(rng: random.Random, table_name: str, **fields) -> dict:
    metrics = {
        name: _random_metric(rng)
        for name, dtype in INPUT_SCHEMAS[table_name].items()
        if dtype == "int"
    }
    return metrics | fields


def _random_outcome(rng: random.Random) -> bool | None:
    return rng.choice([True, True, False, False, None])


def _random_stored_facts(rng: random.Random) -> dict[str, list[dict]]:
    matches, team_facts, player_facts = [], [], []
    for match_id in range(1, 151):
        start_time = rng.choice([*START_TIMES, -90_000, 2**40])
        radiant_id = rng.choice(TEAMS)
        dire_id = rng.choice(TEAMS)
        radiant_win = _random_outcome(rng)
        if rng.random() < 0.9:
            team_fields = {
                "radiant_team_id": radiant_id,
                "dire_team_id": dire_id,
                "radiant_win": radiant_win,
            }
            row = _random_stored_row(
                rng,
                "match_history",
                match_id=match_id,
                start_time=start_time,
                **team_fields,
            )
            matches.append(row | {"patch": rng.choice([50, 51, 53, None])})
        for team_id in sorted({radiant_id, dire_id} - {None}):
            if rng.random() < 0.85:
                fact_fields = {
                    "match_id": match_id,
                    "team_id": team_id,
                    "win_flag": _random_outcome(rng),
                }
                team_facts.append(
                    _random_stored_row(rng, "team_match_history", **fact_fields)
                )
        num_players = 400 if match_id == 7 else rng.choice([0, 1, 5, 6, 10, 10, 10, 12])
        account_ids = [
            HOT_ACCOUNT,
            *rng.sample(range(2, max(num_players + 2, 14)), num_players),
        ][:num_players]
        for position, account_id in enumerate(account_ids):
            is_radiant = position < 5
            player_fields = {
                "match_id": match_id,
                "account_id": account_id + 1000 * (match_id > 140),
                "hero_id": rng.choice(HEROES),
                "start_time": start_time,
                "team_id": radiant_id if is_radiant else dire_id,
                "win_flag": (
                    None
                    if radiant_win is None or rng.random() < 0.03
                    else radiant_win == is_radiant
                ),
            }
            player_facts.append(
                _random_stored_row(rng, "player_match_history", **player_fields)
            )
    return {
        "match_history": matches,
        "team_match_history": team_facts,
        "player_match_history": player_facts,
    }


def _corrupt_fields(rng: random.Random, fields: dict, invalid_rate: float) -> dict:
    """Randomly drop, null, stringify or invalidate an object's values, and shuffle its keys."""
    corrupted = {}
    for key, value in rng.sample(list(fields.items()), len(fields)):
        draw = rng.random()
        if draw < invalid_rate:
            corrupted[key] = rng.choice(BAD_VALUES)
        elif draw < invalid_rate + 0.01 and isinstance(value, int):
            corrupted[key] = json.dumps(value)
        elif draw < 0.96:
            corrupted[key] = value if draw < 0.92 else None
    return corrupted


def _random_match_document(rng: random.Random) -> dict:
    def random_metrics(layout: dict) -> dict:
        return {
            key: _random_metric(rng)
            for key, field_type in layout.items()
            if field_type is INT
        }

    def random_player() -> dict | None:
        identity = {
            "account_id": rng.choice([*range(1, 30), 0, -1, 4_294_967_295, 2**40]),
            "hero_id": rng.choice(HEROES),
            "player_slot": rng.choice([0, 1, 127, 128, 132, -1]),
            "personaname": rng.choice([*NAMES, 12]),
            "name": rng.choice(NAMES),
        }
        if rng.random() < 0.02:
            return None
        return _corrupt_fields(
            rng, random_metrics(PLAYER_ENTRY_LAYOUT) | identity, 0.001
        )

    players = [random_player() for _ in range(rng.choice([0, 1, 3, 10]))]
    malformed_players = [
        "[]",
        "unavailable",
        [*players, 5],
        [json.dumps({"kills": "x"}), *players],
    ]
    fields = {
        "match_id": 200 if rng.random() < 0.3 else rng.randrange(100, 230),
        "start_time": rng.choice(
            [*START_TIMES, 1_730_000_000, -1, 253_402_300_799, 253_402_300_800]
        ),
        "radiant_team_id": rng.choice([*TEAMS, 20, 21]),
        "dire_team_id": rng.choice([*TEAMS, 22]),
        "radiant_win": rng.choice([True, False] * 8 + ["TRUE", 1]),
        "teamfights": rng.choice([[], [{}, None, 3, [1]]] * 8 + ["[]"]),
        "players": rng.choice(malformed_players) if rng.random() < 0.06 else players,
    }
    return _corrupt_fields(
        rng,
        random_metrics(MATCH.layout) | fields | {"Duration": "x", "corrupt": 1},
        0.004,
    )


def _random_player_document(rng: random.Random) -> dict:
    profile = {
        "account_id": rng.choice([*range(1, 25), 0, -2, 4_294_967_295]),
        "personaname": rng.choice(NAMES),
        "is_pro": rng.choice([True, False, "false"]),
        "last_login": rng.choice(
            [0, 1_710_036_000, 253_402_300_799, 1_719_000_000_000]
        ),
        "full_history_time": 1_710_064_800,
        "last_match_time": "0001719000000",
        "loccountrycode": rng.choice(
            ["SE", "se", "", "\U0001f600\U0001f600", "SWE", 46]
        ),
        "profileurl": "https://profiles.example/1",
    }
    malformed_profile = rng.choice([None, "private", [], json.dumps(profile)])
    return {
        "profile": (
            malformed_profile
            if rng.random() < 0.1
            else _corrupt_fields(rng, profile, 0.02)
        )
    }


def _random_listing(rng: random.Random) -> list:
    def random_element() -> Any:
        start_times = [*START_TIMES, 1_730_000_000, 1_710_037_800, -5]
        fields = {
            "match_id": rng.randrange(120, 260),
            "start_time": rng.choice(start_times),
        }
        malformed_element = rng.choice([None, 3, json.dumps(fields), [fields]])
        return (
            malformed_element
            if rng.random() < 0.02
            else _corrupt_fields(rng, fields, 0.03)
        )

    return [random_element() for _ in range(rng.choice([0, 4, 30, 130, 130]))]


def _random_landed_rows(
    rng: random.Random, bodies: list, team_ids: Sequence[int] = (1,)
) -> list[dict]:
    shuffled_bodies = rng.sample(
        [*bodies, *MALFORMED_BODIES], len(bodies) + len(MALFORMED_BODIES)
    )
    rows = [
        make_payload(fetch_id, body, rng.choice([1, 3]), rng.choice(team_ids))
        for fetch_id, body in enumerate(shuffled_bodies)
    ]
    return (
        rows
        + rng.choices(rows, k=len(rows) // 4)
        + [make_payload(10_000, "null", batch_id=4)]
    )


def _make_hero_payloads() -> list[dict]:
    def make_hero(hero_id: Any, name: str | None) -> dict:
        return {"id": hero_id, "localized_name": name, "primary_attr": "agi", "legs": 2}

    first_snapshot = [
        make_hero(1, "One"),
        make_hero("2", None),
        make_hero(2, "Again"),
        make_hero("tba", "Soon"),
        make_hero(7, "New"),
    ]
    first_snapshot += [
        make_hero(3.0, "Float"),
        {"localized_name": "No id"},
        None,
        4,
        json.dumps(make_hero(4, "Text")),
    ]
    latest_snapshot = [
        make_hero("8", "Eight"),
        make_hero(8, "Later eight"),
        make_hero(6, None),
        make_hero(1, "Renamed"),
    ]
    rows = make_payloads(None, "[]", '[{"id": 1', first_snapshot, latest_snapshot, "{}")
    return [*rows, rows[3]]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    team_documents = [
        _corrupt_fields(
            rng,
            {"team_id": rng.choice([*TEAMS, 20, 21, 30]), "name": rng.choice(NAMES)},
            0.1,
        )
        for _ in range(30)
    ]
    listings = [_random_listing(rng) for _ in range(40)]
    ids_to_delete = {
        "match_id": [3, 3, 9, 999],
        "account_id": [2, 5, 13],
        "team_id": [2, 6],
        "hero_id": [2, 8, None],
    }
    delete_requests = [
        {column: value} for column, values in ids_to_delete.items() for value in values
    ]
    return _random_stored_facts(rng) | {
        "known_players": [
            {"account_id": i, "player_name": rng.choice(NAMES)} for i in range(1, 13)
        ],
        "known_teams": [
            {"team_id": team_id, "team_name": rng.choice(NAMES[:4]), "region": "north"}
            for team_id in (2163, 0, 1, 2, 3, 4, 40)
        ],
        "known_heroes": [
            {
                "hero_id": i,
                "hero_name": NAMES[i % 3],
                "hero_main_role": [None, "str"][i % 2],
            }
            for i in range(1, 6)
        ],
        "delete_requests": [
            {"request_id": request_id, "requested_at": datetime(2024, 7, 1), **request}
            for request_id, request in enumerate(delete_requests)
        ],
        "match_payloads": _random_landed_rows(
            rng, [_random_match_document(rng) for _ in range(260)]
        ),
        "listing_payloads": _random_landed_rows(
            rng, listings, [2163, 1, 2, 3, 4, 5, 6, *range(20, 30)]
        ),
        "team_payloads": _random_landed_rows(rng, team_documents),
        "player_payloads": _random_landed_rows(
            rng, [_random_player_document(rng) for _ in range(120)]
        ),
        "hero_payloads": _make_hero_payloads(),
    }
