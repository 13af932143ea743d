"""Test an initial load of three matches against hand-computed tables and query results."""

import pytest

from matchlake.analytics import questions
from matchlake.operators.facts import SIDES
from matchlake.plans.loads import full_warehouse_load
from matchlake.plans.quality import load_report, orphan_rows
from matchlake.plans.questions import top_players_by_kda
from matchlake.warehouse.schema import PLAYER_FACTS, TEAM_FACTS
from matchlake.warehouse.store import Warehouse
from tests.support.builders import make_player_entry, match, make_payloads, write_tables
from tests.support.checks import collect_sorted

ALPHA = 2163


def player(account_id, slot, hero_id, score, gold, xp, **fields):
    stats = dict(
        zip(["kills", "deaths", "assists"], score), total_gold=gold, total_xp=xp
    )
    return make_player_entry(account_id, slot, hero_id, **stats, **fields)


def make_match_document(match_id, start_time, duration, players, **side_pairs):
    """Build a match document from (radiant, dire) pairs of teams, scores and building bitmasks."""
    field_templates = {
        "teams": "{}_team_id",
        "scores": "{}_score",
        "towers": "tower_status_{}",
        "barracks": "barracks_status_{}",
    }
    fields = {
        field_templates[name].format(side): value
        for name, pair in side_pairs.items()
        for side, value in zip(SIDES, pair)
    }
    return match(match_id, *players, start_time=start_time, duration=duration, **fields)


@pytest.fixture(scope="module")
def loaded_root(spark, tmp_path_factory):
    objectives = {"tower_kills": 2, "ancient_kills": 3, "roshan_kills": 1}
    first_players = [
        player(1, 0, 1, (10, 0, 5), 20001, 25000, personaname="p1", **objectives),
        player(2, 1, 2, (3, 8, 10), 10000, 12000),
        player(3, 128, 3, (5, 3, 2), 15000, 16000, personaname=None),
        player(None, 129, 4, (1, 9, 4), 5000, 6000),
    ]
    second_players = [
        player(3, 0, 1, (7, 2, 7), 18000, 19000, personaname=None, tower_kills=1),
        player(1, 128, 2, (2, 3, 2), 9000, 9001, personaname="p1"),
    ]
    first_sides = {
        "teams": (ALPHA, 7),
        "scores": (30, 20),
        "towers": (1974, 0),
        "barracks": (63, 0),
    }
    second_sides = {
        "teams": (9, ALPHA),
        "scores": (25, 11),
        "towers": (2047, 4),
        "barracks": (63, 3),
    }
    base_dir = tmp_path_factory.mktemp("example")
    data_dir = write_tables(
        base_dir,
        match_payloads=make_payloads(
            make_match_document(1001, 1700000000, 2400, first_players, **first_sides)
            | {"teamfights": [{}, {}, {}]},
            make_match_document(1002, 1700086400, 1860, second_players, **second_sides)
            | {"teamfights": []},
            make_match_document(
                1003, 1700172800, 3030, [], teams=(ALPHA, None), scores=(0, 0)
            )
            | {"radiant_win": None},
        ),
        team_payloads=make_payloads(
            {"team_id": ALPHA, "name": "Alpha"}, {"team_id": 7, "name": "Beta"}
        ),
        hero_payloads=make_payloads(
            [{"id": i, "localized_name": f"H{i}"} for i in range(1, 5)]
        ),
    )
    full_warehouse_load(spark, data_dir, f"{base_dir}/warehouse")
    return f"{base_dir}/warehouse"


@pytest.fixture(scope="module")
def star(spark, loaded_root):
    return Warehouse(spark, loaded_root).tables()


def test_reporting_jobs_read_a_loaded_warehouse(spark, loaded_root):
    top_players = collect_sorted(top_players_by_kda(spark, loaded_root))
    assert top_players == [(1, "p1", 8.17), (2, "Unknown", 1.63)]
    assert collect_sorted(load_report(spark, loaded_root)) == [
        (3, 5, 5, 0, 0, 1, 1700172800)
    ]
    assert orphan_rows(spark, loaded_root).isEmpty()


def test_match_facts(star):
    expected = [(1001, 3), (1002, 0), (1003, None)]
    assert collect_sorted(star["fact_matches"], "match_id", "team_fights") == expected


def test_player_names(star):
    expected = [(1, "p1"), (2, "Unknown"), (3, "Unknown Player")]
    assert collect_sorted(star["dim_players"], "account_id", "player_name") == expected


def test_player_facts(star):
    columns = "match_id", "account_id", "team_id", "win_flag", "kda", "objectives"
    assert collect_sorted(star[PLAYER_FACTS], *columns) == [
        (1001, 1, ALPHA, True, 15.0, 6),
        (1001, 2, ALPHA, True, 1.63, 0),
        (1001, 3, 7, False, 2.33, 0),
        (1002, 1, ALPHA, False, 1.33, 0),
        (1002, 3, 9, True, 7.0, 1),
    ]


def test_team_facts(star):
    kda_columns = "total_kills", "total_deaths", "total_assists"
    total_columns = *kda_columns, "gold_earned", "gold_spent", "xp_earned"
    columns = (
        "match_id",
        "team_id",
        *total_columns,
        "tower_kills",
        "roshan_kills",
        "win_flag",
    )
    assert collect_sorted(star[TEAM_FACTS], *columns) == [
        (1001, 7, 20, 30, 6, 20000, 17000, 22000, 0, 0, False),
        (1001, ALPHA, 30, 20, 15, 30001, 25500, 37000, 1974, 63, True),
        (1002, 9, 25, 11, 7, 18000, 15300, 19000, 2047, 63, True),
        (1002, ALPHA, 11, 25, 2, 9000, 7650, 9001, 4, 3, False),
        (1003, ALPHA, 0, 0, 0, 0, 0, 0, None, None, None),
    ]


def test_team_dimension(star):
    assert collect_sorted(star["dim_teams"]) == [
        (7, "Beta", "unknown", 1, 0, 1, 20000, 22000, 20, 30, 26 / 30),
        (9, "Team 9", "unknown", 1, 1, 0, 18000, 19000, 25, 11, 32 / 11),
        (ALPHA, "Alpha", "unknown", 3, 1, 1, 13000, 15334, 14, 15, (1367 + 567) / 1500),
    ]


def test_team_win_rate_and_average_duration(star):
    tables = star["dim_teams"], star[TEAM_FACTS], star["fact_matches"]
    assert collect_sorted(
        questions.compute_recent_win_rate(*tables, ALPHA, 1700200000)
    ) == [("Alpha", 33.33, 3)]
    assert (
        collect_sorted(questions.compute_recent_win_rate(*tables, ALPHA, as_of=None))
        == []
    )
    assert collect_sorted(questions.compute_average_duration(*tables, ALPHA)) == [
        ("Alpha", 41)
    ]
    expected_durations = [("Alpha", 41), ("Beta", 40), ("Team 9", 31)]
    assert questions.compute_average_duration(*tables).collect() == expected_durations


def test_top_players(star):
    tables = star[PLAYER_FACTS], star["dim_players"]
    team_players_df = questions.get_top_players(*tables, 3, ALPHA)
    assert team_players_df.collect() == [(1, "p1", 8.17, 2), (2, "Unknown", 1.63, 1)]
    frequent_players_df = questions.get_top_players(*tables, 10, min_matches=2)
    assert frequent_players_df.collect() == [
        (1, "p1", 8.17, 2),
        (2, "Unknown Player", 4.67, 2),
    ]


def test_hero_win_rates(star):
    tables = star[PLAYER_FACTS], star["dim_heroes"]
    assert questions.compute_hero_win_rates(*tables, ALPHA).collect() == []
    expected_win_rates = [("H1", 100.0, 1), ("H2", 50.0, 2)]
    assert (
        questions.compute_hero_win_rates(*tables, ALPHA, min_picks=1).collect()
        == expected_win_rates
    )
