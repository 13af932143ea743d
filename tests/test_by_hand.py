"""Per-job edge cases with hand-computed expected rows. The malformed payloads are synthetic."""

import pytest

from matchlake.cli import discover_jobs
from tests.support.builders import (
    make_player_entry,
    match,
    make_payload,
    make_payloads,
    write_tables,
)
from tests.support.checks import collect_sorted


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects its sorted rows."""
    return lambda job, **tables: collect_sorted(
        discover_jobs()[job](spark, write_tables(tmp_path / job, **tables))
    )


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_listing(*pairs):
    return rows("match_id start_time", *pairs)


def make_matches(*values):
    return rows("match_id start_time radiant_team_id dire_team_id radiant_win", *values)


def test_latest_valid_listing_is_truncated_before_cleaning(run):
    leading_entries = make_listing(("7", "70"), (8, None), (1.5, 1), (8, 80), (7, 71))
    payloads = [
        make_payload(9, make_listing((1, 1))),
        make_payload(
            2,
            [*leading_entries, *[None] * 94, *make_listing((100, 1), (101, 999))],
            batch_id=2,
        ),
        make_payload(3, '[{"match_id": 5', batch_id=2),
        make_payload(4, make_listing((2, 2)), team_id=2),
        make_payload(5, [], team_id=2),
    ]
    expected = [(1, 7, 1, 70), (1, 8, 4, 80), (1, 100, 100, 1)]
    assert run("read_match_listings", listing_payloads=payloads * 2) == expected


def test_watermarks_skip_statuses_and_oldest_first_selection(run):
    listing = make_listing(
        (1, 1), (2, 500), (3, 100), (7, 103), (6, 102), (5, 102), (4, 101)
    )
    tables = {
        "listing_payloads": [
            make_payload(1, listing),
            make_payload(2, make_listing((8, 0)), team_id=2),
        ],
        "match_history": make_matches(
            (1, 100, 1, 1, True), (2, 500, 8, 9, True), (9, None, 7, 1, None)
        ),
    }
    assert run("team_load_state", **tables) == [
        (1, 2, 100, "incremental", 3),
        (2, 0, 0, "initial", 50),
    ]
    report = run("listing_skip_report", **tables)
    assert [row[4] for row in report] == [
        *["Already exists"] * 2,
        "Too old",
        *["New"] * 4,
        "Too old",
    ]
    assert report[2] == (1, 3, 3, 100, "Too old", "1970-01-01 00:01:40")
    selected = run("select_oldest_first", **tables)
    assert selected == [(1, 4, 1, 101, 1), (1, 5, 3, 102, 1), (1, 6, 2, 102, 1)]


def test_backfill_finds_gaps_across_all_listings(run):
    payloads = [
        make_payload(1, make_listing((1, 10), (2, 21), (4, None))),
        make_payload(2, make_listing((3, 30))),
        make_payload(3, make_listing((2, 20), (2, 22)), team_id=2),
    ]
    tables = {
        "listing_payloads": payloads,
        "match_payloads": make_payloads(
            match(2, duration="x"),
            match(2, make_player_entry(5, hero_id=None)),
            match(9),
        ),
        "match_history": [{"match_id": 1}],
    }
    assert run("backfill_gaps", **tables) == [
        (2, 20, 2, 2, "load"),
        (3, 30, 1, None, "refetch"),
    ]
    assert run("backfill_warehouse", **tables) == [
        (1, 1, 1, 2, "incremental", 0, 1, 0, 1, 1, 0),
        (2, 1, 1, 2, "incremental", 1, 0, 0, 0, 0, 0),
    ]


def test_discovers_unknown_teams(run):
    match_payloads = [
        make_payload(1, match(1, radiant_team_id=5, dire_team_id=5), batch_id=2),
        make_payload(2, match(1, radiant_team_id=9), batch_id=3),
        make_payload(3, match(2, radiant_team_id=0, dire_team_id=5), batch_id=3),
        make_payload(4, match(3, radiant_team_id=None, dire_team_id=-6)),
        make_payload(5, match(4)),
    ]
    team_payloads = make_payloads({"team_id": "5", "name": None}, '{"team_id": 2')
    discovered = run(
        "discover_teams",
        match_payloads=match_payloads,
        team_payloads=team_payloads,
        known_teams=[{"team_id": 1}],
    )
    assert discovered == [(-6, 1, 1, False), (2, 1, 1, False), (5, 2, 2, True)]


def test_sparse_match_rollup_gives_both_sides_the_same_totals(run):
    facts = [
        {"match_id": player_count, "account_id": i, "kills": i or None}
        for player_count in (1, 5, 6)
        for i in range(player_count)
    ]
    matches = make_matches(
        (0, 0, 1, 2, True),
        (1, 0, None, 0, None),
        (5, 0, 1, 2, False),
        (6, 0, 1, 2, True),
    )
    other_metrics = None, None, None, 0, None, None, 0
    assert run(
        "sparse_match_rollup", match_history=matches, player_match_history=facts
    ) == [
        (1, "dire", 0, None, *other_metrics, None),
        (1, "radiant", None, None, *other_metrics, None),
        (5, "dire", 2, 10, *other_metrics, True),
        (5, "radiant", 1, 10, *other_metrics, False),
    ]


def test_clears_only_stored_hero_and_team_references_and_reports_orphans(run):
    facts = (1, 1, 7, 3), (1, 2, 7, None), (1, 3, 8, 3), (2, 3, 8, 0)
    tables = {
        "player_match_history": rows("match_id account_id hero_id team_id", *facts),
        "match_history": [{"match_id": 1}],
        "known_players": [{"account_id": 1}, {"account_id": 2}],
        "known_heroes": [{"hero_id": 7}],
        "known_teams": [{"team_id": 3}],
        "delete_requests": [
            {"hero_id": 7},
            {"hero_id": 8},
            {"team_id": 3},
            {"match_id": 1},
        ]
        * 2,
    }
    assert run("clear_deleted_references", **tables) == [
        (1, 1, None, None, True, True),
        (1, 2, None, None, True, False),
        (1, 3, 8, None, False, True),
    ]
    orphans = [row[1:] for row in run("orphan_rows", **tables)]
    assert orphans == [
        ("account_id", 3, 2),
        ("hero_id", 8, 2),
        ("match_id", 2, 1),
        ("team_id", 0, 1),
    ]


def test_reports_duplicate_keys(run):
    first_match = match(
        1,
        make_player_entry(5),
        make_player_entry("5"),
        make_player_entry(5),
        make_player_entry(0),
        make_player_entry(0),
        dire_team_id=1,
    )
    matches = make_payloads(
        first_match,
        match("1", make_player_entry(6), make_player_entry(6)),
        match(2, radiant_team_id=0, dire_team_id=0),
    )
    violations = run(
        "key_violations",
        match_payloads=[*matches, *matches, make_payload(9, match(2, duration="x"))],
        team_payloads=make_payloads({"team_id": 3}, {"team_id": "3"}, {"team_id": 4}),
        player_payloads=make_payloads(
            *[{"profile": {"account_id": i}} for i in (7, 7, 0, 0)]
        ),
    )
    assert violations == [
        ("match", 1, None, 2),
        ("match_player", 1, 5, 3),
        ("match_team", 1, 1, 2),
        ("player", 7, None, 2),
        ("team", 3, None, 2),
    ]


def test_match_series_and_head_to_head_for_team_pair(run):
    matches = make_matches(
        (9, 0, 2, 1, True),
        (8, 10_800, 1, 2, False),
        (7, 21_601, 1, 2, True),
        (6, 21_601, 2, 1, True),
        (5, 21_700, 1, 2, None),
        (4, None, 1, 2, True),
        (3, 5, 1, 1, True),
        (2, 5, 1, 0, True),
    )
    series = run("match_series", match_history=matches)
    assert series == [(6, 1, 2, 21_601, 3, 1, 1, None), (9, 1, 2, 0, 2, 0, 2, 2)]
    assert run("head_to_head", match_history=matches) == [(1, 2, 6, 2, 3, 21_700, 1)]


def test_streaks_ignore_matches_with_null_result_or_start_time(run):
    results = [True, None, True, False, True, False, False]
    facts = [
        {"match_id": i, "team_id": 1, "win_flag": won} for i, won in enumerate(results)
    ]
    matches = [
        {"match_id": i, "start_time": None if i == 3 else i // 2} for i in range(7)
    ]
    streaks = run("team_streaks", team_match_history=facts, match_history=matches)
    assert streaks == [(1, 5, 3, 2, -2)]


def test_hero_synergy_and_counters(run):
    # Heroes 1 and 2 win four of six matches against hero 3. Hero 4 plays in only four of them,
    # and hero 1 loses two more matches without hero 2.
    sides = [(match_id, match_id < 4, [1, 1, 2, 0]) for match_id in range(6)]
    sides += [
        (match_id, match_id >= 4, [3, 4] if match_id < 4 else [3])
        for match_id in range(6)
    ]
    sides += [(6, False, [1]), (7, False, [1]), (8, None, [1, 2])]
    facts = [
        {
            "match_id": match_id,
            "account_id": 10 * side_index + slot,
            "win_flag": won,
            "hero_id": hero_id,
        }
        for side_index, (match_id, won, hero_ids) in enumerate(sides)
        for slot, hero_id in enumerate(hero_ids)
    ]
    assert run("hero_synergy", player_match_history=facts) == [
        (1, 2, 6, 4, 66.67, pytest.approx(8 / 7))
    ]
    assert run("hero_counters", player_match_history=facts) == [
        (1, 1, 3, 6, 4, 66.67),
        (2, 1, 3, 6, 4, 66.67),
        (3, 1, 1, 6, 2, 33.33),
        (3, 2, 2, 6, 2, 33.33),
    ]


def test_teammate_distance(run):
    sides = [
        (2163, [1]),
        (2163, [2]),
        (5, [2, 3]),
        (6, [1, 4]),
        (7, [3, 4, 5]),
        (0, [5, 6]),
        (8, [7, 8]),
    ]
    facts = [
        {"match_id": side_index // 2, "team_id": team_id, "account_id": account_id}
        for side_index, (team_id, account_ids) in enumerate(sides)
        for account_id in account_ids
    ]
    assert run("teammate_distance", player_match_history=facts) == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 2),
        (4, 1, 1),
        (5, 2, 1),
        *[(account_id, None, None) for account_id in (6, 7, 8)],
    ]


def test_reports_late_arrivals_and_conflicting_duplicates(run):
    payloads = [
        make_payload(1, match(1, start_time=999)),
        make_payload(2, match(2, start_time=100)),
        make_payload(3, match(3, start_time=150)),
        make_payload(4, match(4, start_time=120), batch_id=2),
        make_payload(5, match(5, start_time=None), batch_id=2),
        make_payload(6, match(3, start_time="150", radiant_win=None), batch_id=3),
    ]
    tables = {
        "match_payloads": payloads * 2,
        "match_history": make_matches((1, 100, 1, 2, True)),
    }
    assert run("late_arrival_report", **tables) == [
        (1, 100, 2, 0, 1, 0),
        (2, 150, 2, 1, 1, 30),
    ]
    conflicts = run("resent_match_conflicts", **tables)
    assert conflicts == [
        (1, "start_time", 1, "100", "999"),
        (6, "radiant_win", 3, "true", None),
    ]


def test_roster_audit_reports_invalid_rosters(run):
    valid_roster = [make_player_entry(i % 9, 128 * (i // 5), i) for i in range(10)]
    payloads = make_payloads(
        match(1, *valid_roster),
        match(2, *valid_roster[:9], make_player_entry(1, None, 0)),
        match(3),
    )
    assert run("roster_audit", match_payloads=payloads) == [
        (2, 10, 5, 4, 9, 1, 8),
        (3, *[0] * 6),
    ]


def test_hero_staging_preserves_numeric_literals(run):
    malformed = [
        '[{"id": 01}]',
        '[{"id": 1.}]',
        "[{1.5: 2}]",
        '[{"id": 1 2}]',
        '[{"id": -}]',
    ]
    heroes = r"""[
        {"id": 1.50, "localized_name": 1e3, "primary_attr": -0},
        {"localized_name": "a \" 2.50, b\\", "id": 7 , "primary_attr": [1.10, "2.0"]},
        2.50
    ]"""
    assert run(
        "stage_heroes_once", hero_payloads=make_payloads(*malformed, heroes)
    ) == [
        (6, 1, "1.50", "1e3", "-0"),
        (6, 2, "7", 'a " 2.50, b\\', '[1.10,"2.0"]'),
        (6, 3, None, None, None),
    ]
