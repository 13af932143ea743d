"""Check approximate aggregates against exact results on sample, edge-case and skewed data."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from matchlake.analytics.estimates import estimate_active_players
from matchlake.functions.times import WEEK
from matchlake.plans.reports import (
    approx_active_players,
    approx_duration_quantiles,
    approx_hero_percentile_ranks,
    approx_players_per_hero,
)
from matchlake.warehouse.store import Warehouse
from tests.support.builders import write_tables
from tests.support.checks import collect_sorted, table, join_match_column


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = random.Random(3)
    rows = [
        {
            "match_id": match_id,
            "account_id": rng.randrange(30_000),
            "team_id": rng.choice([1, 1, 2, match_id]),
            "hero_id": rng.choice([1, 1, 2]),
            "patch": 50,
            "start_time": rng.choice([0, 1, 5, 9, 10, 30]) * WEEK,
            "duration": rng.choice([1_800, rng.randrange(6_000)]),
            "total_gold": rng.choice([9_000, rng.randrange(50_000)]),
        }
        for match_id in range(40_000)
    ]
    fact_tables = dict.fromkeys(
        ["match_history", "team_match_history", "player_match_history"], rows
    )
    return write_tables(tmp_path_factory.mktemp("crowded"), **fact_tables)


@pytest.fixture(params=["sample", "awkward", "crowded"])
def data_dir(request, samples, awkward_dir, crowded_dir):
    data_dirs = {
        "sample": f"{samples}/sf0.01",
        "awkward": awkward_dir,
        "crowded": crowded_dir,
    }
    return data_dirs[request.param]


def approx_count(count: int):
    return pytest.approx(count, rel=0.03, abs=1)


def test_players_per_hero(spark, data_dir):
    facts_pdf = join_match_column(data_dir, "player_match_history", "patch").query(
        "hero_id > 0"
    )
    expected = [
        (*group_key, len(account_ids), approx_count(account_ids.nunique()))
        for group_key, account_ids in facts_pdf.groupby(["patch", "hero_id"]).account_id
    ]
    assert collect_sorted(approx_players_per_hero(spark, data_dir)) == expected


def test_active_players(spark, data_dir, root):
    facts_pdf = table(data_dir, "player_match_history")
    accounts_by_week = (
        facts_pdf.groupby(facts_pdf.start_time // WEEK).account_id.agg(list).to_dict()
    )

    def expected_active_count(week, window_weeks):
        return approx_count(
            len(
                {
                    a
                    for lag in range(window_weeks)
                    for a in accounts_by_week.get(week - lag, [])
                }
            )
        )

    assert collect_sorted(approx_active_players(spark, data_dir, root)) == [
        (
            week * WEEK,
            len(accounts_by_week[week]),
            expected_active_count(week, 1),
            expected_active_count(week, 10),
        )
        for week in sorted(accounts_by_week)
    ]
    yearly_df = estimate_active_players(
        Warehouse(spark, root).read("weekly_players"), weeks=52
    )
    expected = [
        (week * WEEK, expected_active_count(week, 52))
        for week in sorted(accounts_by_week)
    ]
    assert collect_sorted(yearly_df, "week_start", "trailing_players") == expected


def test_duration_quantiles(spark, data_dir):
    durations_by_team = (
        join_match_column(data_dir, "team_match_history", "duration")
        .groupby("team_id")
        .duration
    )
    estimates = collect_sorted(approx_duration_quantiles(spark, data_dir))
    for (team_id, team_durations), row in zip(
        durations_by_team, estimates, strict=True
    ):
        durations = sorted(team_durations)
        count = len(team_durations)
        assert row[:2] == (team_id, count)
        for quantile, value in zip((0.1, 0.5, 0.9), row[2:]):
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            tolerance = count / 100 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_percentile_ranks(spark, data_dir):
    facts_pdf = join_match_column(data_dir, "player_match_history", "duration").dropna(
        subset="total_gold"
    )
    valid_pdf = facts_pdf.query("hero_id > 0 and duration > 0")
    gold_per_minute = 60.0 * valid_pdf.total_gold / valid_pdf.duration
    expected = zip(
        valid_pdf.match_id, valid_pdf.account_id, valid_pdf.hero_id, gold_per_minute
    )
    ranked_rows = collect_sorted(approx_hero_percentile_ranks(spark, data_dir))
    assert [row[:4] for row in ranked_rows] == sorted(expected)
    ranks_by_hero = defaultdict(list)
    for *_, hero_id, rate, percentile in ranked_rows:
        ranks_by_hero[hero_id].append((rate, percentile))
    for hero_ranks in ranks_by_hero.values():
        rates, percentiles = zip(*sorted(hero_ranks))
        assert list(percentiles) == sorted(percentiles) and len(set(hero_ranks)) == len(
            set(rates)
        )
        for rate, percentile in hero_ranks:
            count_below = bisect_left(rates, rate)
            count_at_or_below = bisect_right(rates, rate)
            assert (
                count_below / len(rates) - 0.01
                <= percentile
                <= count_at_or_below / len(rates) + 0.01
            )
