"""Tests for how the jobs scale on a cluster: partitioning, data skew and pushdown."""

import random
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.estimates import estimate_players_per_hero
from matchlake.cli import discover_jobs
from matchlake.functions.kernels import nearest
from matchlake.functions.times import WEEK
from matchlake.models import roster
from matchlake.models.ratings import compute_pagerank
from matchlake.operators import graphs, keys, lookups, reuse, sequences
from matchlake.operators.pairs import explode_pairs
from matchlake.operators.reuse import materialize
from matchlake.operators.sequences import (
    MATCH_ORDER,
    partition_into_blocks,
    within_block_window,
)
from matchlake.plans.extraction import incremental_extract
from matchlake.plans.questions import hero_win_rates, team_win_rate
from matchlake.sources.documents import (
    parse_and_validate,
    parse_unique_documents,
    filter_payloads_by_key,
)
from matchlake.sources.layouts import MATCH
from matchlake.sources.storage import generate_scratch_path
from matchlake.sources.tables import scan_table
from tests.support.builders import match, make_payloads, write_tables
from tests.support.checks import assert_matches_definition, collect_sorted

TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


@pytest.mark.parametrize("block_rows", [2, 17])
@pytest.mark.parametrize(
    "job",
    [
        "team_form_before_match",
        "team_streaks",
        "player_team_stints",
        "player_rolling_kda",
    ],
)
def test_window_jobs_are_correct_across_block_boundaries(
    spark, tmp_path, monkeypatch, job, block_rows
):
    monkeypatch.setattr(sequences, "_block_count", lambda df: df.count() // block_rows)
    rng = random.Random(block_rows)
    matches = [
        {
            "match_id": match_id,
            "start_time": rng.randrange(25) * WEEK,
            "account_id": rng.choice([1, 1, 1, 1, 2]),
            "team_id": rng.choice([1] * 7 + [2]),
            "win_flag": rng.random() < 0.85,
            **{stat: rng.randrange(9) for stat in ("kills", "deaths", "assists")},
        }
        for match_id in range(120)
    ]
    fact_tables = dict.fromkeys(
        ["match_history", "team_match_history", "player_match_history"], matches
    )
    data_dir = write_tables(tmp_path, **fact_tables)
    assert_matches_definition(discover_jobs()[job](spark, data_dir), job, data_dir)


def test_hot_key_with_tied_timestamps_is_partitioned_evenly(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(sequences, "MIN_BLOCK_ROWS", 1_001)
    configure(TINY_PARTITIONS_CONF | {"spark.sql.shuffle.partitions": "10"})
    matches_df = spark.range(10_000).selectExpr(
        "1 AS team_id", "0 AS start_time", "id AS match_id"
    )
    row_number = F.row_number().over(within_block_window("team_id", MATCH_ORDER))
    windowed_df = partition_into_blocks(
        matches_df, "team_id", MATCH_ORDER
    ).rows.withColumn("number", row_number)
    partition_sizes = Counter(
        partition_id
        for _, partition_id in windowed_df.select(
            "number", F.spark_partition_id()
        ).collect()
    )
    assert len(partition_sizes) == 10 and max(partition_sizes.values()) < 1_500


@pytest.mark.parametrize("chunk_size", [1, 500])
def test_connected_components_converges_quickly_on_long_chains(
    spark, configure, monkeypatch, chunk_size
):
    materialize_calls = []
    monkeypatch.setattr(
        graphs, "materialize", lambda df: materialize_calls.append(1) or materialize(df)
    )
    monkeypatch.setattr(graphs, "EDGES_PER_CHUNK", chunk_size)
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": str(32 * chunk_size)})
    edges_df = (
        spark.range(3_000).filter("id != 1999").selectExpr("id AS a", "id + 1 AS b")
    )
    components = graphs.connected_components(edges_df).groupBy("label")
    summary_df = components.agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    assert collect_sorted(summary_df, "first", "size") == [(0, 2_000), (2_000, 1_001)]
    assert 1 < len(materialize_calls) < 25


def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, configure, monkeypatch
):
    configure(TINY_PARTITIONS_CONF)
    monkeypatch.setattr(reuse, "BROADCAST_BYTES", 1_000)
    for length, strategy in ((10, "BroadcastHashJoin"), (2_000, "ShuffledHashJoin")):
        lookup_df = spark.range(3).selectExpr("id", f"repeat('x', {length}) AS name")
        joined_df = spark.range(10).join(reuse.broadcast_if_small(lookup_df), "id")
        assert strategy in get_executed_plan(joined_df)


@pytest.fixture
def salted(configure, monkeypatch):
    """Treat every lookup table as too large to broadcast."""
    configure(TINY_PARTITIONS_CONF)
    monkeypatch.setattr(reuse, "BROADCAST_BYTES", 0)


def test_salted_lookup_join_distributes_hot_and_null_keys(spark, salted, configure):
    configure({"spark.sql.shuffle.partitions": "20"})
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(60_000).selectExpr("id", key_expr)
    lookup_df = spark.range(50_000).selectExpr("id AS key", "-id AS name")
    joined_df = lookups.join_lookups(skewed_df, ["id"], {"key": lookup_df})
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", "left")
    )
    partition_sizes = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 4_000


@pytest.mark.parametrize(
    "job",
    [
        "full_warehouse_load",
        "publish_monthly_player_facts",
        "resent_match_conflicts",
        "teammate_components",
    ],
)
def test_salting_does_not_change_results(spark, salted, awkward_dir, job):
    assert_matches_definition(
        discover_jobs()[job](spark, awkward_dir), job, awkward_dir
    )


def test_skewed_match_id_triggers_adaptive_skew_join(spark, configure):
    size_settings = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    configure({f"spark.sql.adaptive.{setting}": "64k" for setting in size_settings})
    configure(TINY_PARTITIONS_CONF | {"spark.sql.shuffle.partitions": "32"})
    ids_df = spark.range(200_000)
    facts_df = ids_df.selectExpr(
        "id AS account_id", "if(id % 3 = 0, 1, id) AS match_id", "1 AS hero_id"
    )
    matches_df = ids_df.selectExpr("id AS match_id", "50 AS patch")
    assert "skew=true" in get_executed_plan(
        estimate_players_per_hero(facts_df, matches_df)
    )


def test_incremental_extract_is_correct_when_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(reuse, "BROADCAST_BYTES", 0)
    report_df = incremental_extract(spark, awkward_dir)
    assert_matches_definition(report_df, "incremental_extract", awkward_dir)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    hero_plan = get_executed_plan(hero_win_rates(spark, awkward_dir))
    assert "EqualTo(team_id,2163)" in hero_plan
    assert "struct<hero_id:bigint,team_id:bigint,win_flag:boolean>" in hero_plan
    team_plan = get_executed_plan(team_win_rate(spark, awkward_dir))
    assert "GreaterThanOrEqual(start_time,1713484800)" in team_plan


def test_documents_are_parsed_once_and_partially_deduplicated_before_single_shuffle(
    spark, awkward_dir
):
    payloads_df = scan_table(spark, awkward_dir, "match_payloads")
    plan = get_executed_plan(
        parse_unique_documents(payloads_df, MATCH).filter("duration > 0")
    )
    assert plan.count("from_json") == get_executed_plan(
        parse_and_validate(payloads_df, MATCH)
    ).count("from_json")
    assert plan.count("Exchange") == 1
    assert re.search("Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_payloads_are_filtered_by_key_before_validation(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, match_payloads=make_payloads(*map(match, (1, "2", 3)), None)
    )
    keys_df = spark.sql("SELECT 2L AS match_id")
    filtered_df = filter_payloads_by_key(
        scan_table(spark, data_dir, "match_payloads"), MATCH, keys_df
    )
    assert collect_sorted(filtered_df, "fetch_id") == [(2,)]
    plan_below_join = get_executed_plan(
        parse_unique_documents(filtered_df, MATCH)
    ).partition("LeftSemi")[2]
    assert plan_below_join.count("from_json") == 1


def test_batch_key_ranges_are_pushed_down_to_history_scan(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    spark.range(0, 64_000, numPartitions=64).write.parquet(str(tmp_path / "history"))
    history_df = spark.read.parquet(str(tmp_path / "history"))
    batch_df = spark.range(60_000, 70_000, 7).union(spark.range(5, 6))
    filtered_df = keys.prefilter_history(history_df, batch_df, "id")
    assert collect_sorted(filtered_df) == collect_sorted(batch_df.filter("id < 64000"))
    assert "And(GreaterThanOrEqual(id,5),LessThanOrEqual(id,5))" in get_executed_plan(
        filtered_df
    )


def test_explode_pairs_distributes_large_match_across_partitions(spark):
    sides_df = spark.range(1).selectExpr(
        "sequence(1, 1500) AS one", "sequence(1501, 3000) AS other"
    )
    pairs_df = explode_pairs(materialize(sides_df), "one", "other")
    partition_sizes = [
        size for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == pairs_df.distinct().count() == 1500**2
        and max(partition_sizes) < 0.3 * 1500**2
    )


def test_nearest_uses_bounded_memory_with_high_cardinality_hero_ids():
    heroes = [
        list(range(100 * account_id, 100 * account_id + 104))
        for account_id in range(1_000)
    ]
    weights = [[1.0] * 104] * 1_000
    hero_pools = pa.record_batch(
        {"account_id": range(1_000), "heroes": heroes, "weights": weights}
    )
    tracemalloc.start()
    neighbours = nearest(hero_pools, hero_pools, 5)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert neighbours["similarity"].to_pylist() == pytest.approx([4 / 104] * 1_998)
    assert peak_bytes < 64 * 2**20


def test_group_distances_converges_quickly_on_long_chain(spark, configure, monkeypatch):
    search_calls = []
    original_search = graphs._local_search
    monkeypatch.setattr(
        graphs,
        "_local_search",
        lambda rows: search_calls.append(1) or original_search(rows),
    )
    configure(TINY_PARTITIONS_CONF)
    links_df = spark.range(2_000).selectExpr(
        "id AS link", "explode(array(id, id + 1)) AS node"
    )
    distances_df = graphs.group_distances(
        links_df, ["link"], spark.range(0, 2_001, 2_000).toDF("node")
    )
    assert collect_sorted(distances_df) == [
        (n, min(n, 2_000 - n), 2_000 * (n > 1_000)) for n in range(2_001)
    ]
    assert len(search_calls) < 8


def test_teammate_distance_corrects_suboptimal_partition_local_paths(
    spark, tmp_path, configure
):
    configure(TINY_PARTITIONS_CONF)
    rng = random.Random(1)
    facts = [
        {
            "match_id": match_id,
            "team_id": 2163 if match_id < 2 else 1 + match_id % 7,
            "account_id": account_id,
        }
        for match_id in range(330)
        for account_id in rng.sample(range(400), rng.choice([2, 2, 3]))
    ]
    data_dir = write_tables(tmp_path, player_match_history=facts)
    distances_df = discover_jobs()["teammate_distance"](spark, data_dir)
    assert_matches_definition(distances_df, "teammate_distance", data_dir)


@pytest.mark.parametrize(
    "job", ["team_strength_fit", "team_elo_ratings", "draft_hero_effects"]
)
def test_fit_iterations_do_not_broadcast(spark, tmp_path, monkeypatch, job):
    plans, original_write = [], reuse.write_measured

    def record_plan_and_write(df, path, **metrics):
        plans.append(get_executed_plan(df))
        return original_write(df, path, **metrics)

    monkeypatch.setattr(reuse, "write_measured", record_plan_and_write)
    monkeypatch.setattr(roster, "MAX_ROSTER", 0)
    matches = [
        {
            "match_id": i,
            "start_time": 10 * i * WEEK,
            "radiant_win": i > 0,
            "win_flag": i > 0,
        }
        | {"radiant_team_id": 1, "dire_team_id": 2, "account_id": 1, "hero_id": 1}
        for i in range(3)
    ]
    discover_jobs()[job](
        spark,
        write_tables(tmp_path, match_history=matches, player_match_history=matches),
    )
    _, *iteration_plans = plans
    assert len(iteration_plans) > 1 and not any(
        "Broadcast" in plan for plan in iteration_plans
    )


def test_scratch_tables_do_not_accumulate_across_iterations(spark, awkward_dir):
    def count_leftover_tables(action) -> int:
        scratch_dir = Path(
            generate_scratch_path(spark, "table").removeprefix("file:")
        ).parent
        existing_tables = set(scratch_dir.glob("table-*"))
        action()
        return len(set(scratch_dir.glob("table-*")) - existing_tables)

    matches_df = scan_table(spark, awkward_dir, "match_history")
    assert count_leftover_tables(
        lambda: compute_pagerank(matches_df, 1)
    ) == count_leftover_tables(lambda: compute_pagerank(matches_df, 5))
    assert (
        count_leftover_tables(
            lambda: discover_jobs()["team_strength_fit"](spark, awkward_dir)
        )
        == 2
    )
    assert (
        count_leftover_tables(
            lambda: discover_jobs()["stream_warehouse_refresh"](spark, awkward_dir)
        )
        == 0
    )
