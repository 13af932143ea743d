"""Tests for warehouse access through published monthly partitions, SQL scripts and the CLI."""

import pyarrow.parquet as pq
import pytest

from matchlake.cli import discover_jobs, main
from matchlake.plans.staging import stage_new_teams
from matchlake.plans.upkeep import adhoc_sql, publish_monthly_player_facts
from matchlake.warehouse.publishing import MonthlyPublisher
from tests.support.builders import make_payloads, write_tables
from tests.support.checks import get_file_mtimes, collect_sorted


def test_republishing_a_month_leaves_other_partitions_unchanged(spark, tmp_path, root):
    def write_player_facts(kills, *start_times):
        fields = {"account_id": 1, "kills": kills, "deaths": 0, "assists": 0}
        facts = [
            {"match_id": i, "start_time": start_time, **fields}
            for i, start_time in enumerate(start_times)
        ]
        return write_tables(tmp_path / f"kills-{kills}", player_match_history=facts)

    february_end = 1_709_251_199
    march_start = 1_709_251_200
    publish_monthly_player_facts(
        spark, write_player_facts(1, february_end, march_start, None), root
    )
    partitions_before = MonthlyPublisher(spark, root).folders()
    mtimes_before = get_file_mtimes(root)
    assert sorted(partitions_before) == ["2024-02", "2024-03", "unknown"]

    revised_dir = write_player_facts(5, february_end, march_start, march_start)
    totals_df = publish_monthly_player_facts(
        spark, revised_dir, root, months=["2024-03", "unknown"]
    )
    assert collect_sorted(totals_df, "match_month", "kda_sum") == [
        ("2024-02", 1.0),
        ("2024-03", 10.0),
    ]
    partitions_after = MonthlyPublisher(spark, root).folders()
    assert partitions_after["2024-02"] == partitions_before["2024-02"]
    assert pq.read_table(partitions_after["2024-03"])["kills"].to_pylist() == [5, 5]
    assert mtimes_before.items() <= get_file_mtimes(root).items()


def test_sql_script_splits_only_on_statement_terminators(spark, tmp_path):
    data_dir = write_tables(tmp_path, known_teams=[{"team_id": 1, "team_name": "a;b"}])
    script = tmp_path / "question.sql"
    script.write_text("""/** Who's there; anyone? **/
        CREATE OR REPLACE TEMP VIEW found AS SELECT * FROM dim_teams WHERE team_name = 'a;b';
        SELECT team_id AS `;`, 'it\\'s;' FROM found; -- the end;
        """)
    assert adhoc_sql(spark, data_dir, script_path=str(script)).collect() == [
        (1, "it's;")
    ]
    with pytest.raises(ValueError, match="no statement"):
        adhoc_sql(spark, data_dir, sql="-- nothing")


def test_adhoc_sql_can_query_staging_and_quarantine_tables(spark, tmp_path, root):
    data_dir = write_tables(tmp_path, team_payloads=make_payloads({"team_id": 1}, {}))
    stage_new_teams(spark, data_dir, root)
    sql = "SELECT string(team_id) AS seen FROM stg_teams UNION SELECT reason FROM rejected_payloads"
    assert collect_sorted(adhoc_sql(spark, root, sql)) == [("1",), ("no_key",)]


def test_cli_prints_query_result(spark, awkward_dir, capsys):
    main(
        ["adhoc_sql", awkward_dir, "--sql", "SELECT count(*) AS heroes FROM dim_heroes"]
    )
    assert "|     5|" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(capsys.readouterr().out.split()) >= set(discover_jobs())
