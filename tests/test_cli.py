"""End-to-end CLI tests, from log files to query results."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from logweir import cli
from logweir.streaming.rollups import read_live_totals
from tests.made_up import SAMPLE_LOG_LINE


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command on the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str, *extra_args: str) -> str:
        cli.main([*command.split(), *extra_args])
        return capsys.readouterr().out

    return run_command


def test_list_describes_every_query(run):
    assert len(run("list").splitlines()) == len(cli.QUERIES)


def test_query_guide_lists_every_query():
    guide = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert re.findall(r"^\| `(\w+)`", guide, re.MULTILINE) == list(cli.QUERIES)


def test_ingests_and_queries_logs_end_to_end(run, spark, tmp_path):
    (tmp_path / "web.log.1").write_text(f"{SAMPLE_LOG_LINE}\njunk\n{SAMPLE_LOG_LINE}\n")
    logs_arg = f"--logs {tmp_path}/web.log.*"
    table_path = f"{tmp_path}/stored_logs.parquet"
    output_args = f"--table {table_path} --quarantine {tmp_path}/bad"

    run(f"ship {logs_arg} --topic {tmp_path}/topic --progress {tmp_path}/shipped")
    assert "192.0.2.7" in run(
        f"ingest --topic {tmp_path}/topic {output_args} --progress {tmp_path}/stored --print"
    )
    run(f"backfill {logs_arg} {output_args}")
    run(
        f"maintain live-totals --input {table_path} --output {tmp_path}/live --progress {tmp_path}/counted"
    )

    assert read_live_totals(spark, f"{tmp_path}/live").first().row_count == 4
    assert "|4 " in run(f"run count_logs --data {tmp_path}")
    assert "|page=2" in run(
        f"sql {logs_arg}", "SELECT parse_log(line)['param'] AS param FROM raw_logs"
    )

    date_range_args = "--set start=2025-06-18T00:00 --set end=2025-06-19T00:00"
    run(
        f"run scan_log_table --data {tmp_path} {date_range_args} --save {tmp_path}/june"
    )
    assert spark.read.parquet(f"{tmp_path}/june").count() == 4


def test_maintenance_compacts_files_and_show_prints_merged_rollups(run, tmp_path):
    table_path = f"{tmp_path}/logs"
    rollup_args = f"--output {tmp_path}/minutes --progress {tmp_path}/progress"
    for host in "ab":
        (tmp_path / f"{host}.log").write_text(
            f"{SAMPLE_LOG_LINE}\n{SAMPLE_LOG_LINE.replace('- -', '- ann')}\n"
        )
        run(
            f"backfill --logs {tmp_path}/*.log --table {table_path} --quarantine {tmp_path}/bad"
        )
        run(f"recover --table {table_path} --quarantine {tmp_path}/bad")
        run(f"maintain minute-rollups --input {table_path} {rollup_args}")
        run(f"compact --table {table_path} --date 2025-06-18")
    assert len(list(tmp_path.glob("logs/log_date=*/part-*"))) == 1
    assert "|/api/contacts|4" in run(
        f"show minutes_interface --output {tmp_path}/minutes"
    )


def test_rejects_unknown_parameter(run, tmp_path):
    with pytest.raises(SystemExit, match="range_seconds, step_seconds"):
        run(f"run counter_rates --data {tmp_path} --set step=5")


def test_compares_baseline_and_candidate_runs(run, tmp_path):
    for name, load_time in (("old", 200), ("new", 150)):
        metrics_dir = tmp_path / name / "collected" / "grafana"
        metrics_dir.mkdir(parents=True)
        (metrics_dir / "dashboard_metrics.csv").write_text(
            f"timestamp,id,a,b,c\n5,main,{load_time},0,0\n"
        )
    stdout = run(
        f"compare --baseline {tmp_path}/old --candidate {tmp_path}/new --output {tmp_path}/output"
    )
    assert "|dashboard_load|200.0|150.0|-25.0|faster|" in stdout.replace(" ", "")
    assert "missing" in run(f"show inputs --output {tmp_path}/output")
