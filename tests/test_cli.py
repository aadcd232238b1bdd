"""Tests for the command-line interface."""

from datetime import UTC, datetime

from threadflow import cli
from threadflow.jobs import extraction


def parse_cli_args(*args: str) -> dict:
    return vars(cli.build_parser().parse_args(args))


def test_job_parameters_become_typed_options():
    options = parse_cli_args(
        "poll_and_publish_stream", "in", "--communities", "a", "b", "--follow"
    )
    assert options["job"] is extraction.poll_and_publish_stream
    assert (options["communities"], options["follow"]) == (["a", "b"], True)
    assert (options["pause_seconds"], options["listing_size"]) == (60, 5)
    assert parse_cli_args("topic_count_selection", "in", "--sizes", "3", "4")[
        "sizes"
    ] == [3, 4]
    cutoff = parse_cli_args("layers_replay_from_start", "in", "--cut", "2025-03-05")[
        "cut"
    ]
    assert cutoff == datetime(2025, 3, 5, tzinfo=UTC)


def test_runs_job_and_saves_result(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda master: spark)
    cli.main(
        [
            "top_terms_by_category",
            odd_dir,
            "--limit",
            "1",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert {
        row.rank for row in spark.read.parquet(str(tmp_path / "top")).collect()
    } == {1}
