"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from tests.support import data_dir, write_raw_csv, stored
from tillhouse.cli import main
from tillhouse.entities import EVENTS, ORDERS


@pytest.fixture
def command(spark, capsys):
    """Return a function that runs a CLI command, asserts its exit status and returns its parsed JSON output."""

    def run(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


def test_individual_jobs_with_custom_bronze_path(store, tmp_path, command):
    bronze_args = ("--bronze", tmp_path / "archive")
    write_raw_csv(store, ORDERS, "store=1", {"quantity": "2.0"})
    assert (
        command("uploads", tmp_path, "--landing", store.raw, *bronze_args)[0]["orders"]
        == 1
    )
    assert command("ingest", tmp_path, *bronze_args)[0]["row_counts"]["orders"] == 1
    assert command("compact", tmp_path, *bronze_args)[0]["orders"] == 1
    assert (
        command("transform", tmp_path, *bronze_args)[0]["row_counts"][
            "orders_rejected_rows"
        ]
        == 1
    )
    repair_args = ("--repair", "quantity", "int(double(quantity))")
    assert command("release", tmp_path, "orders", *repair_args) == [
        {"released_rows": 1}
    ]


def test_stream_counts_input_rows_beyond_progress_retention_limit(
    store, tmp_path, command, setting
):
    setting("spark.sql.streaming.numRecentProgressUpdates", 2)
    for day in (1, 2, 3):
        write_raw_csv(store, EVENTS, f"batch_date=2025-05-0{day}", {}, {})
    assert (
        command("stream", tmp_path, "distinct_events", "--files-per-batch", 1)[0][
            "input_rows"
        ]
        == 6
    )


def test_plan_saves_its_result(tmp_path, command):
    output = command("plan", "quality_gate", data_dir("sf0.001"), tmp_path / "gate")
    assert output == [{"plan": "quality_gate", "rows": 10}]
