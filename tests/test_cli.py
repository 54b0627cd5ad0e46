"""Test the command-line interface."""

import inspect

import pytest

from sunledger import cli
from sunledger.sources.archive import Archive
from tests.builders import NOON, utc_datetime, inverter, payload, collect_sorted_rows


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_required_parameter_has_an_option(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    usage = capsys.readouterr().out.upper()
    for name, parameter in inspect.signature(cli.COMMANDS[command]).parameters.items():
        if parameter.default is parameter.empty and name != "spark":
            assert name.upper() in usage


def test_flush_single_collector_buffer(spark, tmp_path):
    buffers, archive, bucket, output = (str(tmp_path / name) for name in "abcd")
    (incoming := tmp_path / "a" / "incoming").mkdir(parents=True)
    (incoming / f"{NOON}.json").write_text(payload(inverter()))
    path_args = [
        "--buffers",
        buffers,
        "--archive",
        archive,
        "--target",
        bucket,
        "--output",
        output,
    ]

    cli.main(
        [
            "flush",
            *path_args,
            "--flush-minutes",
            "5",
            "--as-of",
            str(utc_datetime(NOON + 400)),
        ],
        spark,
    )

    assert collect_sorted_rows(spark.read.parquet(output), "gateway_id", "outcome") == [
        (0, "written")
    ]
    assert collect_sorted_rows(Archive(spark, bucket).read(), "serial_number") == [
        ("A",)
    ]
    with pytest.raises(SystemExit, match="nowhere"):
        cli.main(
            ["publish", "--archive", archive, "--target", "nowhere://bucket"], spark
        )


def test_report_prints_to_stdout(spark, snapshot, capsys):
    cli.main(
        ["report", "flush_due", "--data", snapshot, "--as-of", "2026-02-01T02:00"],
        spark,
    )
    assert "age_minutes" in capsys.readouterr().out


def test_report_accepts_only_supported_options(spark, snapshot, tmp_path):
    args = [
        "--data",
        snapshot,
        "--since",
        "2030-01-01",
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(["report", "filter_since", *args], spark)
    assert spark.read.parquet(str(tmp_path / "out")).isEmpty()
    with pytest.raises(ValueError, match="flush_due takes no since"):
        cli.main(["report", "flush_due", *args], spark)
