"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from cartilha.cli import build_parser, main
from cartilha.jobs import JOBS
from tests.tables import add_file, make_message, make_pupil, make_submission


def test_help_lists_every_job_with_its_description():
    help_text = build_parser().format_help()
    for name, job in JOBS.items():
        assert name in help_text and job.__doc__.splitlines()[0] in help_text


def test_options_are_typed():
    dir_args = ["--raw-dir", "raw", "--lake-dir", "lake"]
    parse = build_parser().parse_args
    args = parse(["approx_score_quantiles", *dir_args, "--percentiles", "5", "95"])
    assert args.percentiles == [5, 95]
    with pytest.raises(SystemExit):
        parse(["publish_state_events", *dir_args, "--year", "last"])


def test_job_prints_and_writes_its_result(
    spark, raw_dir_with, lake_dir, tmp_path, capsys
):
    dir_args = [
        "--raw-dir",
        raw_dir_with(alunos=[make_pupil()]),
        "--lake-dir",
        lake_dir,
    ]
    output = str(tmp_path / "result")
    main(
        [
            "check_official_indicator",
            *dir_args,
            "--announced",
            "2024=100",
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).collect() == [(2024, 1, 100.0, 100.0, 0.0, True)]
    assert "expected_rate" in capsys.readouterr().out


def test_failed_checks_exit_with_error_only_in_strict_mode(
    spark, raw_dir_with, lake_dir
):
    dir_args = [
        "--raw-dir",
        raw_dir_with(alunos=[make_pupil()]),
        "--lake-dir",
        lake_dir,
    ]
    check_args = ["check_official_indicator", *dir_args, "--announced"]
    main([*check_args, "2024=50"])
    main([*check_args, "2024=100", "--strict"])
    with pytest.raises(SystemExit, match="1 of its tests"):
        main([*check_args, "2024=50", "--strict"])


def test_batch_files_option_limits_files_per_micro_batch(spark, raw_dir_with, lake_dir):
    raw_dir = raw_dir_with(mensagens_alunos=[make_message(0, make_submission())])
    for message_id in (1, 2):
        add_file(
            raw_dir, "mensagens_alunos", [make_message(message_id, make_submission())]
        )
    dir_args = ["--raw-dir", raw_dir, "--lake-dir", lake_dir]
    main(["stream_land_submissions", *dir_args, "--batch-files", "2", "--show", "0"])
    assert spark.read.parquet(f"{lake_dir}/bronze/alunos_streaming").count() == 3
    assert len(list(Path(lake_dir).glob("_progress/**/commits/[0-9]"))) == 2
