import pytest

from dealcast import cli
from dealcast.catalog import discover_jobs
from dealcast.sources.csv_files import read_csv
from dealcast.sources.workspace import Workspace


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(discover_jobs())


def test_output_table_defaults_to_job_name(spark, tiny_data, tmp_path):
    cli.main(
        [
            "run",
            "random_split",
            "--data",
            tiny_data,
            "--output",
            str(tmp_path),
            "--set",
            "holdout_share=1",
        ]
    )
    assert {
        row.role
        for row in Workspace(spark, str(tmp_path))
        .table("random_split")
        .read()
        .collect()
    } == {"holdout"}


def test_slice_from_zero_exports_leading_rows_with_row_number_first(
    spark, tiny_data, tmp_path
):
    cli.main(
        [
            "run",
            "slice_periods",
            "--data",
            tiny_data,
            "--output",
            str(tmp_path),
            "--set",
            "start=0",
            "--set",
            "stop=3",
        ]
    )
    exported_df = read_csv(
        spark, Workspace(spark, str(tmp_path)).export("period_slice").location()
    )
    assert sorted(row[0] for row in exported_df.collect()) == [0, 1, 2]


def test_unknown_option_fails_fast(tiny_data, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "random_split",
                "--data",
                tiny_data,
                "--output",
                str(tmp_path),
                "--set",
                "colour=red",
            ]
        )
    assert "colour" in capsys.readouterr().err
