import datetime

import pytest

from fieldledger.cli import JOBS, main
from fieldledger.plans.importing.command import IMPORTS, run_imports_command
from tests.made_up import polygon, make_sighting, square, make_transect_row
from tests.support import collect_rows


@pytest.fixture
def data(tables):
    sheet_row = {
        "workbook": "a.xlsx",
        "dataset_label": "Marais",
        "digitiser_label": "Martin Alex",
        "cd_nom": "10",
    }
    return tables(
        occurrence_staging=[
            make_sighting(1, observers=[1, 2, 88]),
            make_sighting(2, observers=[2, 1]),
            make_sighting(3, count_min=-1),
        ],
        transect_staging=[make_transect_row(1), make_transect_row(2, determiner=None)],
        inventory_sheets=[
            sheet_row | {"line_no": 1, "date_min": "01/05/2024"},
            sheet_row | {"line_no": 2, "date_min": "mai"},
        ],
        dataset_sites=[
            {
                "id_cor_dataset_site": 1,
                "id_area": 1,
                "id_dataset": 1,
                "geom": polygon(square(0, 0, 9)),
            }
        ],
    )


def test_failed_import_publishes_no_invalid_output_and_rerun_completes(
    spark, data, out, capsys
):
    argv = [
        "import",
        *IMPORTS,
        "--input",
        data,
        "--output",
        str(out),
        "--run-date",
        "2030-02-03",
    ]
    assert main([*argv, "--on-error", "fail"]) == 1
    assert "range:count_min" in capsys.readouterr().err
    for job in ("import_occurrences", "import_site_inventory"):
        assert [path.name for path in (out / job).iterdir()] == ["work"]

    assert main(argv) == 0
    summary = {
        (row["job"], row["output_name"]): (row["n_rows"], row["added_rows"])
        for row in collect_rows(out / "summary")
    }
    assert len(summary) == 19
    assert summary["import_occurrences", "survey_observers"] == (3, 3)
    assert summary["import_site_inventory", "rejects"] == (1, 1)
    assert summary["import_transects", "visits"] == (2, 0)
    assert summary["import_transects", "rejects"] == (0, 0)
    assert {
        row["date_import"]
        for row in collect_rows(out / "import_occurrences" / "staging")
    } == {
        datetime.date(2030, 2, 3),
        None,
    }

    rerun_summary = collect_rows(run_imports_command(spark, data, str(out)))
    assert {
        (row["job"], row["output_name"]): (row["n_rows"], row["rerun_rows"])
        for row in rerun_summary
    } == {output: (n_rows, 0) for output, (n_rows, _) in summary.items()}


def test_rejects_unknown_jobs_and_missing_tables_before_writing(
    spark, data, out, tmp_path, capsys
):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "import",
                "import_transects",
                "import_everything",
                "--input",
                data,
                "--output",
                str(out),
            ]
        )
    assert (
        main(
            [
                "import",
                "import_transects",
                "--input",
                str(tmp_path),
                "--output",
                str(out),
            ]
        )
        == 1
    )
    assert "transect_staging" in capsys.readouterr().err
    assert not out.exists()


def test_runs_and_lists_jobs_by_name(spark, data, out, capsys):
    assert (
        main(
            [
                "run",
                "validate_occurrence_staging",
                "--input",
                data,
                "--output",
                str(out),
            ]
        )
        == 0
    )
    assert collect_rows(out / "validate_occurrence_staging_result") == [
        {"fid": 3, "rule": "range", "column_name": "count_min", "run": 1}
    ]
    assert len(collect_rows(out / "clean.parquet")) == 2
    capsys.readouterr()
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_runs_stream_by_name(spark, data, out):
    source_glob = f"{data}/inventory_sheets*"
    assert (
        main(
            [
                "stream",
                "sheets",
                "--inbox",
                source_glob,
                "--files-per-batch",
                "1",
                "--input",
                data,
                "--output",
                str(out),
            ]
        )
        == 0
    )
    assert len(collect_rows(out / "lines")) == 2
