"""Test each stream on a table split into three micro-batches, with restarts, a batch replay and redelivered files."""

import json

import pyarrow.parquet as pq
import pytest

from fieldledger.sources.folders import Folder
from fieldledger.sources.tables import Tables
from fieldledger.streaming import quarantine, sheets, sightings, synthesis
from fieldledger.streaming.arrivals import Inbox
from tests import expected
from tests.support import (
    assert_ids_match_natural_key,
    assert_same_rows,
    run_reference_sql,
    read_input_rows,
    index_by_key,
    select_columns,
    collect_rows,
    drop_columns,
)


@pytest.fixture
def streamed(spark, data_dir, out, tmp_path):
    def run(stream, table: str) -> list[dict]:
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        landing_dir = tmp_path / "inbox"
        landing_dir.mkdir()

        def write_input_file(file_number: int, *buckets: int) -> None:
            mask = [row_index % 3 in buckets for row_index in range(len(rows))]
            pq.write_table(
                rows.filter(mask) if mask else rows,
                landing_dir / f"envoi été [{file_number}] 100%.parquet",
            )

        def process_available_files() -> None:
            stream.start(
                Inbox(str(landing_dir)),
                Tables(spark, data_dir),
                Folder(spark, str(out)),
            ).awaitTermination()

        write_input_file(0, 0)
        process_available_files()
        write_input_file(1, 1)
        process_available_files()
        # Delete the second batch's commit file so Spark treats the batch as incomplete and replays it.
        for name in ("1", ".1.crc"):
            (out / "progress" / "commits" / name).unlink()
        process_available_files()
        write_input_file(2, 2, 0)
        write_input_file(3, 2)
        process_available_files()
        return collect_rows(stream.result(Folder(spark, str(out))))

    return run


def test_sightings_are_imported_exactly_once_and_grouped_per_batch(
    streamed, data_dir, out
):
    result = streamed(sightings, "occurrence_staging")
    staging = read_input_rows(data_dir, "occurrence_staging")
    expected_rows = [
        row | {"batch_no": n + 1}
        for n in range(3)
        for row in expected.expected_imported_sightings(data_dir, staging[n::3])
    ]
    compared_columns = (
        "fid",
        "id_dataset",
        "cd_nom",
        "nom_cite",
        "count_min",
        "count_max",
        "altitude_min",
        "altitude_max",
    )
    assert_same_rows(
        drop_columns(result, "id_releve", "id_occurrence"),
        select_columns(expected_rows, *compared_columns, "batch_no"),
    )

    result_by_fid = index_by_key(result, "fid")
    assert_ids_match_natural_key(
        [row | result_by_fid[row["fid"]] for row in expected_rows],
        "id_releve",
        "survey_fid",
    )
    assert_ids_match_natural_key(result, "id_occurrence", "fid")
    for id_column in ("id_releve", "id_occurrence"):
        batches = [
            row["batch_no"] for row in sorted(result, key=lambda row: row[id_column])
        ]
        assert batches == sorted(batches)
    assert len(collect_rows(out / "rejects")) == sum(
        map(expected.is_waiting, staging)
    ) - len(result)


def test_each_row_is_routed_to_either_clean_or_quarantine(streamed, data_dir, out):
    assert_same_rows(
        streamed(quarantine, "occurrence_staging"),
        run_reference_sql(data_dir, "broken_rule_counts"),
    )
    output_rows = drop_columns(
        collect_rows(out / "clean") + collect_rows(out / "quarantine"),
        "batch",
        "reasons",
    )
    assert_same_rows(output_rows, read_input_rows(data_dir, "occurrence_staging"))


def test_redelivered_lines_are_deduplicated_with_rocksdb_state_store(
    streamed, data_dir, out
):
    assert_same_rows(
        streamed(sheets, "inventory_sheets"),
        run_reference_sql(data_dir, "workbook_summaries"),
    )
    assert "RocksDB" in (out / "progress" / "offsets" / "0").read_text()


def test_monthly_totals_include_late_arriving_occurrences(
    streamed, data_dir, out, as_if_large
):
    totals = streamed(synthesis, "stored_occurrences")
    assert_same_rows(totals, run_reference_sql(data_dir, "monthly_totals"))
    records = index_by_key(
        collect_rows(out / "synthesis"), "id_occurrence", "counting_no"
    )
    assert len(records) == sum(row["n_records"] for row in totals)
