"""Check that approximate and randomly sampled reports stay within their documented bounds."""

import math

from fieldledger.operators.reports import sample_drafts
from fieldledger.plans.reports import jobs
from fieldledger.sources.tables import Tables
from tests.made_up import point, make_sighting
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    group_by_key,
    read_input_rows,
    index_by_key,
    collect_rows,
)


def assert_close_to_true_sizes(spark, data_dir):
    estimates = index_by_key(
        collect_rows(jobs.estimate_import_size(spark, data_dir)), "id_dataset"
    )
    for reference_row in run_reference_sql(data_dir, "exact_import_size"):
        estimate = estimates.pop(reference_row["id_dataset"])
        assert estimate["n_rows"] == reference_row["n_rows"]
        for metric in ("surveys", "shapes", "taxa"):
            exact_count = reference_row[f"n_{metric}"]
            assert abs(estimate[f"est_{metric}"] - exact_count) <= (
                max(3, 0.05 * exact_count) if exact_count else 0
            )
    assert not estimates


def assert_close_to_true_quantiles(spark, data_dir):
    rows_with_counts = [
        row
        for row in read_input_rows(data_dir, "occurrence_staging")
        if None not in (row["cd_nom"], row["count_max"])
        and not row["presence"]
        and row["count_max"] >= 0
    ]
    thresholds = index_by_key(
        collect_rows(jobs.approx_count_thresholds(spark, data_dir)), "cd_nom"
    )
    for (taxon,), rows in group_by_key(rows_with_counts, "cd_nom").items():
        actual, counts = thresholds.pop(taxon), [row["count_max"] for row in rows]
        assert (actual["n_rows"], actual["n_above"]) == (
            len(counts),
            sum(count > actual["p99"] for count in counts),
        )
        assert actual["p50"] <= actual["p99"]
        for quantile, value in ((0.5, actual["p50"]), (0.99, actual["p99"])):
            assert value in counts
            assert (
                sum(count < value for count in counts)
                <= (quantile + 0.002) * len(counts) + 1
            )
            assert (
                sum(count <= value for count in counts)
                >= (quantile - 0.002) * len(counts) - 1
            )
    assert not thresholds


def test_estimates_are_within_tolerance_on_full_tables(spark, data_dir):
    assert_close_to_true_sizes(spark, data_dir)
    assert_close_to_true_quantiles(spark, data_dir)


def test_estimates_are_within_tolerance_when_group_exceeds_sketch_exact_range(
    spark, tables
):
    input_dir = tables(
        occurrence_staging=[
            make_sighting(n, geom_local=point(n % 20_000, 0), count_max=n * 7 % 9973)
            for n in range(30_000)
        ]
    )
    assert_close_to_true_sizes(spark, input_dir)
    assert_close_to_true_quantiles(spark, input_dir)


def test_review_sample_is_complete_unbiased_and_deterministic(spark, data_dir):
    sample = collect_rows(jobs.sample_rows_for_review(spark, data_dir))
    drafts = [
        row
        for row in read_input_rows(data_dir, "occurrence_staging")
        if not row["import_valid"] and not row["date_import"]
    ]
    samples_by_dataset = group_by_key(sample, "id_dataset")
    centered_ranks = []
    for dataset, rows in group_by_key(drafts, "id_dataset").items():
        fids, sampled_by_fid = sorted(row["fid"] for row in rows), index_by_key(
            samples_by_dataset.pop(dataset), "fid"
        )
        assert sorted(row["draw_no"] for row in sampled_by_fid.values()) == list(
            range(1, min(20, len(fids)) + 1)
        )
        assert {row["n_drafts"] for row in sampled_by_fid.values()} == {len(fids)}
        centered_ranks += [
            (fids.index(fid) + 0.5) / len(fids) - 0.5 for fid in sampled_by_fid
        ]
    assert not samples_by_dataset
    assert abs(sum(centered_ranks)) <= 1.5 * math.sqrt(len(centered_ranks))
    repartitioned_df = Tables(spark, data_dir).occurrence_staging.repartition(
        5, "cd_nom"
    )
    assert_same_rows(collect_rows(sample_drafts(repartitioned_df)), sample)
