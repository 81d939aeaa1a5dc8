"""Tests for fid lineage in stored JSON. All payloads are synthetic, and some are deliberately malformed."""

import json

from pyspark.sql import functions as F

from fieldledger.operators import lineage
from fieldledger.plans.upkeep.jobs import merge_lookalike_surveys
from fieldledger.sources.tables import Tables
from tests.made_up import BASE_DATETIME
from tests.support import read_input_rows

INVALID_JSON_OBJECTS = [
    '{"fids_import":[1]}] x',
    '{"fids_import":[1]},{}',
    '{"fid_import":1} x',
    '{"fid_import":1',
    "[1]",
    "",
    None,
]
EXPECTED_WITHOUT_LINEAGE = {
    '{"fid_import":1,"u":{"a":1,"a":2}}': '{"u":{"a":1,"a":2}}',
    '{"n":%s,"fid_import":null,"far":1e400}'
    % ("12345" * 9): '{"n":%s,"far":1e400}'
    % ("12345" * 9),
    ' {"🙂":"},\\"[","fids_import":[[1],{}],"u":[{"fid_import":2},3]}\n': '{"🙂":"},\\"[","u":[{"fid_import":2},3]}',
    '{ "fid\\u005fimport" : 1 , "fid_import":2, "":0.10}': '{ "":0.10}',
    '{"fids_import": [1, 2]}': "{}",
    '{"a": 1 }': '{"a": 1 }',
}


def make_entities_df(spark, payloads):
    return spark.createDataFrame(
        [(1, 1, payload, payload) for payload in payloads],
        "id_releve long, id_occurrence long, additional_fields string, given string",
    )


def test_strip_lineage_preserves_other_json_fields_verbatim(spark):
    expected_by_input = EXPECTED_WITHOUT_LINEAGE | dict(
        zip(INVALID_JSON_OBJECTS, INVALID_JSON_OBJECTS)
    )
    result = lineage.strip_lineage(make_entities_df(spark, expected_by_input)).collect()
    assert {row.given: row.additional_fields for row in result} == expected_by_input
    assert all(row.stripped == (row.given != row.additional_fields) for row in result)


def test_malformed_json_yields_no_fids(spark):
    malformed_df = make_entities_df(spark, INVALID_JSON_OBJECTS)
    assert (
        lineage.survey_claims(malformed_df).collect()
        == lineage.occurrence_claims(malformed_df).collect()
        == []
    )


def test_merged_survey_with_over_a_million_rows_preserves_all_fids(spark, tables, out):
    n_rows = 1_000_002
    survey_date = BASE_DATETIME.date()
    payloads = [
        json.dumps({"fids_import": list(range(offset, n_rows, 2)), **extra_fields})
        for offset, extra_fields in enumerate([{"u": 1}, {}])
    ]
    surveys = [
        {
            "id_releve": survey_id,
            "id_dataset": 1,
            "date_min": survey_date,
            "date_max": survey_date,
            "additional_fields": payload,
        }
        for survey_id, payload in enumerate(payloads, 1)
    ]
    merge_lookalike_surveys(spark, tables(stored_surveys=surveys), str(out))
    (merged_survey,) = read_input_rows(out, "stored_surveys")
    assert json.loads(merged_survey["additional_fields"]) == {
        "fids_import": list(range(n_rows)),
        "u": 1,
    }
    staging_df = spark.range(n_rows).select(
        F.col("id").alias("fid"), F.lit(None).cast("long").alias("id_releve")
    )
    linked_df = lineage.link_survey_ids(
        staging_df, Tables(spark, str(out)).stored_surveys
    )
    assert linked_df.where("id_releve = 1").count() == n_rows
