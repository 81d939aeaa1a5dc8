import numpy as np
import pyarrow as pa
import pytest

from fieldledger.llm import postings
from fieldledger.llm.postings import Postings, find_shared_postings

EXPECTED_POSTINGS = [
    row
    for doc_id in range(4_000)
    for row in ((doc_id, 1, doc_id & ~1, False), (doc_id, 2, 0, True))
]


def collect_bucketed_postings(spark) -> list:
    def build_unique_paired_and_hot_postings(batch):
        ids = batch["doc_id"].to_numpy()
        keys = np.column_stack((10**6 + ids, ids // 2, np.full(len(ids), -1))).ravel()
        return Postings(
            keys, np.repeat(ids, 3), np.tile(np.arange(3, dtype=np.int32), len(ids))
        )

    docs = spark.range(4_000).selectExpr("id AS doc_id", "'' AS text")
    shared_postings_df = find_shared_postings(
        docs, build_unique_paired_and_hot_postings, bucket_postings=600
    )
    return shared_postings_df.selectExpr(
        "doc_id", "position", "first_doc", "hot", "spark_partition_id() AS task"
    ).collect()


def test_bucket_count_scales_with_postings_and_hot_key_spans_partitions(spark):
    rows = collect_bucketed_postings(spark)
    assert sorted(row[:4] for row in rows) == EXPECTED_POSTINGS
    assert len({row.task for row in rows if row.hot}) >= 20


@pytest.mark.parametrize(("fan_out", "max_tasks"), [(3, 7), (6, 6)])
def test_two_stage_shuffle_and_task_limit_preserve_postings(
    spark, monkeypatch, fan_out, max_tasks
):
    monkeypatch.setattr(postings, "FAN_OUT", fan_out)
    monkeypatch.setattr(postings, "MAX_TASKS", max_tasks)
    rows = collect_bucketed_postings(spark)
    assert sorted(row[:4] for row in rows) == EXPECTED_POSTINGS
    assert len({row.task for row in rows if row.hot}) == max_tasks


@pytest.mark.parametrize(
    "ids", [[], [7, 7, 261, 516, 772, 3, -(2**63), 2**63 - 1, -(2**63), -1, 0]]
)
def test_packing_round_trips_arbitrary_doc_ids(ids):
    original = Postings(
        np.arange(len(ids)),
        np.array(ids, np.int64),
        np.arange(len(ids), dtype=np.int32),
    )
    for n_buckets in (1, 3):
        unpacked = postings._unpack_postings(
            pa.table(postings._pack_postings(original, original.key % n_buckets))
        )
        assert sorted(zip(*unpacked)) == list(zip(*original))


def test_consecutive_doc_ids_pack_into_one_byte_each():
    ids = 10**12 + np.arange(50_000)
    packed = postings._pack_postings(
        Postings(ids, ids, np.zeros(len(ids), np.int32)), ids % 100
    )
    assert packed.nbytes < 13.1 * len(ids)
