"""Test exact deduplication and its hash index against a pure-Python reference."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.llm.exact_dedup import (
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tallyhouse.llm.hash_buckets import KEY_BITS, Directory
from tests.frames import to_multiset
from tests.llm.corpus import ascii_lower, documents, make_edge_case_rows, prose

ROWS = [
    *make_edge_case_rows(),
    *[(200 + i, prose(i % 70, 20)) for i in range(100)],
    *[(400 + i, "A Third" if i % 2 else "a third") for i in range(60)],
    *[(500, "É"), (501, "é"), (502, "x ")],
]


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("key_bits", [KEY_BITS, 4], ids=["full keys", "colliding keys"])
def test_matches_reference_with_bucket_splits_and_hash_collisions(
    spark, tmp_path, key_bits
):
    index = TextIndex(spark, str(tmp_path), bucket_bytes=1000, key_bits=key_bits)
    assert to_multiset(
        index.add(documents(spark, ROWS)).drop("row_key")
    ) == to_multiset(reference_exact_dedup(ROWS))
    buckets = index.directory().orderBy("first_key").collect()
    end_keys = [
        bucket.first_key + (1 << (KEY_BITS - bucket.depth)) for bucket in buckets
    ]
    assert len(buckets) > 8 and [
        *(bucket.first_key for bucket in buckets),
        1 << KEY_BITS,
    ] == [0, *end_keys]


def test_keeps_one_complete_row_per_text(spark):
    df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.dtypes == df.dtypes and to_multiset(deduped_df) <= to_multiset(df)
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        row[:1] for row in reference_exact_dedup(ROWS) if row[3]
    )


def test_unique_rows_are_not_shuffled(spark):
    df = spark.range(0, 200, numPartitions=5).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    id_and_partition = ["doc_id", F.spark_partition_id()]
    deduped_df = drop_exact_duplicates(df.replace("0", "C7"))
    assert to_multiset(deduped_df.select(*id_and_partition)) == to_multiset(
        df.select(*id_and_partition).filter("doc_id > 0")
    )


def test_case_folding_can_be_disabled(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(1, "a"), (2, "A"), (3, "a")]), fold_case=False
    )
    assert to_multiset(result_df.select("doc_id", "keep_id")) == to_multiset(
        [(1, 3), (2, 2), (3, 3)]
    )


def test_incremental_load_matches_indexed_texts_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    index = TextIndex(spark, str(tmp_path), bucket_bytes=1000)
    assert index.add(documents(spark, [])).isEmpty()
    index.add(documents(spark, ROWS))
    buckets_before = to_multiset(index.directory().drop("touched"))
    with pytest.raises(PySparkException, match="stopped"):
        index.add(
            documents(spark, ROWS).filter(
                F.assert_true(F.col("doc_id") < 0, "stopped").isNull()
            )
        )

    result_df = index.add(
        documents(spark, [(7, "A THIRD"), (900, "twice"), (901, "new")])
    )

    expected = [(7, 459, 61, False), (900, 900, 3, True), (901, 901, 1, True)]
    assert to_multiset(
        result_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == to_multiset(expected)
    assert (
        1
        <= (buckets_before - to_multiset(index.directory().drop("touched"))).total()
        <= 3
    )
    with pytest.raises(ValueError, match="built with"):
        TextIndex(spark, str(tmp_path), fold_case=False).directory()


def test_directory_doubles_only_when_bucket_at_global_depth_splits():
    directory = Directory(0, 0, [])
    rng = random.Random(0)
    keys = [rng.getrandbits(KEY_BITS) for _ in range(500)]
    for key in keys:
        bucket = directory.bucket_of(key)
        bucket.find_or_add(key, b"text")
        directory.split_overfull(bucket, 1000)
    buckets = list(directory.buckets(0, 1 << KEY_BITS))
    assert (
        directory.depth
        == max(bucket.depth for bucket in buckets)
        > min(bucket.depth for bucket in buckets)
    )
    assert all(bucket.size <= 1000 for bucket in buckets)
    assert all(key in directory.bucket_of(key).chains for key in keys)
