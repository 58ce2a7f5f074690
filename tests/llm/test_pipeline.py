"""End-to-end pipeline tests on a synthetic corpus with known data quality issues."""

import pickle
import sys

import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql.udf import UserDefinedFunction

import corpus_pipeline
from tests.frames import to_multiset
from tests.llm.corpus import documents, make_edge_case_rows, prose

COLUMNS = "doc_id long, text string, source string"


def write_tables(spark, data_dir, rows, labels):
    documents(spark, rows, COLUMNS).write.parquet(f"{data_dir}/documents.parquet")
    documents(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


@pytest.fixture
def python_tasks(monkeypatch):
    """Capture the function behind every Python UDF, pickled as it would be sent to executors."""

    def init_spy(self, func, *args, **kwargs):
        pickled_funcs.append(cloudpickle.dumps(func))
        original_init(self, func, *args, **kwargs)

    pickled_funcs = []
    original_init = UserDefinedFunction.__init__
    monkeypatch.setattr(UserDefinedFunction, "__init__", init_spy)
    return pickled_funcs


def test_each_stage_removes_exactly_the_expected_rows(spark, tmp_path):
    clean = [
        (doc_id, prose(doc_id, 80), "big" if doc_id % 5 else "small")
        for doc_id in range(1000, 1200)
    ]
    toxic = [
        (doc_id, f"{prose(doc_id, 80)} idiot", "big") for doc_id in range(2000, 2020)
    ]
    toxic.append((2999, f"1d10t {prose(2999, 80)} i d i o t", "big"))
    duplicates = [
        (900, prose(1001, 80).upper(), "big"),
        (3000, f"{prose(1002, 80)} more", "big"),
    ]
    edge_cases = [(*row, None) for row in make_edge_case_rows()]
    labels = [(row[0], int(row in toxic)) for row in clean + toxic[:15]]
    write_tables(spark, tmp_path, clean + toxic + duplicates + edge_cases, labels)

    tokenized_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    paths = [tmp_path / "documents.parquet", *sorted(tmp_path.glob("out/*"))]
    stage_dfs = [spark.read.parquet(str(path)) for path in paths]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    ids = [to_multiset(df.select("doc_id")) for df in stage_dfs]
    assert ids[0] - ids[1] == to_multiset(row[:1] for row in toxic)
    assert ids[1] - ids[2] == to_multiset([(900,), (101,), (0,), (None,)])
    assert ids[2] - ids[3] == to_multiset([(3000,)])
    assert ids[4] == ids[3]
    source_order = [
        source
        for part_file in sorted(paths[4].glob("*.parquet"))
        for source in pd.read_parquet(part_file).source
    ]
    interleaved_prefix = source_order[
        : len(source_order) - source_order[::-1].index("small")
    ]
    assert interleaved_prefix.count("big") == pytest.approx(
        2 * interleaved_prefix.count("small"), abs=8
    )
    assert to_multiset(tokenized_df.select("doc_id")) == ids[4]


def test_small_checkpoints_use_one_partition_and_tokens_match_without_aqe_coalescing(
    spark, unmerged_spark, tmp_path, monkeypatch
):
    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df

    clean = [
        (doc_id, prose(doc_id, 80), f"source{doc_id % 3}")
        for doc_id in range(1000, 1060)
    ]
    toxic = [
        (doc_id, f"{prose(doc_id, 80)} idiot", None) for doc_id in range(2000, 2015)
    ]
    exact_duplicates = [(doc_id, prose(1001, 80), None) for doc_id in range(30)]
    near_duplicates = [
        (doc_id, f"{prose(1002, 80)} {doc_id}", None) for doc_id in range(3000, 3030)
    ]
    write_tables(
        spark,
        tmp_path,
        clean + toxic + exact_duplicates + near_duplicates,
        [(row[0], int(row in toxic)) for row in clean + toxic],
    )
    expected_df = corpus_pipeline.tokenize(
        spark, documents(spark, clean, COLUMNS), str(tmp_path)
    )
    partition_counts = []
    original_checkpoint = type(expected_df).checkpoint
    monkeypatch.setattr(type(expected_df), "checkpoint", checkpoint_spy)

    tokenized_df = corpus_pipeline.run(unmerged_spark, str(tmp_path))

    assert to_multiset(tokenized_df.drop("ids")) == to_multiset(expected_df.drop("ids"))
    assert max(partition_counts) == 1


def test_empty_input_returns_no_tokens_and_udfs_unpickle_without_package(
    spark, tmp_path, python_tasks, monkeypatch
):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

    # Stub the broadcast variable lookup, which only works on a real executor.
    monkeypatch.setattr("pyspark.core.broadcast._from_id", lambda broadcast_id: None)
    for name in [name for name in sys.modules if name.startswith("tallyhouse")]:
        monkeypatch.setitem(sys.modules, name, None)
    monkeypatch.setattr(
        cloudpickle.cloudpickle,
        "_lookup_class_or_track",
        lambda tracking_id, class_def: class_def,
    )
    assert python_tasks and all(callable(pickle.loads(task)) for task in python_tasks)
