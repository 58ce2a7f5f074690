"""Test the query plan and scratch storage properties that jobs rely on at scale."""

import pickle
import re
import sys
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import functions as F

from tallyhouse.catalog import get_named_queries
from tallyhouse.customers.weekly_view import build_week_ranges
from tallyhouse.operators import ranking, running
from tallyhouse.operators.weeks import Calendar
from tallyhouse.plans import scratch, shaping
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.sources import rest
from tests.frames import to_multiset, conversion, make_star


def get_formatted_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_physical_operators(df):
    """Return the physical plan's operator names, root first."""
    return re.findall(r"(\w+)[ \w]* \(\d+\)$", get_formatted_plan(df), re.MULTILINE)


@pytest.fixture
def query(spark, small_tables):
    return lambda name: get_named_queries()[name](spark, small_tables)


def test_top_ranked_keeps_tied_rows_spread_across_partitions(spark):
    df = spark.range(24_000, numPartitions=8).selectExpr(
        "NULL AS month", "if(id % 3 = 0, 0, id) AS revenue"
    )
    tied_df = ranking.get_top_ranked(df, ["month"], "revenue", lowest=True)
    assert to_multiset(tied_df.select(F.spark_partition_id())) == to_multiset(
        [(partition_id,) for partition_id in range(8)] * 1000
    )


class TestCustomersTooManyToBroadcast:
    @pytest.fixture
    def session(self, spark):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        return session

    @pytest.mark.parametrize(
        ("every", "partitions", "most"), [(3, 8, 3000), (50, 200, 400)]
    )
    def test_skewed_join_key_is_split_across_partitions(
        self, session, every, partitions, most
    ):
        # Lower the AQE skew join thresholds so that Spark splits partitions on this small dataset.
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
        session.conf.set(
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        )
        session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
        skewed_key_expr = f"if(id % {every} = 0, 7, id % 1000) AS fk_customer"
        orders_df = session.range(24_000, numPartitions=8).selectExpr(
            skewed_key_expr, "sha(string(id)) AS details"
        )
        customers_df = session.range(1000).selectExpr(
            "id AS sk_customer", "id AS customer_id"
        )
        joined_df = replace(
            make_star(session), orders=orders_df, customers=customers_df
        ).with_customer(orders_df)
        rows_per_partition = Counter(
            partition_id
            for partition_id, _ in joined_df.select(
                F.spark_partition_id(), "details"
            ).collect()
        )
        assert (
            rows_per_partition.total() == 24_000
            and max(rows_per_partition.values()) < most
        )

    def test_running_totals_shuffle_full_rows_once(self, session):
        df = session.range(100).selectExpr(
            "nullif(id % 3, 0) AS key", "id % 7 AS band", "id", "uuid() AS details"
        )
        totals_df = running.with_running_totals(
            scratch.materialize(df), ["key"], ["band"], ["id"], {"n": F.lit(1)}
        )
        assert (
            len(
                re.findall(
                    r"\) Exchange\nInput .*details", get_formatted_plan(totals_df)
                )
            )
            == 1
        )
        assert totals_df.count() == 100

    def test_week_ranges_join_conversions_without_extra_shuffle(self, session):
        star = make_star(
            session, [conversion(1, 1, "2023-01-03"), conversion(2, 1, "2023-01-24")]
        )
        week_ranges_df = build_week_ranges(star, Calendar.whole(star.dates))
        assert not re.findall(
            r"\) Exchange\nInput .*cum_revenue", get_formatted_plan(week_ranges_df)
        )
        assert to_multiset(week_ranges_df.select("conversion_id")) == to_multiset(
            [(1,), (2,)]
        )


def test_broadcast_hint_is_applied_only_within_size_limit(spark):
    df = spark.range(1000)
    assert shaping.broadcast_if_small(df, limit_bytes=1000) is df
    assert (
        "broadcast"
        in shaping.broadcast_if_small(df)._jdf.queryExecution().analyzed().toString()
    )


def test_materialize_uses_checkpoint_dir_and_returns_stable_results(spark):
    df = scratch.materialize(
        spark.range(5).select(F.expr("reflect('java.util.UUID', 'randomUUID')"))
    )
    assert df.collect() == df.collect()
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_workspace_drops_tables_on_exit(spark):
    with scratch.Workspace(spark, "test") as workspace:
        materialized_df = scratch.materialize(workspace.table(spark.range(5)))
        assert len(workspace.names()) == 1
    assert not workspace.names() and materialized_df.count() == 5


@pytest.mark.parametrize("size", [0, 40])
def test_small_output_is_coalesced_to_one_file_without_losing_parallelism(
    unmerged_spark, size
):
    df = (
        unmerged_spark.range(40, numPartitions=20)
        .withColumn("task", F.spark_partition_id())
        .where(f"id < {size}")
    )
    expected = to_multiset((row_id, row_id // 2) for row_id in range(size))
    coalesced_df = scratch.materialize_coalesced(df)
    assert (
        coalesced_df.rdd.getNumPartitions() == 1
        and to_multiset(coalesced_df) == expected
    )
    with scratch.Workspace(unmerged_spark, "test", pack=True) as workspace:
        table_df = workspace.table(df)
        assert len(table_df.inputFiles()) == 1 and to_multiset(table_df) == expected
    assert df.storageLevel == StorageLevel.NONE


def test_coalesced_partition_count_scales_with_data_size(unmerged_spark, monkeypatch):
    source_df = unmerged_spark.range(1000, 3000, numPartitions=40)
    monkeypatch.setattr(
        scratch, "_MAX_FILE_BYTES", shaping.measure_size_bytes(source_df) // 20
    )
    coalesced_dfs = [
        scratch.materialize_coalesced(df)
        for df in (source_df.where("id % 2 = 0"), source_df)
    ]
    assert [(df.rdd.getNumPartitions(), df.count()) for df in coalesced_dfs] == [
        (10, 1000),
        (20, 2000),
    ]


def test_materialize_coalesced_preserves_existing_cache(unmerged_spark):
    df = unmerged_spark.range(7).cache()
    assert scratch.materialize_coalesced(df).count() == 7 and df.storageLevel.useMemory
    df.unpersist()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)


def test_udfs_deserialize_on_executors_without_package_installed(spark, monkeypatch):
    def map_in_pandas_spy(df, func, schema):
        pickled_udfs.append(cloudpickle.dumps(func))
        return original_map_in_pandas(df, func, schema)

    pages_df = rest.list_starts(spark, ["list"])
    pickled_udfs = []
    original_map_in_pandas = type(pages_df).mapInPandas
    monkeypatch.setattr(type(pages_df), "mapInPandas", map_in_pandas_spy)
    rest.HttpPageService("https://service.invalid").respond(pages_df, 1)

    for name in [name for name in sys.modules if name.startswith("tallyhouse")]:
        monkeypatch.setitem(sys.modules, name, None)
    assert [pickle.loads(payload).__name__ for payload in pickled_udfs] == ["request"]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
