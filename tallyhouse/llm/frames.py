"""DataFrame helpers shared by the corpus operators, using only built-in Spark operations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named
from tallyhouse.operators.joins import bloom_filter_rows
from tallyhouse.plans.scratch import materialize_coalesced
from tallyhouse.plans.shaping import get_shuffle_partitions

MAX_LABELS = 1000


def as_long_id(column_name: str) -> Column:
    """Cast an id column to a 64-bit integer."""
    return named(column_name).cast("long")


def as_utf8_bytes(column_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(named(column_name).cast("binary"), F.lit(b""))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until no existing column name starts with it."""
    while any(column.lower().startswith(name.lower()) for column in df.columns):
        name = f"_{name}"
    return name


def row_key(id_column: str, text_column: str) -> Column:
    """Build the join key between results and rows: the nullable id and a hash to distinguish texts sharing an id."""
    return F.struct(
        as_long_id(id_column).alias("id"),
        F.xxhash64(as_utf8_bytes(text_column)).alias("text_hash"),
    )


def select_retained_rows(
    documents: DataFrame, results: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one full row per ``row_key`` marked ``kept`` in ``results``, which must have a row for every document.

    A hash of the other columns breaks ties between rows that share a key. Only rows whose key may be
    dropped or duplicated are shuffled; all others stay in their input partitions.
    """
    key = make_unique_column_name(documents, "key")
    rank_column = make_unique_column_name(documents, "copy")
    key_stats = results.groupBy(F.col("row_key").alias(key)).agg(
        F.count("*").alias("rows"), F.max("kept").alias("kept")
    )
    affected_keys = materialize_coalesced(
        key_stats.filter((F.col("rows") > 1) | ~F.col("kept"))
    )
    keyed = documents.withColumn(key, row_key(id_column, text_column))
    candidates, unaffected = (
        bloom_filter_rows(keyed, affected_keys, [key], how) for how in ("semi", "anti")
    )
    non_text_columns = F.struct(
        *[named(name) for name in documents.columns if name != text_column]
    )
    ranked = candidates.join(
        affected_keys.filter(~F.col("kept")).select(key), key, "anti"
    ).withColumn(
        rank_column,
        F.row_number().over(
            Window.partitionBy(key).orderBy(F.xxhash64(non_text_columns.cast("string")))
        ),
    )
    return unaffected.drop(key).union(
        ranked.filter(F.col(rank_column) == 1).drop(key, rank_column)
    )


def salt_column(df: DataFrame, column_name: str) -> Column:
    """Hash a high-cardinality column into a salt that spreads each group evenly across shuffle partitions."""
    return F.pmod(
        F.xxhash64(column_name), F.lit(get_shuffle_partitions(df.sparkSession))
    )


def with_group_aggregates(
    df: DataFrame, key: str, aggregates: Mapping[str, Column], salt_by: str
) -> DataFrame:
    """Add group aggregates to each row, using a salted join to avoid skew.

    Aggregates are combined map-side and record the salts present in each group. They are replicated
    to only those salts, so large groups spread across all tasks at no extra cost to small ones.
    """
    salted = df.withColumn("_salt", salt_column(df, salt_by))
    aggregated = salted.groupBy(key).agg(
        F.collect_set("_salt").alias("_salts"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    replicated = aggregated.select(key, F.explode("_salts").alias("_salt"), *aggregates)
    return salted.join(replicated, [key, "_salt"]).select(*df.columns, *aggregates)


def stratified_sample(df: DataFrame, limit: int, row_hash: Column) -> DataFrame:
    """Sample at most ``limit`` rows, split about equally across ``label`` values where they have enough rows.

    ``row_hash`` is a 64-bit hash of the row. Each label's lowest-hash rows are selected, so the sample
    is deterministic, and the remaining rows are filtered out during the scan.
    """
    counts = df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > min(MAX_LABELS, limit):
        raise ValueError(f"more than {min(MAX_LABELS, limit)} different labels")
    if not counts:
        return df
    count_by_label = F.create_map(
        *[F.lit(item) for label, count in counts for item in (label, float(count))]
    )
    expected_rank = (row_hash / 2.0**64 + 0.5) * count_by_label[F.col("label")]
    return (
        df.filter(expected_rank <= limit / len(counts))
        .orderBy(expected_rank)
        .limit(limit)
    )
