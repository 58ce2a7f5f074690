"""Approximate search for the vectors of largest inner product, with an inverted-file index.

Every vector joins the list of its nearest centroid. Lists are laid end to end and cut into shards of
equal size, so a list that holds a third of all rows is simply spread over many. A query goes only to
the shards with lists that it probes, and ``dimension_scan`` works through those lists. A task sees
one shard and one bounded group of queries.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tallyhouse.functions.columns import named
from tallyhouse.llm.dimension_scan import (
    BLOCK_DIMENSIONS,
    TopKCandidates,
    Vectors,
    compute_pruning_thresholds,
    normalize_vectors,
    random_rotation,
    rotate_vectors,
)
from tallyhouse.llm.frames import as_long_id
from tallyhouse.operators.intervals import expand_range
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.shaping import broadcast_if_small

_SEGMENT_ROWS = 256
_ROWS_PER_BATCH = 1024
_KMEANS_ITERATIONS = 10
_SEARCH_RESULT_SCHEMA = (
    "query_id long, query_hash long, vec_id long, score double, list int"
)


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """``segments`` has a row per piece of a list. ``list_starts`` counts the vectors before each list, then all."""

    segments: DataFrame
    centroids: np.ndarray
    rotation: np.ndarray
    list_starts: np.ndarray
    shard_rows: int


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    target_recall: float = 0.97,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Index the vectors, probe as many lists as the target recall takes, and return what ``search`` does."""
    names = {"id_column": id_column, "vector_column": vector_column}
    index = build_index(vectors, **names)
    return search(
        index,
        queries,
        k,
        probes=estimate_probes_for_recall(index, queries, k, target_recall, **names),
        **names,
    )


def build_index(
    vectors: DataFrame,
    *,
    max_lists: int = 4096,
    max_sample_numbers: int = 1 << 22,
    shard_rows: int = 16384,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Index every usable row, in about as many lists as the square root of their number.

    The centroids are fitted on a sample of rows that hold at most ``max_sample_numbers`` components.
    Rows take no part if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Vectors shorter than the longest count as filled up with zeros.
    """
    rows = _select_valid_vectors(vectors, id_column, vector_column)
    count, dimensions = rows.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    rows = rows.withColumn("vector", _resize_vector(rows, dimensions))
    sample = _to_matrix(
        _sample(rows, count, max(1, max_sample_numbers // dimensions)).toArrow()[
            "vector"
        ],
        dimensions,
    )
    centroids = (
        _spherical_kmeans(sample, min(max_lists, math.isqrt(count)))
        if count
        else np.ones((1, dimensions))
    )
    rotation = random_rotation(dimensions, seed)
    vector_type = rows.schema["vector"].dataType.simpleString()

    @F.arrow_udf("int")
    def nearest_list(batch: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_centroids(
                normalize_vectors(_to_matrix(batch, dimensions))[0], centroids
            ),
            pa.int32(),
        )

    # Rows are told apart by their number, so even the repeats of one row spread over their list's shards.
    draw = F.xxhash64(F.monotonically_increasing_id())
    assigned = materialize(
        rows.withColumns({"list": nearest_list("vector"), "draw": draw})
    )
    sizes = dict(assigned.groupBy("list").count().collect())
    starts = np.cumsum([0, *(sizes.get(number, 0) for number in range(len(centroids)))])
    bounds = F.from_json(F.lit(str(starts.tolist())), "array<long>")
    first = bounds[F.col("list")]
    end = bounds[F.col("list") + 1]
    place = first + F.pmod("draw", end - first)
    shards = assigned.withColumn("shard", F.floor(place / shard_rows)).groupBy("shard")
    packed = f"ids array<long>, originals {vector_type}, lengths array<double>, blocks array<float>"
    segments = shards.applyInArrow(
        lambda shard: _build_segments(shard, rotation),
        f"shard long, list int, {packed}",
    )
    return VectorIndex(materialize(segments), centroids, rotation, starts, shard_rows)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    probes: int,
    significance: float = 1e-3,
    group_rows: int = 32768,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Each query's ``k`` best in its ``probes`` nearest lists: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the inner product of the original vectors in double precision. Ties go to the smaller
    id, and rows with the query's own id are no candidates. Each test wrongly abandons a better
    candidate with probability ``significance`` at most; with 0 and all lists the search is exact.
    Queries that could not be indexed give no rows. Repeated queries are answered once, while
    repeated candidates each take a rank. An empty index gives no rows. A shard is copied to a further
    task for every ``group_rows`` queries that visit it.
    """
    asked = _queries(index, queries, id_column, vector_column)
    return _search(index, asked, k, probes, significance, group_rows).select(
        "query_id", "rank", "vec_id", "score"
    )


def estimate_probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    *,
    max_queries: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> int:
    """The fewest lists that hold that share of the true neighbours, measured by exact search for sampled queries."""
    asked = _queries(index, queries, id_column, vector_column)
    sample = materialize(_sample(asked, asked.count(), max_queries))
    truth = (
        _search(index, sample, k, len(index.centroids), 0.0, max_queries)
        .select("query_hash", "list")
        .collect()
    )
    if not truth:
        return len(index.centroids)
    known = sample.toArrow()
    orders = _rank_centroids(
        _to_matrix(known["vector"], len(index.rotation)), index.centroids
    )
    turn_of_list = dict(zip(known["query_hash"].to_pylist(), orders.argsort(1)))
    turns = [turn_of_list[query_hash][number] for query_hash, number in truth]
    return int(np.quantile(turns, target_recall, method="higher")) + 1


def _search(
    index: VectorIndex,
    asked: DataFrame,
    k: int,
    probes: int,
    significance: float,
    group_rows: int,
) -> DataFrame:
    if k < 1 or probes < 1:
        raise ValueError("k and probes must be positive")
    rotation = index.rotation
    routed = materialize(_route_queries(index, asked, k, probes))
    shares = compute_pruning_thresholds(
        rotation.shape[1] // BLOCK_DIMENSIONS, significance
    )
    groups = routed.groupBy("shard").agg(
        F.ceil(F.count("*") / group_rows).alias("groups")
    )
    groups = broadcast_if_small(materialize(groups))
    routed = routed.join(groups, "shard").withColumn(
        "group", F.pmod(F.xxhash64("id", "query_hash"), "groups")
    )
    offered = expand_range(
        index.segments.join(groups, "shard"), F.lit(0), F.col("groups") - 1, "group"
    ).drop("groups")
    found = (
        routed.groupBy("shard", "group")
        .cogroup(offered.groupBy("shard", "group"))
        .applyInArrow(
            lambda queries, segments: _scan_shard(
                queries, segments, rotation, shares, k
            ),
            _SEARCH_RESULT_SCHEMA,
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    )
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def _route_queries(
    index: VectorIndex, asked: DataFrame, k: int, probes: int
) -> DataFrame:
    """Each query once per shard, with its lists there. It probes further if its lists hold too few candidates."""
    centroids = index.centroids
    starts = index.list_starts
    shard_rows = index.shard_rows

    def visits_of(order: np.ndarray) -> list[dict]:
        sizes = np.diff(starts)[order]
        enough = max(probes, np.searchsorted(np.cumsum(sizes), k + 1) + 1)
        probed = np.sort(order[:enough][sizes[:enough] > 0])
        first = starts[probed] // shard_rows
        last = (starts[probed + 1] - 1) // shard_rows
        spans = last - first + 1
        shards = np.arange(spans.sum()) + (last + 1 - np.cumsum(spans)).repeat(spans)
        visited, places = np.unique(shards, return_index=True)
        return [
            {"shard": at, "lists": lists}
            for at, lists in zip(visited, np.split(probed.repeat(spans), places[1:]))
        ]

    @F.arrow_udf("array<struct<shard: long, lists: array<long>>>")
    def visits(batch: pa.Array) -> pa.Array:
        pieces = _split_into_batches(_to_matrix(batch, centroids.shape[1]))
        visit_type = pa.struct({"shard": pa.int64(), "lists": pa.list_(pa.int64())})
        orders = (
            order for piece in pieces for order in _rank_centroids(piece, centroids)
        )
        return pa.array([visits_of(order) for order in orders], pa.list_(visit_type))

    return asked.withColumn("visits", visits("vector")).select(
        *asked.columns, F.inline("visits")
    )


def _scan_shard(
    queries: pa.Table,
    segments: pa.Table,
    rotation: np.ndarray,
    shares: np.ndarray,
    k: int,
) -> pa.Table:
    dimensions = len(rotation)
    probed = queries["lists"].combine_chunks()
    leaders = TopKCandidates(
        rotate_vectors(
            queries["id"].to_numpy(),
            _to_matrix(queries["vector"], dimensions),
            rotation,
        ),
        k,
    )
    wanted_lists = probed.flatten().to_numpy()
    wanted_by = probed.value_parent_indices().to_numpy()
    for number, *arrays in zip(
        *segments.select(["list", *Vectors._fields]).sort_by("list").columns
    ):
        ids, originals, lengths, blocks = (array.values.to_numpy() for array in arrays)
        blocks = blocks.reshape(-1, len(ids), BLOCK_DIMENSIONS)
        candidates = Vectors(ids, originals.reshape(-1, dimensions), lengths, blocks)
        for askers in _split_into_batches(wanted_by[wanted_lists == number.as_py()]):
            leaders.scan(askers, candidates, number.as_py(), shares)
    rows, places = np.nonzero(leaders.lists >= 0)
    found = {"vec_id": leaders.ids, "score": leaders.scores, "list": leaders.lists}
    asker = {
        "query_id": queries["id"].take(rows),
        "query_hash": queries["query_hash"].take(rows),
    }
    return pa.table(
        asker | {name: values[rows, places] for name, values in found.items()}
    )


def _build_segments(shard: pa.Table, rotation: np.ndarray) -> pa.Table:
    """A shard's vectors, rotated and packed list by list into rows of bounded size."""
    shard = shard.sort_by([("list", "ascending"), ("id", "ascending")])
    lists = shard["list"].to_numpy()
    vectors = rotate_vectors(
        shard["id"].to_numpy(), _to_matrix(shard["vector"], len(rotation)), rotation
    )
    starts = np.flatnonzero(
        (np.arange(len(lists)) - np.searchsorted(lists, lists)) % _SEGMENT_ROWS == 0
    )
    pieces = [
        vectors.pick(slice(start, end))
        for start, end in zip(starts, [*starts[1:], len(lists)])
    ]
    packed = {
        name: [array.ravel() for array in arrays]
        for name, arrays in zip(Vectors._fields, zip(*pieces))
    }
    return pa.table(
        {"shard": shard["shard"].take(starts), "list": lists[starts], **packed}
    )


def _select_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Rows ``(id, vector)``. Single-precision vectors stay so, which loses nothing and halves the shuffles."""
    given = vectors.select(named(vector_column)).schema[0].dataType
    precision = (
        "float" if getattr(given, "elementType", None) == FloatType() else "double"
    )
    vector = named(vector_column).cast(f"array<{precision}>")
    rows = vectors.select(as_long_id(id_column).alias("id"), vector.alias("vector"))
    # NaN is greater than every number, so the largest component shows it.
    least = F.array_min("vector")
    most = F.array_max("vector")
    is_whole = F.size(F.array_compact("vector")) == F.size("vector")
    is_finite = (least > -math.inf) & (most < math.inf)
    return rows.filter(
        F.col("id").isNotNull() & is_finite & ((least != 0) | (most != 0)) & is_whole
    )


def _queries(
    index: VectorIndex, queries: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Components beyond the index's last dimension meet only zeros, so they are cut off."""
    rows = _select_valid_vectors(queries, id_column, vector_column)
    resized = _select_valid_vectors(
        rows.withColumn("vector", _resize_vector(rows, len(index.rotation))),
        "id",
        "vector",
    )
    return materialize(
        resized.distinct().withColumn("query_hash", F.xxhash64("vector"))
    )


def _resize_vector(rows: DataFrame, dimensions: int) -> Column:
    zero = F.lit(0).cast(rows.schema["vector"].dataType.elementType)
    return F.slice(
        F.concat("vector", F.array_repeat(zero, dimensions - F.size("vector"))),
        1,
        dimensions,
    )


def _sample(rows: DataFrame, count: int, limit: int) -> DataFrame:
    """At most ``limit`` of ``count`` rows, by least hash. Most others are dropped before they are sorted."""
    draw = F.xxhash64("id", "vector")
    return (
        rows.filter(draw / 2.0**64 + 0.5 <= (1.5 * limit + 50) / max(count, 1))
        .orderBy(draw)
        .limit(limit)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(-1, dimensions)


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(rows), _ROWS_PER_BATCH)
    ]


def _rank_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each vector, all lists from the nearest to the farthest."""
    return np.argsort(
        -(normalize_vectors(vectors)[0] @ centroids.T), axis=1, kind="stable"
    )


def _find_nearest_centroids(
    directions: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [(piece @ centroids.T).argmax(1) for piece in _split_into_batches(directions)]
    )


def _spherical_kmeans(sample: np.ndarray, clusters: int) -> np.ndarray:
    """Unit centroids for the directions of a sample that is in random order. Empty clusters are given up."""
    directions = normalize_vectors(sample)[0].astype(np.float32)
    centroids = directions[:clusters]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _find_nearest_centroids(directions, centroids)
        sums = np.stack([np.bincount(nearest, part) for part in directions.T], 1)
        if not sums.any():
            break
        centroids = normalize_vectors(sums[sums.any(1)])[0].astype(np.float32)
    return centroids
