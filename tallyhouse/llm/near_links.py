"""Find verified near-duplicate edges in candidate buckets without materializing all pairs of a bucket.

A bucket is split into blocks of bounded size, and a task compares one pair of blocks (a tile) at a time.
Members on the same ``side`` need no comparison, so the blocks of a bucket's largest side are never paired
with each other. Each tile is processed in two passes. The first prunes pairs by their MinHash sketches. The
second fetches only the remaining candidates' texts and emits only edges that merge two components.
"""

from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.minhash import SimilarityConfig
from tallyhouse.llm.tasks import map_rows
from tallyhouse.operators.joins import join_groups, bloom_filter_rows
from tallyhouse.plans.scratch import Workspace, materialize_coalesced
from tallyhouse.plans.shaping import get_shuffle_partitions

_TILE_KEYS = ("bucket", "band", "first_block", "second_block")
# A text with more shingles than this occupies multiple slots in a block.
_SHINGLES_PER_SLOT = 8192


def compute_bucket_layouts(members: DataFrame, block_size: int) -> DataFrame:
    """Compute the block layout of each bucket that has multiple sides.

    ``major_blocks`` counts the blocks of its ``largest_side``, and ``minor_blocks`` those of all other sides.
    ``members`` has the columns ``bucket``, ``band``, ``node``, ``size``, ``side`` and ``component``.
    """
    num_slots = F.sum(F.ceil(F.col("size") / _SHINGLES_PER_SLOT)).alias("places")
    return materialize_coalesced(
        members.groupBy("bucket", "band", "side")
        .agg(num_slots)
        .groupBy("bucket", "band")
        .agg(
            F.max(F.struct("places", "side")).alias("largest"),
            F.sum("places").alias("places"),
        )
        .filter(F.col("places") > F.col("largest.places"))
        .select(
            "bucket",
            "band",
            F.col("largest.side").alias("largest_side"),
            F.ceil(F.col("largest.places") / block_size).alias("major_blocks"),
            F.ceil((F.col("places") - F.col("largest.places")) / block_size).alias(
                "minor_blocks"
            ),
        )
    )


def build_prefix_buckets(
    members: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Rebucket the members as ``(bucket, band, node, skipped)`` so that every near-duplicate pair shares a bucket.

    This is positional prefix filtering (Xiao, Wang, Lin and Yu, 2008). Each set is ordered rarest shingle first,
    and a pair is compared in the bucket of its first shared shingle. The ``skipped`` shingles before that one
    cannot be shared, so a node is added to a bucket only if its remaining shingles can still meet the threshold.
    """

    def hash_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (node, size, similarity.shingle_hashes(text).view(np.int64))
            for node, size, text in rows
        )

    nodes = materialize_coalesced(
        candidates.select("node", "size", "row").join(
            members.select("node"), "node", "semi"
        )
    )
    with_texts = _with_texts(nodes, texts).select("node", "size", "text")
    repartitioned = with_texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "node"
    )
    shingle_sets = workspace.table(
        map_rows(
            repartitioned, hash_shingles, "node long, size long, shingles array<long>"
        )
    )
    node_shingles = shingle_sets.select(
        "node", "size", F.explode("shingles").alias("bucket")
    )
    # Materialize so that each side of the join has its own shuffle, which lets Spark split a skewed shingle key.
    shared_shingles = workspace.table(
        node_shingles.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    size, suffix_size = F.col("size"), F.col("rest")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    ranked = node_shingles.join(shared_shingles, "bucket").withColumn(
        "rest", F.row_number().over(frequency_window).cast("long")
    )
    prefixes = workspace.table(
        ranked.filter(similarity.is_reached(suffix_size, size + suffix_size)).drop(
            "count"
        )
    )
    # The smaller set of a matching pair would also meet the threshold against a set of its own size.
    min_sizes = (
        prefixes.filter(similarity.is_reached(suffix_size, 2 * size))
        .groupBy("bucket")
        .agg(F.min(size).alias("least"))
    )
    eligible = join_groups(prefixes, min_sizes, ["bucket"]).filter(
        similarity.is_reached(suffix_size, size + F.col("least"))
    )
    return workspace.table(
        eligible.select(
            "bucket",
            F.lit(0).alias("band"),
            "node",
            (size - suffix_size).alias("skipped"),
        )
    )


def verified_links(
    members: DataFrame,
    layouts: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return enough edges to connect all components that have near-duplicates on different sides of a bucket.

    Pairs that share an earlier band are handled in that band. ``candidates`` provides each node's ``sketch``
    and ``row``, and ``texts`` each row's ``text``. A member's ``skipped`` shingles are treated as not shared.
    """
    tiles = _assign_tiles(members, layouts).join(
        candidates.select("node", "sketch"), "node"
    )

    def prune_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for tile_key, tile_rows in groupby(rows, itemgetter(0, 1, 2, 3)):
            for candidate in _find_candidate_pairs(
                [row[4:] for row in tile_rows], *tile_key[1:], similarity
            ):
                yield *tile_key, *candidate

    def verify_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile_rows in groupby(rows, itemgetter(0, 1, 2, 3)):
            yield from _find_spanning_edges([row[4:] for row in tile_rows], similarity)

    filtered_candidates = map_rows(
        _partition_by_tile(
            tiles, "block", "node", "side", "component", "size", "skipped", "sketch"
        ),
        prune_pairs,
        "bucket long, band int, first_block long, second_block long, "
        "place int, node long, component long, partners array<int>",
    )
    with_texts = _with_texts(
        materialize_coalesced(
            filtered_candidates.join(candidates.select("node", "row"), "node")
        ),
        texts,
    )
    return map_rows(
        _partition_by_tile(with_texts, "place", "component", "partners", "text"),
        verify_pairs,
        "a long, b long",
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    return nodes.join(
        bloom_filter_rows(texts, nodes, ["row"]).dropDuplicates(["row"]), "row"
    )


def _assign_tiles(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Replicate each member to every tile that includes its block. The largest side's blocks are numbered last."""
    minor = F.col("minor_blocks")
    major = F.col("major_blocks")
    node_hash = F.xxhash64("node")
    is_major = F.col("side") == F.col("largest_side")
    return (
        members.join(layouts, ["bucket", "band"])
        .withColumn(
            "block",
            F.when(is_major, minor + F.pmod(node_hash, major)).otherwise(
                F.pmod(node_hash, minor)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_major, minor).otherwise(minor + major) - 1
                )
            ),
        )
        .filter(F.col("other") != F.col("block"))
        .withColumns(
            {
                "first_block": F.least("block", "other"),
                "second_block": F.greatest("block", "other"),
            }
        )
    )


def _partition_by_tile(df: DataFrame, *columns: str) -> DataFrame:
    repartitioned = df.select(*_TILE_KEYS, *columns).repartition(
        get_shuffle_partitions(df.sparkSession), *_TILE_KEYS
    )
    return repartitioned.sortWithinPartitions(*_TILE_KEYS, *columns[:2])


def _find_candidate_pairs(
    members: list[tuple],
    band: int,
    first_block: int,
    second_block: int,
    similarity: SimilarityConfig,
) -> Iterator[tuple]:
    """Yield each member that is in a candidate pair, with the indices of the later members it is paired with."""
    blocks, nodes, sides, components, sizes, skipped, sketches = zip(*members)
    indices = np.arange(len(members))
    sides = np.array(sides)
    first_block_size = blocks.count(first_block)
    # Pairs within a block are handled in its tile with the next block, which always exists.
    last_excluded_index = (
        indices[:first_block_size, None]
        if second_block == first_block + 1
        else first_block_size - 1
    )
    sketches = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(members), -1)
    pair_mask = (sides[:first_block_size, None] != sides) & (
        indices > last_excluded_index
    )
    sizes, suffix_sizes = np.array(sizes), np.subtract(sizes, skipped)
    pair_mask &= similarity.is_reached(
        np.minimum(suffix_sizes[:first_block_size, None], suffix_sizes),
        sizes[:first_block_size, None] + sizes,
    )
    pairs = similarity.plausible_pairs(sketches, np.argwhere(pair_mask))
    if len(pairs):
        pairs = pairs[~similarity.share_band_before(band, sketches, pairs)]
        offsets = np.searchsorted(pairs[:, 0], np.arange(len(members) + 1))
        for index in np.unique(pairs).tolist():
            yield index, nodes[index], components[index], pairs[
                offsets[index] : offsets[index + 1], 1
            ].tolist()


def _find_spanning_edges(
    candidates: list[tuple], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges that merge components, comparing shingle hashes in bulk and then verifying the exact shingles."""
    components = {index: component for index, component, _, _ in candidates}
    texts = {index: text for index, _, _, text in candidates}
    get_hashes = cache(lambda index: similarity.shingle_hashes(texts[index]))
    disjoint_sets = {component: [component] for component in components.values()}

    def are_disconnected(left: int, right: int) -> bool:
        return disjoint_sets[components[left]] is not disjoint_sets[components[right]]

    for index, component, neighbours, text in candidates:
        neighbours = [
            neighbour for neighbour in neighbours if are_disconnected(index, neighbour)
        ]
        hash_matches = np.compress(
            _meets_similarity_threshold(
                get_hashes(index), list(map(get_hashes, neighbours)), similarity
            ),
            neighbours,
        ).tolist()
        shingles = similarity.shingles(text) if hash_matches else set()
        for neighbour in filter(
            lambda neighbour: are_disconnected(index, neighbour), hash_matches
        ):
            neighbour_shingles = similarity.shingles(texts[neighbour])
            if similarity.is_reached(
                len(shingles & neighbour_shingles),
                len(shingles) + len(neighbour_shingles),
            ):
                yield component, components[neighbour]
                smaller, larger = sorted(
                    [disjoint_sets[component], disjoint_sets[components[neighbour]]],
                    key=len,
                )
                larger += smaller
                disjoint_sets.update(dict.fromkeys(smaller, larger))


def _meets_similarity_threshold(
    hashes: np.ndarray, candidates: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    if not candidates:
        return np.empty(0, np.bool_)
    sizes = np.array([len(candidate) for candidate in candidates])
    candidate_hashes = np.concatenate(candidates)
    is_shared = (
        hashes.take(np.searchsorted(hashes, candidate_hashes), mode="clip")
        == candidate_hashes
    )
    return similarity.is_reached(
        np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64),
        len(hashes) + sizes,
    )
