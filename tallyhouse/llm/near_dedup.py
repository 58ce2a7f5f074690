"""Near-duplicate detection: MinHash LSH candidates, sequential Bayesian pruning and exact verification.

Texts with identical shingle sets are first collapsed into one node. Nodes that match in a band share a bucket.
Every member is compared with one *hub* node in its bucket, which connects a cluster of near duplicates in linear
time regardless of its size. Buckets that remain skewed are retried with new hubs as long as that reduces the work.
Those that still hold many unconnected members, such as heavily edited copies of one text, are re-bucketed by their
rarest shingles (prefix filtering). Finally, all members of a bucket that are still in different components are
compared, so no edge that affects the connected components is missed.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    as_utf8_bytes,
    select_retained_rows,
    row_key,
    salt_column,
    with_group_aggregates,
)
from tallyhouse.llm.minhash import SimilarityConfig
from tallyhouse.llm.near_links import (
    compute_bucket_layouts,
    build_prefix_buckets,
    verified_links,
)
from tallyhouse.llm.tasks import map_rows
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import bloom_filter_rows
from tallyhouse.plans.scratch import Workspace, materialize_coalesced

_BUCKET_KEYS = ["bucket", "band"]
# Above this many blocks outside a bucket's largest component, trying another hub is cheaper than comparing all tiles.
_SKEW_THRESHOLD_BLOCKS = 8


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig | None = None,
    *,
    block_places: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each input row.

    A component contains all rows transitively connected by similarity; see ``SimilarityConfig``, which
    defaults to five-word shingles and a threshold of 0.8. Each component is identified by its minimum id
    (nulls last), and exactly one of its rows with that id is kept. A null, empty or blank text has no
    shingles and forms its own component. Duplicate rows are each returned. Empty input gives empty output.

    ``block_places`` is the approximate number of texts per comparison block. It does not affect the result.
    """
    similarity = similarity or SimilarityConfig()
    rows = documents.select(
        row_key(id_column, text_column).alias("row"),
        as_utf8_bytes(text_column).alias("text"),
    )
    with Workspace(documents.sparkSession, "near-dedup", pack=True) as workspace:
        signatures = workspace.table(_compute_signatures(rows, similarity))
        shingle_sets = workspace.table(_deduplicate_shingle_sets(signatures))
        members = workspace.table(_assign_lsh_buckets(shingle_sets, similarity))
        candidates = shingle_sets.drop("digest", "salts").join(
            members.select("node").distinct(), "node", "semi"
        )
        components = _find_connected_components(
            members,
            workspace.table(candidates),
            rows,
            similarity,
            block_places,
            workspace,
        )
        return materialize_coalesced(
            _build_dedup_results(signatures, shingle_sets, components)
        )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the full rows kept by ``find_near_duplicates``. Rows without words are deduplicated by id and text."""
    dedup_results = find_near_duplicates(
        documents, similarity, id_column=id_column, text_column=text_column
    )
    return select_retained_rows(documents, dedup_results, id_column, text_column)


def _compute_signatures(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's node id, shingle count, digest and MinHash sketch. The last two are null for empty sets."""

    def compute_partition_signatures(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in records:
            hashes = similarity.shingle_hashes(text)
            if len(hashes):
                yield key, len(hashes), hashlib.blake2b(
                    hashes, digest_size=20
                ).digest(), similarity.sketch(hashes)
            else:
                yield key, 0, None, None

    signatures = map_rows(
        rows,
        compute_partition_signatures,
        "row struct<id: long, text_hash: long>, size long, digest binary, sketch binary",
    )
    with_node_ids = signatures.withColumn("node", F.monotonically_increasing_id())
    return with_node_ids.withColumn("salt", salt_column(rows, "node"))


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Keep the signature with the minimum id per shingle set, along with the salts of all rows sharing that set."""
    representative = F.min(
        F.struct(
            F.col("row.id").isNull().alias("lacks_id"), "row", "node", "size", "sketch"
        )
    )
    by_digest = signatures.filter(F.col("size") > 0).groupBy("digest")
    return by_digest.agg(
        representative.alias("first"), F.collect_set("salt").alias("salts")
    ).select("digest", "salts", "first.*")


def _assign_lsh_buckets(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(bucket, band, node, hub)`` rows for multi-node buckets, where ``hub`` is the bucket's minimum node."""
    band_width = similarity.band_hashes
    bucket_hashes = F.array(
        *[
            F.xxhash64(F.substring("sketch", band * band_width + 1, band_width))
            for band in range(similarity.bands)
        ]
    )
    assignments = shingle_sets.select(
        "node", F.posexplode(bucket_hashes).alias("band", "bucket")
    )
    buckets = assignments.groupBy(_BUCKET_KEYS).agg(
        F.min("node").alias("hub"), F.count("*").alias("nodes")
    )
    # Materializing gives each side of the join its own shuffle, which lets Spark split a skewed bucket.
    shared_buckets = materialize_coalesced(
        buckets.filter(F.col("nodes") > 1).drop("nodes")
    )
    return bloom_filter_rows(assignments, shared_buckets, _BUCKET_KEYS).join(
        shared_buckets, _BUCKET_KEYS
    )


def _find_connected_components(
    members: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return a ``(node, component)`` row for every candidate."""
    zero_skipped = F.lit(0).alias("skipped")

    def merge_components(
        nodes: DataFrame, buckets: DataFrame, layouts: DataFrame
    ) -> DataFrame:
        edges = verified_links(buckets, layouts, candidates, texts, similarity)
        component_mapping = materialize_coalesced(connected_components(edges)).toDF(
            "component", "merged"
        )
        mapped_nodes = nodes.join(component_mapping, "component", "left")
        return workspace.table(
            mapped_nodes.select(
                "node", "size", F.coalesce("merged", "component").alias("component")
            )
        )

    def merge_via_hubs(nodes: DataFrame, hub_pairs: DataFrame) -> DataFrame:
        hub_buckets = hub_pairs.select(
            F.col("hub").alias("bucket"), F.lit(0).alias("band"), "node", zero_skipped
        ).distinct()
        hub_buckets = workspace.table(
            hub_buckets.join(nodes, "node").withColumn(
                "side", (F.col("node") == F.col("bucket")).cast("int")
            )
        )
        return merge_components(
            nodes, hub_buckets, compute_bucket_layouts(hub_buckets, block_size)
        )

    def build_buckets_and_layouts(
        nodes: DataFrame, assignments: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        # Nodes that can only match a smaller set cannot match each other, so singletons among them share a side.
        needs_smaller_match = ~similarity.is_reached(
            F.col("size") - F.col("skipped"), 2 * F.col("size")
        )
        side = F.when(
            needs_smaller_match & (F.col("component") == F.col("node")), -1
        ).otherwise(F.col("component"))
        buckets = workspace.table(
            assignments.select(*_BUCKET_KEYS, "node", "skipped")
            .join(nodes, "node")
            .withColumn("side", side)
        )
        return buckets, compute_bucket_layouts(buckets, block_size)

    nodes = merge_via_hubs(
        candidates.select("node", "size", F.col("node").alias("component")), members
    )
    lsh_assignments = members.select(*_BUCKET_KEYS, "node", zero_skipped)
    prev_tile_count = math.inf
    for attempt in count():
        buckets, layouts = build_buckets_and_layouts(nodes, lsh_assignments)
        skewed_buckets = layouts.filter(F.col("minor_blocks") > _SKEW_THRESHOLD_BLOCKS)
        (tile_count,) = skewed_buckets.agg(
            F.sum(
                F.col("minor_blocks") * (F.col("minor_blocks") + F.col("major_blocks"))
            )
        ).first()
        if not tile_count or tile_count > prev_tile_count / 2:
            break
        random_order = F.xxhash64(F.lit(attempt), *_BUCKET_KEYS, "node")
        nodes, prev_tile_count = (
            merge_via_hubs(
                nodes, _build_hub_pairs(buckets, skewed_buckets, random_order)
            ),
            tile_count,
        )

    # With a single minor block, a bucket's tile count grows only linearly with its size.
    large_buckets = layouts.filter(F.col("minor_blocks") > 1)
    if not large_buckets.isEmpty():
        prefix_assignments = build_prefix_buckets(
            buckets.join(large_buckets, _BUCKET_KEYS, "semi"),
            candidates,
            texts,
            similarity,
            workspace,
        )
        buckets, layouts = build_buckets_and_layouts(nodes, prefix_assignments)
        skewed_buckets = layouts.filter(
            F.col("minor_blocks") + F.col("major_blocks") > 2
        )
        # Use the member with the fewest rare shingles as the hub, since it is closest to the content the others share.
        nodes = merge_via_hubs(
            nodes,
            _build_hub_pairs(buckets, skewed_buckets, F.struct("skipped", "node")),
        )
        buckets, layouts = build_buckets_and_layouts(
            nodes,
            lsh_assignments.join(large_buckets, _BUCKET_KEYS, "anti").unionByName(
                prefix_assignments
            ),
        )
    return merge_components(nodes, buckets, layouts).drop("size")


def _build_hub_pairs(
    buckets: DataFrame, skewed_buckets: DataFrame, order_by: Column
) -> DataFrame:
    """Pair each skewed bucket's ``hub`` (first by ``order_by``) with itself and each member of another component."""
    members = buckets.join(skewed_buckets, _BUCKET_KEYS, "semi")
    selected_hub = F.min_by(F.struct("node", "component"), order_by)
    hubs = materialize_coalesced(
        members.groupBy(_BUCKET_KEYS).agg(selected_hub.alias("drawn"))
    )
    should_pair = (F.col("component") != F.col("drawn.component")) | (
        F.col("node") == F.col("drawn.node")
    )
    return (
        members.join(hubs, _BUCKET_KEYS)
        .filter(should_pair)
        .select(F.col("drawn.node").alias("hub"), "node")
    )


def _build_dedup_results(
    signatures: DataFrame, shingle_sets: DataFrame, components: DataFrame
) -> DataFrame:
    component_members = shingle_sets.join(components, "node", "left").select(
        "digest",
        "salts",
        F.struct("lacks_id", "row", "node").alias("member"),
        F.coalesce("component", "node").alias("component"),
    )
    with_representatives = with_group_aggregates(
        materialize_coalesced(component_members),
        "component",
        {"first": F.min("member")},
        "digest",
    )
    labeled_rows = signatures.join(
        with_representatives.select(
            "digest", "first", F.explode("salts").alias("salt")
        ),
        ["digest", "salt"],
        "left",
    )
    has_no_shingles = F.col("digest").isNull()
    return labeled_rows.select(
        F.col("row.id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.when(has_no_shingles, F.col("row.id"))
        .otherwise(F.col("first.row.id"))
        .alias("component_id"),
        (has_no_shingles | (F.col("first.node") == F.col("node"))).alias("kept"),
        F.col("row").alias("row_key"),
    )
