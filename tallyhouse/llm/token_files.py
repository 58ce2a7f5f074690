"""Write and read a corpus as compressed token ids in document order.

A token store is a directory with shard files under ``shards`` and a Parquet table ``manifest`` that records
each shard's offset in the corpus. Documents never span shards. The shard layout is little-endian:

    header     magic, vocabulary size, document count, block count
    documents  id, non-null id flag, token count
    blocks     token count, CRC-32 of the token ids, payload size, CRC-32 of the payload
    checksum   CRC-32 of everything above
    payloads   one per block, compressed by ``range_coder``
"""

import zlib
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import as_utf8_bytes, as_long_id
from tallyhouse.llm.range_coder import decode_block, encode_block
from tallyhouse.llm.storage import (
    CorruptDataError,
    create_file,
    make_unique_filename,
    open_file,
)
from tallyhouse.llm.tasks import batch_by_weight, map_rows, batch_text_rows
from tallyhouse.llm.tokenizer import broadcast_tokenizer
from tallyhouse.llm.word_cache import ID_TYPE
from tallyhouse.operators.running import with_running_totals
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.files import Folder

MANIFEST_SCHEMA = (
    "file string, start long, n_documents long, n_tokens long, n_bytes long"
)

_SHARD_SCHEMA = (
    "part int, number int, file string, n_documents long, n_tokens long, n_bytes long"
)
_MAGIC = b"TALLYID1"
_HEADER_DTYPE = np.dtype(
    [
        ("magic", "S8"),
        ("vocabulary_size", "<u4"),
        ("documents", "<u4"),
        ("blocks", "<u4"),
    ]
)
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("length", "<u4")])
_BLOCK_DTYPE = np.dtype(
    [("length", "<u4"), ("ids_crc", "<u4"), ("size", "<u4"), ("code_crc", "<u4")]
)
_CHECKSUM_BYTES = 4
_PARTITIONS_PER_BAND = 1024


def write_tokens(
    documents: DataFrame,
    location: str,
    tokenizer_file: str,
    *,
    end_id: int,
    shard_ids: int = 8_000_000,
    block_ids: int = 2_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize every row, append ``end_id``, and write a new token store. Fails if the store already exists.

    Documents are sorted by ascending id, nulls last, with ties broken by text hash. Duplicate rows
    are preserved. A null or empty text is stored as just ``end_id``. A shard holds at most ``shard_ids``
    tokens, unless a single document exceeds that, and a block holds at most ``block_ids``. Empty input
    produces an empty manifest.
    """
    folder = Folder(documents.sparkSession, location)
    if folder.names("manifest"):
        raise FileExistsError(location)
    store_uri = folder.uri
    get_tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    end_token = np.array([end_id], ID_TYPE)

    def tokenize(rows: Iterator[tuple]) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batch_text_rows(rows):
            doc_ids, texts = zip(*batch)
            yield from zip(
                doc_ids,
                (
                    np.concatenate([ids, end_token])
                    for ids in get_tokenizer().encode(texts)
                ),
            )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, shard in enumerate(
            batch_by_weight(
                tokenize(rows), shard_ids, lambda document: len(document[1])
            )
        ):
            filename = make_unique_filename(
                f"shards/{partition_id:06d}-{shard_index:04d}", ".ids"
            )
            with create_file(store_uri, filename) as file:
                n_bytes = file.write(
                    pack_shard(
                        shard,
                        max(get_tokenizer().vocabulary_size, end_id + 1),
                        block_ids,
                    )
                )
            yield partition_id, shard_index, filename, len(shard), sum(
                len(ids) for _, ids in shard
            ), n_bytes

    texts_df = documents.select(
        as_long_id(id_column).alias("id"), as_utf8_bytes(text_column).alias("text")
    )
    sorted_df = texts_df.repartitionByRange(F.asc_nulls_last("id"), F.xxhash64("text"))
    sorted_df = sorted_df.sortWithinPartitions(
        F.asc_nulls_last("id"), F.xxhash64("text")
    )
    shards_df = materialize(map_rows(sorted_df, write_partition, _SHARD_SCHEMA))
    _build_manifest(shards_df).write.mode("append").parquet(
        f"{folder.location}/manifest"
    )


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read the manifest, one row per shard. ``start`` is the total token count of all preceding shards."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(
        f"{location.rstrip('/')}/manifest"
    )


def read_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (offset in the corpus), ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers and include the end id. A checksum mismatch fails the read.
    """
    store_uri = Folder(spark, location).uri
    manifest_df = read_manifest(spark, location)

    def read_partition(shards: Iterator[tuple]) -> Iterator[tuple]:
        for filename, start in shards:
            with open_file(store_uri, filename) as file:
                content = file.read()
            for doc_id, ids in unpack_shard(content):
                yield doc_id, start, len(ids), ids.tobytes()
                start += len(ids)

    shards_df = manifest_df.select("file", "start").repartition(
        max(1, manifest_df.count())
    )
    return map_rows(
        shards_df, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def pack_shard(
    documents: Sequence[tuple[int | None, np.ndarray]],
    vocabulary_size: int,
    block_ids: int,
) -> bytes:
    """Serialize (document id, token ids) pairs into the shard file format."""
    ids = np.concatenate([tokens for _, tokens in documents]).astype(
        ID_TYPE, copy=False
    )
    blocks = np.array_split(ids, -(-len(ids) // block_ids))
    payloads = [encode_block(block, vocabulary_size) for block in blocks]
    block_table = [
        (len(block), zlib.crc32(block), len(payload), zlib.crc32(payload))
        for block, payload in zip(blocks, payloads)
    ]
    doc_table = [
        (doc_id or 0, doc_id is not None, len(tokens)) for doc_id, tokens in documents
    ]
    header = np.array(
        [(_MAGIC, vocabulary_size, len(doc_table), len(block_table))], _HEADER_DTYPE
    )
    metadata = (
        header.tobytes()
        + np.array(doc_table, _DOCUMENT_DTYPE).tobytes()
        + np.array(block_table, _BLOCK_DTYPE).tobytes()
    )
    return b"".join([metadata, _compute_checksum(metadata), *payloads])


def unpack_shard(content: bytes) -> list[tuple[int | None, np.ndarray]]:
    """Deserialize a shard produced by ``pack_shard``, verifying every checksum."""
    vocabulary_size, doc_table, block_table, payload_offset = _read_tables(content)
    payloads = [
        content[start:end]
        for start, end in pairwise(
            accumulate(block_table["size"].tolist(), initial=payload_offset)
        )
    ]
    _verify_block_checksums("code", payloads, block_table["code_crc"])
    blocks = [
        decode_block(payload, length, vocabulary_size).astype(ID_TYPE, copy=False)
        for payload, length in zip(payloads, block_table["length"].tolist())
    ]
    _verify_block_checksums("ids", blocks, block_table["ids_crc"])
    doc_ids = [doc_id if has_id else None for doc_id, has_id, _ in doc_table.tolist()]
    return list(
        zip(
            doc_ids,
            np.split(
                np.concatenate(blocks), np.cumsum(doc_table["length"], dtype=np.int64)
            ),
        )
    )


def _read_tables(content: bytes) -> tuple[int, np.ndarray, np.ndarray, int]:
    if len(content) < _HEADER_DTYPE.itemsize or not content.startswith(_MAGIC):
        raise CorruptDataError("not a token shard")
    _, vocabulary_size, n_documents, n_blocks = np.frombuffer(
        content, _HEADER_DTYPE, 1
    ).item()
    block_table_offset = _HEADER_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
    end = block_table_offset + n_blocks * _BLOCK_DTYPE.itemsize
    if content[end : end + _CHECKSUM_BYTES] != _compute_checksum(content[:end]):
        raise CorruptDataError("the shard's tables do not match their checksum")
    doc_table = np.frombuffer(
        content, _DOCUMENT_DTYPE, n_documents, _HEADER_DTYPE.itemsize
    )
    return (
        vocabulary_size,
        doc_table,
        np.frombuffer(content, _BLOCK_DTYPE, n_blocks, block_table_offset),
        end + _CHECKSUM_BYTES,
    )


def _compute_checksum(metadata: bytes) -> bytes:
    return zlib.crc32(metadata).to_bytes(_CHECKSUM_BYTES, "little")


def _verify_block_checksums(
    kind: str, blocks: Sequence[bytes | np.ndarray], expected: np.ndarray
) -> None:
    if len(
        corrupt_indices := np.flatnonzero(
            [zlib.crc32(block) for block in blocks] != expected
        )
    ):
        raise CorruptDataError(
            f"wrong checksum for the {kind} of blocks {corrupt_indices.tolist()}"
        )


def _build_manifest(shards_df: DataFrame) -> DataFrame:
    banded_df = shards_df.withColumn(
        "band", F.floor(F.col("part") / _PARTITIONS_PER_BAND)
    )
    totals_df = with_running_totals(
        banded_df,
        [],
        ["band"],
        [F.col("part"), F.col("number")],
        {"ids": F.col("n_tokens")},
    )
    start = F.col("ids_through") - F.col("n_tokens")
    return totals_df.select(
        "file", start.alias("start"), "n_documents", "n_tokens", "n_bytes"
    )
