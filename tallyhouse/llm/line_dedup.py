"""Line-level deduplication across documents, to remove boilerplate such as menus, notices and licence text.

Most lines are unique, and their text is never shuffled. Two Bloom filters record which hashes were
seen once and which twice. Only lines that pass the second filter are shuffled, and they are then
counted by their exact text, so false positives cost time but never affect results.

Both are blocked Bloom filters: all bits of a hash lie in one 64-bit word. Each filter is therefore a
distributed table of words that scales with the corpus and is merged word by word without being collected.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.frames import as_utf8_bytes, row_key, salt_column
from tallyhouse.llm.tasks import batch_by_weight, map_rows
from tallyhouse.plans.scratch import Workspace, materialize

BITS_PER_HASH = 5
_FIELD_BITS = 64 // BITS_PER_HASH
_MERGE_BATCH_WORDS = 1 << 20
_FILTER_SCHEMA = "word long, once long, twice long"


def remove_repeated_lines(
    documents: DataFrame,
    *,
    min_documents: int = 2,
    min_length: int = 1,
    keep_first: bool = True,
    filter_bits_per_line: float = 16,
    max_broadcast_words: int = 1 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and ``n_dropped`` for each input row.

    Texts are split on line feeds; a null or empty text is one empty line. A line's key is the line
    with ASCII whitespace trimmed and A-Z lowercased. Lines are dropped if their key has at least
    ``min_length`` code points and occurs in at least ``min_documents`` rows. Repeats within a text count
    once, while duplicate rows count separately. ``keep_first`` retains the key's first occurrence in the
    document with the smallest id, nulls last; rows with the same id and text get identical results.

    The duplicate Bloom filter is broadcast if it has at most ``max_broadcast_words`` words in use.
    Otherwise the hashes are shuffled to join with it. Empty input produces empty output.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in at least two documents")
    rows = documents.select(
        row_key(id_column, text_column).alias("row"),
        as_utf8_bytes(text_column).alias("text"),
    )
    with Workspace(documents.sparkSession, "line-dedup") as workspace:
        hashes = workspace.table(_extract_line_hashes(rows, min_length))
        num_words = max(1, round(hashes.count() * filter_bits_per_line / 64))
        bloom_filter = workspace.table(build_duplicate_bloom_filter(hashes, num_words))
        if bloom_filter.count() <= max_broadcast_words:
            candidates = _apply_bloom_filter(
                _extract_line_keys(rows, min_length),
                F.broadcast(bloom_filter),
                num_words,
            )
        else:
            candidate_hashes = (
                _apply_bloom_filter(hashes, bloom_filter, num_words)
                .groupBy("row")
                .agg(F.collect_set("hash").alias("wanted"))
            )
            candidates = _extract_line_keys(
                rows.join(workspace.table(candidate_hashes), "row"), min_length
            )
        lines_to_drop = materialize(
            _find_lines_to_drop(workspace.table(candidates), min_documents, keep_first)
        )
    annotated = rows.join(lines_to_drop, "row", "left").select(
        "row.id", "text", "line_numbers"
    )
    return map_rows(
        annotated, _drop_lines, "doc_id long, text string, n_lines long, n_dropped long"
    )


def build_duplicate_bloom_filter(hashes: DataFrame, num_words: int) -> DataFrame:
    """Build a Bloom filter, as ``(word, twice)`` rows, that matches every duplicated value in column ``hash``.

    Each task builds both filters for its own rows, so a frequent hash is shuffled once per task.
    Words with too few bits set to match any hash are omitted.
    """
    masks = hashes.select(
        _word(num_words).alias("word"),
        _bloom_mask().alias("once"),
        F.lit(0).cast("long").alias("twice"),
    )
    partial = masks.mapInArrow(_merge_filters, _FILTER_SCHEMA)
    merged = (
        partial.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(_merge_filters, _FILTER_SCHEMA)
    )
    return merged.filter(F.bit_count("twice") >= BITS_PER_HASH).select("word", "twice")


def _word(num_words: int) -> Column:
    return F.pmod("hash", F.lit(num_words))


def _bloom_mask() -> Column:
    """Build a mask with one bit per field of the word, so a hash always sets ``BITS_PER_HASH`` distinct bits."""
    bits = [
        F.pmod(F.hash(F.lit(field), "hash"), _FIELD_BITS) + field * _FIELD_BITS
        for field in range(BITS_PER_HASH)
    ]
    return sum(F.call_function("shiftleft", F.lit(1).cast("long"), bit) for bit in bits)


def _apply_bloom_filter(
    lines: DataFrame, bloom_filter: DataFrame, num_words: int
) -> DataFrame:
    has_all_bits = F.col("twice").bitwiseAND(_bloom_mask()) == _bloom_mask()
    return lines.join(
        bloom_filter, (_word(num_words) == F.col("word")) & has_all_bits, "semi"
    )


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge rows by word. Each chunk's last word carries over to the next, so sorted input yields each word once."""
    carry = np.empty((3, 0), np.int64)
    for chunk in batch_by_weight(batches, _MERGE_BATCH_WORDS, len):
        merged = _merge_words(
            np.hstack(
                [
                    carry,
                    *[
                        [column.to_numpy() for column in batch.columns]
                        for batch in chunk
                    ],
                ]
            )
        )
        carry = merged[:, -1:]
        yield pa.record_batch(list(merged[:, :-1]), ["word", "once", "twice"])
    yield pa.record_batch(list(carry), ["word", "once", "twice"])


def _merge_words(filters: np.ndarray) -> np.ndarray:
    """Reduce each word's rows pairwise. A ``twice`` bit is set if either row has it, or both have it in ``once``."""
    word, once, twice = filters[:, np.argsort(filters[0])]
    position = np.arange(len(word)) - np.searchsorted(word, word)
    while position.any():
        is_right = position % 2 == 1
        right = np.flatnonzero(is_right)
        twice[right - 1] |= twice[right] | (once[right - 1] & once[right])
        once[right - 1] |= once[right]
        word, once, twice, position = (
            values[~is_right] for values in (word, once, twice, position // 2)
        )
    return np.stack([word, once, twice])


def _group_line_numbers_by_key(text: bytes, min_length: int) -> dict[bytes, list[int]]:
    # On bytes, lower() and strip() affect only ASCII letters and ASCII whitespace.
    line_numbers_by_key = defaultdict(list)
    for line_number, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        if (
            len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        ):
            line_numbers_by_key[key].append(line_number)
    return line_numbers_by_key


def _hash(key: bytes) -> int:
    return xxh3_64_intdigest(key) >> 1


def _extract_line_hashes(rows: DataFrame, min_length: int) -> DataFrame:
    """Return one ``(row, hash)`` row per distinct line key in each text."""

    def hash_lines(partition_rows: Iterable[tuple]) -> Iterator[tuple]:
        for row, text in partition_rows:
            yield row, [
                _hash(key) for key in _group_line_numbers_by_key(text, min_length)
            ]

    hash_arrays = map_rows(
        rows, hash_lines, "row struct<id: long, text_hash: long>, hashes array<long>"
    )
    return hash_arrays.select("row", F.explode("hashes").alias("hash"))


def _extract_line_keys(rows: DataFrame, min_length: int) -> DataFrame:
    """Return one row per distinct line key in each text, restricted to the hashes in an optional third column."""

    def extract_keys(partition_rows: Iterable[tuple]) -> Iterator[tuple]:
        for row, text, *hash_filter in partition_rows:
            candidate_hashes = set(chain(*hash_filter))
            for key, line_numbers in _group_line_numbers_by_key(
                text, min_length
            ).items():
                if (key_hash := _hash(key)) in candidate_hashes or not hash_filter:
                    yield row, key_hash, key, line_numbers

    return map_rows(
        rows,
        extract_keys,
        "row struct<id: long, text_hash: long>, hash long, key binary, numbers array<int>",
    )


def _find_lines_to_drop(
    candidates: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the lines to drop as ``(row, line_numbers)``, using a salted join to avoid skew on frequent keys."""
    salted = candidates.withColumn("salt", salt_column(candidates, "row"))
    first_row = (
        F.min(F.struct(F.col("row.id").isNull(), "row")).row
        if keep_first
        else F.lit(None)
    )
    repeated_keys = (
        salted.groupBy("key")
        .agg(
            F.count("*").alias("documents"),
            first_row.alias("first"),
            F.collect_set("salt").alias("salts"),
        )
        .filter(F.col("documents") >= min_documents)
        .select("key", "first", F.explode("salts").alias("salt"))
    )
    all_but_first = F.slice("numbers", 2, F.size("numbers"))
    line_numbers = F.when(F.col("row") == F.col("first"), all_but_first).otherwise(
        F.col("numbers")
    )
    lines_to_drop = salted.join(repeated_keys, ["key", "salt"]).select(
        "row", F.explode(line_numbers).alias("number")
    )
    return lines_to_drop.groupBy("row").agg(
        F.collect_set("number").alias("line_numbers")
    )


def _drop_lines(rows: Iterable[tuple]) -> Iterator[tuple]:
    for doc_id, text, line_numbers in rows:
        lines, to_drop = text.split(b"\n"), set(line_numbers or ())
        cleaned_text = b"\n".join(
            line for line_number, line in enumerate(lines) if line_number not in to_drop
        )
        yield doc_id, cleaned_text.decode(errors="replace"), len(lines), len(to_drop)
