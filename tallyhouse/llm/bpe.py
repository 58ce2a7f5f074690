"""BPE encoding and decoding, with long texts encoded in parallel across tasks.

A text is recursively split in half, ignoring word boundaries, until the parts are short. These leaves
are encoded in parallel and merged back up the tree. A split changes the tokens around it, so each
merge re-encodes a window across the boundary, doubling it until its ends match the tokens of both sides.

Matching tokens guarantee an exact result. A token sequence is the BPE encoding of a word if each
adjacent pair is, so encodings can be spliced where they overlap. Normalization and pre-tokenization
need only a few characters of context, fewer than the overlap covers. The exception is a run of
combining marks, so a window never splits one.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, repeat, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named
from tallyhouse.llm.frames import as_utf8_bytes, as_long_id
from tallyhouse.llm.tasks import map_rows, batch_text_rows
from tallyhouse.llm.tokenizer import CachingTokenizer, broadcast_tokenizer
from tallyhouse.llm.word_cache import ID_TYPE
from tallyhouse.plans.shaping import get_shuffle_partitions

_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"
_LEAF_SCHEMA = "doc_id long, text_hash long, place int, text binary"
_INITIAL_WINDOW_CHARS = 256
# Pre-tokenization looks back at most four characters. This many tokens cover them even at one byte per token.
_MIN_SHARED_TOKENS = 16


class EncodedSegment(NamedTuple):
    """A text segment and its token IDs when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    leaf_bytes: int = 32 << 10,
    with_decoded: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each input row, returning ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    The token IDs exactly match the tokenizer library's output for the full text, regardless of
    ``leaf_bytes``. A text up to that size is a single leaf and is encoded in its input partition; only
    longer texts are shuffled. Null or empty text has no tokens. Null document IDs and duplicate rows
    are preserved. Empty input produces empty output.

    ``with_decoded`` adds the ``text`` that ``decode`` returns, without a second Python worker per task.
    """
    if leaf_bytes < 8:
        raise ValueError("a leaf must have room for two characters")
    get_tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    schema = f"{_ENCODED_SCHEMA}, text string" if with_decoded else _ENCODED_SCHEMA

    def build_output_row(doc_id: int | None, ids: np.ndarray) -> tuple:
        row = doc_id, len(ids), ids.tobytes()
        return (*row, get_tokenizer().decode(ids)) if with_decoded else row

    def encode_short_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            build_output_row(doc_id, ids)
            for doc_id, _, ids in _with_token_ids(rows, get_tokenizer)
        )

    def merge_encoded_leaves(leaves: Iterator[tuple]) -> Iterator[tuple]:
        return starmap(build_output_row, _merge_leaves_by_tree(leaves, get_tokenizer))

    texts_df = documents.select(
        as_long_id(id_column).alias("doc_id"), as_utf8_bytes(text_column).alias("text")
    )
    is_leaf = F.octet_length("text") <= leaf_bytes
    leaves_df = _encode_leaves(texts_df.filter(~is_leaf), get_tokenizer, leaf_bytes)
    return map_rows(texts_df.filter(is_leaf), encode_short_texts, schema).union(
        map_rows(leaves_df, merge_encoded_leaves, schema)
    )


def decode(
    encoded_df: DataFrame,
    tokenizer_file: str,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """One row per input row: ``doc_id`` and the library's decoded ``text``, special tokens included; null for null."""
    get_tokenizer = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_file)

    def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, ids in rows:
            yield doc_id, (
                None
                if ids is None
                else get_tokenizer().decode(np.frombuffer(ids, ID_TYPE))
            )

    tokens_df = encoded_df.select(
        as_long_id(id_column).alias("id"), named(ids_column).alias("ids")
    )
    return map_rows(tokens_df, decode_partition, "doc_id long, text string")


def with_digests(round_trip_df: DataFrame) -> DataFrame:
    """Add SHA-256 digests of ``ids`` and the decoded ``text`` for auditing, and drop ``text``."""
    digests = {"ids_sha256": F.sha2("ids", 256), "decoded_sha256": F.sha2("text", 256)}
    return round_trip_df.withColumns(digests).drop("text")


def split_into_leaves(text: bytes, leaf_bytes: int) -> Iterator[bytes]:
    """Recursively split UTF-8 text at character boundaries, yielding the leaves from left to right."""
    if len(text) <= leaf_bytes:
        yield text
        return
    middle = len(text) // 2
    middle = next(
        (
            offset
            for offset in range(middle, middle - 4, -1)
            if text[offset] & 0xC0 != 0x80
        ),
        middle,
    )
    yield from split_into_leaves(text[:middle], leaf_bytes)
    yield from split_into_leaves(text[middle:], leaf_bytes)


def merge_leaves(
    leaves: Sequence[EncodedSegment], tokenizer: CachingTokenizer
) -> EncodedSegment:
    """Recursively merge encoded leaves into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return _merge_segments(
        merge_leaves(leaves[:middle], tokenizer),
        merge_leaves(leaves[middle:], tokenizer),
        tokenizer,
    )


def _merge_segments(
    left: EncodedSegment, right: EncodedSegment, tokenizer: CachingTokenizer
) -> EncodedSegment:
    min_overlap = _MIN_SHARED_TOKENS + tokenizer.longest_added_token
    window_chars = _INITIAL_WINDOW_CHARS
    while True:
        tail = _tail(left.text, window_chars)
        head = _head(right.text, window_chars)
        window_ids = tokenizer.encode_one(tail + head)
        left_splice = _find_token_overlap(
            left, tail, window_ids, tokenizer, min_overlap, step=1
        )
        right_splice = _find_token_overlap(
            right, head, window_ids, tokenizer, min_overlap, step=-1
        )
        if (
            left_splice
            and right_splice
            and left_splice[1] + right_splice[1] <= len(window_ids)
        ):
            boundary_ids = window_ids[
                left_splice[1] : len(window_ids) - right_splice[1]
            ]
            ids = np.concatenate(
                [
                    left.ids[: left_splice[0]],
                    boundary_ids,
                    right.ids[len(right.ids) - right_splice[0] :],
                ]
            )
            return EncodedSegment(left.text + right.text, ids)
        window_chars *= 2


def _find_token_overlap(
    segment: EncodedSegment,
    edge_text: str,
    window_ids: np.ndarray,
    tokenizer: CachingTokenizer,
    min_overlap: int,
    step: int,
) -> tuple[int, int] | None:
    """Return how many segment tokens to keep and window tokens to skip, or None if the overlap is too short.

    ``edge_text`` is the part of the segment inside the window. Encoding it in isolation aligns the two:
    it shares a suffix with the segment and a prefix with the window. Tokens in both the prefix and the
    suffix occur at the same text position in all three encodings. ``step=-1`` mirrors this for the
    right segment.
    """
    if len(edge_text) == len(segment.text):
        return 0, 0
    edge_ids = tokenizer.encode_one(edge_text)[::step]
    window_match_length = _common_prefix_length(edge_ids, window_ids[::step])
    segment_match_length = _common_prefix_length(edge_ids[::-1], segment.ids[::-step])
    if window_match_length + segment_match_length - len(edge_ids) < min_overlap:
        return None
    return len(segment.ids) - (len(edge_ids) - window_match_length), window_match_length


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.argmax(np.append(first[:length] != second[:length], True)))


def _tail(text: str, num_chars: int) -> str:
    start = max(0, len(text) - num_chars)
    while start > 0 and _is_combining_mark(text[start]):
        start -= 1
    return text[start:]


def _head(text: str, num_chars: int) -> str:
    while num_chars < len(text) and _is_combining_mark(text[num_chars]):
        num_chars += 1
    return text[:num_chars]


def _is_combining_mark(character: str) -> bool:
    return unicodedata.category(character).startswith("M")


def _with_token_ids(
    rows: Iterator[tuple], get_tokenizer: Callable[[], CachingTokenizer]
) -> Iterator[tuple]:
    """Encode the text in each row's last field and append the token IDs."""
    for batch in batch_text_rows(rows):
        yield from (
            (*row, ids)
            for row, ids in zip(
                batch, get_tokenizer().encode([row[-1] for row in batch])
            )
        )


def _encode_leaves(
    texts_df: DataFrame, get_tokenizer: Callable[[], CachingTokenizer], leaf_bytes: int
) -> DataFrame:
    """Split texts into leaves, repartition them for parallel encoding, then regroup them by document in order."""

    def split_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in rows:
            yield from (
                (doc_id, text_hash, *leaf)
                for leaf in enumerate(split_into_leaves(text, leaf_bytes))
            )

    def encode_partition(leaves: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*leaf, ids.tobytes())
            for *leaf, ids in _with_token_ids(leaves, get_tokenizer)
        )

    leaves_df = map_rows(
        texts_df.select("doc_id", F.xxhash64("text"), "text"),
        split_partition,
        _LEAF_SCHEMA,
    )
    repartitioned_df = leaves_df.repartition(
        get_shuffle_partitions(texts_df.sparkSession), "doc_id", "text_hash", "place"
    )
    encoded_df = map_rows(
        repartitioned_df, encode_partition, f"{_LEAF_SCHEMA}, ids binary"
    )
    return encoded_df.repartition("doc_id", "text_hash").sortWithinPartitions(
        "doc_id", "text_hash", "place"
    )


def _merge_leaves_by_tree(
    leaves: Iterator[tuple], get_tokenizer: Callable[[], CachingTokenizer]
) -> Iterator[tuple]:
    """Yield ``(doc_id, ids)`` for each tree. Duplicate input rows share a tree, which is emitted once per row."""
    for (doc_id, _), tree_leaves in groupby(leaves, itemgetter(0, 1)):
        segments = []
        for _, duplicates in groupby(tree_leaves, itemgetter(2)):
            *_, text, ids = next(duplicates)
            segments.append(
                EncodedSegment(
                    text.decode(errors="replace"), np.frombuffer(ids, ID_TYPE)
                )
            )
            num_copies = 1 + sum(1 for _ in duplicates)
        yield from repeat(
            (doc_id, merge_leaves(segments, get_tokenizer()).ids), num_copies
        )
