"""Caching wrapper around a BPE tokenizer from the ``tokenizers`` library that encodes each distinct word once.

No token spans a space that starts a word, or the boundary between a letter and following punctuation.
Texts are pre-split at those boundaries, and only cache misses are passed to the library.
"""

import codecs
import json
import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.tasks import cache_per_worker, slices_of
from tallyhouse.llm.word_cache import ID_TYPE, WordCache

# Preprocessing steps that need only a few characters of context, which makes pre-splitting safe.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# ASCII punctuation, excluding the apostrophe (which may continue a word) and characters used in special tokens.
_PUNCTUATION = '!"#$%&()*+,-./:;=?@'

_BYTE_VALUES = np.arange(256)
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
_MAY_START_PIECE = bytes(chr(value) in f" {_PUNCTUATION}" for value in range(256))
# The four excluded values are the UTF-8 lead bytes of non-ASCII whitespace.
_IS_NON_SPACE_START_BYTE = (_BYTE_VALUES > 0x20) & ~np.isin(
    _BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)

# Matches UTF-8 encoded Latin letters with an optional leading space.
_LATIN_WORD_PATTERN = (
    r"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4\xC5][\x80-\xBF])+$"
)
# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from 256.
_NON_PRINTABLE_BYTES = [
    value for value in range(256) if value == 0x20 or not chr(value).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(value)
        if value in _NON_PRINTABLE_BYTES
        else value
    )
    for value in range(256)
)

_SEPARATOR = b"\xf8"
_PIECES_PER_CALL = 64


class CachingTokenizer:
    """Encodes as the library does without special tokens added, truncation or padding, and decodes likewise."""

    def __init__(self, config_json: str, cache_bits: int = 21):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = Tokenizer.from_str(config_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._separator_id = self._library.token_to_id(
            _BYTE_TO_UNICODE[ord(_SEPARATOR)]
        )
        self._merges_only = (
            Tokenizer(self._library.model)
            if _supports_word_concatenation(json.loads(config_json))
            else None
        )
        self._cache = WordCache(cache_bits)
        self._spellings: pa.Array | None = None
        self.vocabulary_size = max(self._library.get_vocab().values()) + 1
        added_tokens = self._library.get_added_tokens_decoder().values()
        self.longest_added_token = max(
            (len(token.content.encode()) for token in added_tokens), default=0
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text. Invalid bytes are treated as U+FFFD."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        split_offsets = _find_split_offsets(data, text_offsets)
        ids, id_offsets = self._cache.ids_of(data, split_offsets, self._encode_new)
        boundaries = id_offsets[np.searchsorted(split_offsets, text_offsets)].tolist()
        return [ids[start:end] for start, end in zip(boundaries, boundaries[1:])]

    def encode_one(self, text: str) -> np.ndarray:
        """Encode a single text with the library, bypassing the cache."""
        return np.array(
            self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, with special tokens kept and unknown ids skipped."""
        if self._library.decoder is not None:
            return self._library.decode(ids.tolist(), skip_special_tokens=False)
        # Without a decoder the library joins tokens with spaces, which Arrow does many times faster.
        if self._spellings is None:
            self._spellings = pa.array(
                map(self._library.id_to_token, range(self.vocabulary_size)), pa.string()
            )
        tokens = self._spellings.take(ids[ids < self.vocabulary_size]).drop_null()
        return pc.binary_join(pa.ListArray.from_arrays([0, len(tokens)], tokens), " ")[
            0
        ].as_py()

    def _encode_new(self, pieces: pa.Array) -> pa.LargeBinaryArray:
        """Encode cache misses, returning the packed token ids of each piece."""
        is_word = pc.match_substring_regex(pieces, _LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_word &= self._merges_only is not None
        word_indices = np.flatnonzero(is_word)
        other_indices = np.flatnonzero(~is_word)
        encoded = pa.concat_arrays(
            [
                self._encode_words(pieces.take(word_indices)),
                self._encode_pieces(pieces.take(other_indices)),
            ]
        )
        return encoded.take(
            np.argsort(np.append(word_indices, other_indices), kind="stable")
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeBinaryArray:
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        ids, offsets = _encode_batch(self._library, texts)
        return slices_of(ids, offsets * ID_TYPE.itemsize)

    def _encode_words(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Encode plain words in bulk using only the BPE model.

        They need no pre-tokenization, so they are concatenated, each terminated by a byte that never occurs in UTF-8.
        """
        groups = pa.ListArray.from_arrays(
            [*range(0, len(words), _PIECES_PER_CALL), len(words)], words
        )
        joined = pc.binary_join(groups, pa.scalar(_SEPARATOR, words.type)).to_pylist()
        texts = [
            codecs.charmap_decode(group + _SEPARATOR, None, _BYTE_TO_UNICODE)[0]
            for group in joined
        ]
        ids, _ = _encode_batch(self._merges_only, texts)
        separator_indices = np.flatnonzero(ids == self._separator_id)
        offsets = np.append(0, separator_indices - np.arange(len(words)))
        return slices_of(np.delete(ids, separator_indices), offsets * ID_TYPE.itemsize)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def broadcast_tokenizer(
    spark: SparkSession, path: str
) -> Callable[[], CachingTokenizer]:
    """Validate and broadcast a tokenizer file, returning a getter for tasks. Only the driver needs the file."""
    config_json = Path(path).read_text(encoding="utf-8")
    if not _supports_presplitting(json.loads(config_json)):
        raise ValueError(
            f"{path} is no byte-level BPE tokenizer that splits texts into words first"
        )
    return cache_per_worker(spark, CachingTokenizer, config_json)


def _encode_batch(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the ``len(texts) + 1`` offsets that delimit the texts."""
    batches = (
        texts[start : start + _PIECES_PER_CALL]
        for start in range(0, len(texts), _PIECES_PER_CALL)
    )
    id_lists = [
        encoding.ids
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), np.cumsum(
        [0, *map(len, id_lists)]
    )


def _supports_presplitting(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    *split_steps, last_step = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        config["model"].get("type") == "BPE"
        and not config["model"].get("dropout")
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_steps == ([] if last_step.get("use_regex", True) else [_WORD_SPLIT])
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & {" ", *_PUNCTUATION}
            for token in config["added_tokens"]
        )
    )


def _supports_word_concatenation(config: dict) -> bool:
    """Return whether a word's tokens depend only on its bytes and the separator never merges with other tokens."""
    model = config["model"]
    separator = _BYTE_TO_UNICODE[ord(_SEPARATOR)]
    return (
        not config.get("normalizer")
        and not any(
            map(
                model.get,
                ("end_of_word_suffix", "continuing_subword_prefix", "ignore_merges"),
            )
        )
        and not any(token["content"].isalpha() for token in config["added_tokens"])
        and [token for token in model["vocab"] if separator in token] == [separator]
    )


def _find_split_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return sorted byte offsets that no token can span, including the text boundaries."""
    values = np.frombuffer(data, np.uint8)
    candidates = (
        np.flatnonzero(np.frombuffer(data.translate(_MAY_START_PIECE), np.bool_)[1:-1])
        + 1
    )
    is_safe = np.where(
        values[candidates] == 0x20,
        _IS_NON_SPACE_START_BYTE[values[candidates + 1]],
        _IS_LETTER[values[candidates - 1]],
    )
    is_split = np.zeros(len(values) + 1, np.bool_)
    is_split[candidates] = is_safe
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
