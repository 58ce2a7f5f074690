"""Deobfuscation of spellings used to evade word filters: ``1d10t``, ``i d i o t``, ``idiooot``.

The input is modeled as the output of a noisy channel that replaces letters with homoglyphs, inserts
separators and repeats letters. Each potentially obfuscated span becomes a lattice of candidate
decodings, and the Viterbi algorithm finds the most likely one under the combined channel model and
character language model. All other text has a single decoding and is left unchanged.

Costs are negative log probabilities (natural log).
"""

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby
from string import ascii_lowercase

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import as_utf8_bytes, as_long_id
from tallyhouse.llm.tasks import map_rows, cache_per_worker, batch_text_rows

# The letters that each digit or special character may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
}

_HOMOGLYPH_COST = 1.5
_DOUBLING_COST = 8.0
_TRIPLE_LETTER_COST = 4.0
_DROPPED_SEPARATOR_COST = 0.2
_KEPT_SEPARATOR_COST = 4.0
# A literal non-letter is rare inside a word, less rare at either end, and common as trailing punctuation.
_INNER_NON_LETTER_COST = 10.0
_EDGE_NON_LETTER_COST = 3.5

_GLYPH_PATTERN = r"[\w@$!|+]"
_SPACED_WORD_PATTERN = rf"{_GLYPH_PATTERN}(?P<gap>[ .*-]){_GLYPH_PATTERN}(?:(?P=gap){_GLYPH_PATTERN})+(?!{_GLYPH_PATTERN})"
_OBFUSCATED_WORD_PATTERN = (
    rf"[^\W\d_]*?(?:[\d_@$!|+]|(?P<letter>\w)(?P=letter)){_GLYPH_PATTERN}*"
)
_OBFUSCATION_PATTERN = re.compile(
    rf"(?<!{_GLYPH_PATTERN})(?:{_SPACED_WORD_PATTERN}|{_OBFUSCATED_WORD_PATTERN})"
)
_SEPARATORS = " .*-_"

# The model's alphabet: the word boundary, unaccented a-z, and five buckets for all other letters.
_BOUNDARY_SYMBOL = 0
_SYMBOL_BITS = 5
_NUM_SYMBOLS = 1 << _SYMBOL_BITS
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_NGRAM_ORDER - 1)
_COUNT_BATCH_SIZE = 2 << 20
_RUN_CACHE_SIZE = 4096
_SPAN_CACHE_SIZE = 1 << 18
_MAX_CACHED_LENGTH = 64


def fit_character_model(
    documents: DataFrame, *, text_column: str = "text"
) -> np.ndarray:
    """Fit a character 4-gram model on all texts: the cost of each letter given the previous three in its word.

    The cost table has a fixed size of about a million entries. With no text, all letters have equal cost.
    """

    def count_partition_ngrams(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(_NUM_SYMBOLS**_NGRAM_ORDER, np.int64)
        for batch in batch_text_rows(rows, _COUNT_BATCH_SIZE):
            batch_text = b" ".join(
                [b" " * _NGRAM_ORDER, *(text for (text,) in batch), b""]
            ).decode(errors="replace")
            for start in range(0, len(batch_text), _COUNT_BATCH_SIZE):
                counts += _count_ngrams(
                    batch_text[start : start + _COUNT_BATCH_SIZE + _NGRAM_ORDER - 1]
                )
        ngrams = np.flatnonzero(counts)
        yield ngrams, counts[ngrams]

    partial_counts = map_rows(
        documents.select(as_utf8_bytes(text_column).alias("text")),
        count_partition_ngrams,
        "gram array<long>, n array<long>",
    )
    totals = (
        partial_counts.select(F.inline(F.arrays_zip("gram", "n")))
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(_NUM_SYMBOLS**_NGRAM_ORDER)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return _compute_smoothed_costs(
        _truncate_contexts_at_word_start(counts.reshape((_NUM_SYMBOLS,) * _NGRAM_ORDER))
    )


def deobfuscate_texts(
    documents: DataFrame,
    character_model: np.ndarray,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the lowercased, deobfuscated ``text`` for each input row. Null text is treated as empty."""
    get_restorer = broadcast_restorer(documents.sparkSession, character_model)
    texts_df = documents.select(
        as_long_id(id_column).alias("id"), as_utf8_bytes(text_column).alias("text")
    )

    def deobfuscate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, get_restorer().restore(text)) for doc_id, text in rows)

    return map_rows(texts_df, deobfuscate_partition, "doc_id long, text string")


def broadcast_restorer(
    spark: SparkSession, character_model: np.ndarray
) -> Callable[[], "Restorer"]:
    """Return a getter for a per-worker ``Restorer``, whose caches are reused across tasks."""
    return cache_per_worker(spark, Restorer, character_model)


class Restorer:
    """Deobfuscates text using a cost table from ``fit_character_model``."""

    def __init__(self, character_model: np.ndarray):
        self._decode = partial(
            _viterbi,
            memoryview(character_model),
            lru_cache(_RUN_CACHE_SIZE)(_get_candidate_decodings),
        )
        self._remembered = lru_cache(_SPAN_CACHE_SIZE)(self._decode)

    def restore(self, text: bytes) -> str:
        """Return the most likely decoding of UTF-8 text, lowercased. Numbers and standalone punctuation are unchanged."""
        return _OBFUSCATION_PATTERN.sub(
            self._best_reading, text.decode(errors="replace").lower()
        )

    def _best_reading(self, match: re.Match) -> str:
        span = match[0]
        return (
            self._remembered(span)
            if len(span) <= _MAX_CACHED_LENGTH
            else self._decode(span)
        )


def _viterbi(costs: memoryview, readings_of: Callable, stretch: str) -> str:
    """Return the lowest-cost decoding of a span.

    Each state is an n-gram context. Its best path is stored as a cost and a linked list of decodings.
    """
    if not any(map(str.isalpha, stretch)):
        return stretch
    runs = [(glyph, len(list(repeats))) for glyph, repeats in groupby(stretch)]
    paths = {_BOUNDARY_SYMBOL: (0.0, None)}
    for position, (glyph, repeats) in enumerate(runs):
        next_paths = {}
        for decoding, symbols, channel_cost in readings_of(
            glyph, repeats, position == 0, position == len(runs) - 1
        ):
            for context, (cost, backpointer) in paths.items():
                cost += channel_cost
                for symbol in symbols:
                    ngram = context << _SYMBOL_BITS | symbol
                    cost += costs[ngram]
                    context = ngram % _NUM_CONTEXTS if symbol else _BOUNDARY_SYMBOL
                if context not in next_paths or cost < next_paths[context][0]:
                    next_paths[context] = cost, (backpointer, decoding)
        paths = next_paths
    _, backpointer = paths[
        min(
            paths,
            key=lambda context: paths[context][0] + costs[context << _SYMBOL_BITS],
        )
    ]
    decodings = []
    while backpointer:
        backpointer, decoding = backpointer
        decodings.append(decoding)
    return "".join(reversed(decodings))


def _get_candidate_decodings(
    glyph: str, repeats: int, is_first: bool, is_last: bool
) -> list[tuple[str, list[int], float]]:
    """Return ``(text, symbols, channel_cost)`` for each candidate decoding of a run of one character."""
    original = glyph * repeats
    if glyph in _SEPARATORS:
        candidate_costs = {original: _KEPT_SEPARATOR_COST, "": _DROPPED_SEPARATOR_COST}
    elif not glyph.isalpha():
        is_punctuation = (
            is_last and not glyph.isdigit() and (glyph == "!" or repeats > 2)
        )
        literal_cost = (
            0.0
            if is_punctuation
            else (
                _EDGE_NON_LETTER_COST if is_first or is_last else _INNER_NON_LETTER_COST
            )
        )
        substitutions = [
            letter * count
            for letter in HOMOGLYPHS.get(glyph, "")
            for count in (1, min(repeats, 2))
        ]
        candidate_costs = {
            original: literal_cost,
            **dict.fromkeys(
                substitutions, _HOMOGLYPH_COST + _DOUBLING_COST * is_punctuation
            ),
        }
    elif repeats > 2:
        candidate_costs = {glyph: 0.0, glyph * 2: 0.0, glyph * 3: _TRIPLE_LETTER_COST}
    else:
        candidate_costs = {glyph: _DOUBLING_COST, original: 0.0}
    return [
        (text, [_char_to_symbol(character) for character in text], cost)
        for text, cost in candidate_costs.items()
    ]


def _char_to_symbol(character: str) -> int:
    if not character.isalpha():
        return _BOUNDARY_SYMBOL
    base = unicodedata.normalize("NFD", character.lower())[0]
    num_other_buckets = _NUM_SYMBOLS - 1 - len(ascii_lowercase)
    return 1 + (
        ascii_lowercase.index(base)
        if base in ascii_lowercase
        else len(ascii_lowercase) + ord(base) % num_other_buckets
    )


def _count_ngrams(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    symbol_lookup = np.zeros(distinct_code_points[-1] + 1, np.int32)
    symbol_lookup[distinct_code_points] = [
        _char_to_symbol(chr(code_point)) for code_point in distinct_code_points
    ]
    symbols = ngrams = symbol_lookup.take(code_points)
    for offset in range(1, _NGRAM_ORDER):
        ngrams = ngrams[:-1] << _SYMBOL_BITS | symbols[offset:]
    return np.bincount(ngrams, minlength=_NUM_SYMBOLS**_NGRAM_ORDER)


def _truncate_contexts_at_word_start(counts: np.ndarray) -> np.ndarray:
    """Marginalize out the context before the start of a word, and discard runs of boundary symbols."""
    for position in range(1, _NGRAM_ORDER - 1):
        after_boundary = counts[(slice(None),) * position + (_BOUNDARY_SYMBOL,)]
        total = after_boundary.sum(tuple(range(position)))
        after_boundary[...] = 0
        after_boundary[(_BOUNDARY_SYMBOL,) * position] = total
    counts[(_BOUNDARY_SYMBOL,) * _NGRAM_ORDER] = 0
    return counts


def _compute_smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to costs using Witten-Bell interpolation.

    The more distinct continuations a context has, the more weight goes to the lower-order model.
    """
    probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for num_dropped_axes in reversed(range(_NGRAM_ORDER)):
        ngram_counts = counts.sum(tuple(range(num_dropped_axes)))
        num_continuations = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probabilities = (ngram_counts + num_continuations * probabilities) / (
            ngram_counts.sum(-1, keepdims=True) + num_continuations
        )
    costs = -np.log(probabilities).astype(np.float32).ravel()
    costs[_BOUNDARY_SYMBOL] = 0
    return costs
