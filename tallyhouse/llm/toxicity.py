"""Toxicity scoring of deobfuscated document text.

The score is a logistic regression over *cues*: whole words and word prefixes that occur far more often
in texts labelled toxic than in clean ones. There is no built-in word list. Cue weights are non-negative,
so benign words never offset toxic ones.

Two techniques help when labels are scarce. The adaptive lasso (Zou, 2006) penalises less significant
cues more heavily. Data augmentation adds two halves of each example, its odd and its even words, so
the model can detect texts with fewer toxic words than the training examples contain.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named
from tallyhouse.llm.deobfuscation import (
    fit_character_model,
    deobfuscate_texts,
    broadcast_restorer,
)
from tallyhouse.llm.frames import as_utf8_bytes, as_long_id, stratified_sample
from tallyhouse.llm.tasks import map_rows, cache_per_worker
from tallyhouse.plans.scratch import materialize_coalesced

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_STEM_LENGTHS = range(3, 9)
# The empty prefix matches every word, so its count is the total word count.
_ANY_WORD = ""
# A cue must occur in at least this many toxic texts and reach this toxic-to-clean frequency ratio.
_MIN_TOXIC_TEXTS = 2
_MIN_ENRICHMENT = 6
# Roughly the highest log-likelihood ratio expected by chance among many thousands of words.
# A cue at this level gets the unscaled L1 penalty.
_SIGNIFICANCE_THRESHOLD = 10
_L1_PENALTY = 0.1
_L2_PENALTY = 0.05
# Half-text examples act as a prior: this scale bounds their total weight, so a large label set outweighs them.
_HALF_TEXT_WEIGHT_SCALE = 100
_TRAINING_STEPS = 600


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A character model for deobfuscation plus weighted cues. A cue with a trailing space matches a whole word."""

    character_model: np.ndarray
    cues: tuple[str, ...]
    weights: tuple[float, ...]
    length_weight: float
    bias: float


class _TrainingExample(NamedTuple):
    """Features of a labelled text or half-text: its length feature and sparse cue indices and values."""

    label: int
    is_whole: bool
    length: float
    cues: list[int]
    values: list[float]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 8000,
    max_cues: int = 2000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the character model on all documents and the cue weights on a stratified sample of the labelled ones.

    The sample has at most ``max_documents`` ids, half of them toxic if enough are available. Labels with
    a null id, a null value or no matching document are ignored. An id with conflicting labels is treated
    as toxic, and an id with several texts uses the lexicographically smallest. Identical texts are
    deduplicated. With no labels, every text scores below 0.5.
    """
    character_model = fit_character_model(documents, text_column=text_column)
    valid_labels_df = labels.select(
        as_long_id(id_column).alias("id"),
        (named(label_column).cast("int") > 0).alias("toxic"),
    ).dropna()
    deduped_labels_df = valid_labels_df.groupBy("id").agg(
        F.max("toxic").cast("long").alias("label")
    )
    sample_df = stratified_sample(
        materialize_coalesced(deduped_labels_df), max_documents, F.xxhash64("id")
    )
    texts_df = documents.select(
        as_long_id(id_column).alias("id"), as_utf8_bytes(text_column).alias("text")
    )
    labelled_df = (
        texts_df.join(F.broadcast(sample_df), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    repartitioned_df = labelled_df.repartition(
        documents.sparkSession.sparkContext.defaultParallelism, "text"
    )
    deduped_texts_df = repartitioned_df.groupBy("text").agg(
        F.max("label").alias("label")
    )
    examples_df = materialize_coalesced(
        deobfuscate_texts(deduped_texts_df, character_model, id_column="label").toDF(
            "label", "text"
        )
    )

    cues, significance = _select_top_cues(examples_df, max_cues)
    l1_penalties = _L1_PENALTY * (_SIGNIFICANCE_THRESHOLD / significance) ** 4
    weights, length_weight, bias = _fit_logistic(
        _build_training_examples(examples_df, cues), l1_penalties
    )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        character_model,
        tuple(cues[i] for i in nonzero),
        tuple(weights[nonzero]),
        length_weight,
        bias,
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each input row, where ``score`` is the probability that the text is toxic.

    The score depends only on the full text. A null text is scored as an empty one, which has no cues.
    Null ids and duplicate rows are preserved. Empty input produces empty output.
    """
    score = _build_score_column(
        documents.sparkSession, model, as_utf8_bytes(text_column)
    )
    return documents.select(as_long_id(id_column).alias("doc_id"), score.alias("score"))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns and the original text."""
    return documents.filter(
        _build_score_column(documents.sparkSession, model, as_utf8_bytes(text_column))
        < threshold
    )


class CueCounter:
    """Counts cues in deobfuscated text in a single Aho-Corasick pass."""

    def __init__(self, cues: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for cue_index, cue in enumerate(cues):
            pattern = cue.rstrip()
            match = cue_index, len(pattern), pattern != cue
            self._automaton.add_word(
                pattern, [*self._automaton.get(pattern, []), match]
            )
        self._automaton.make_automaton()

    def evidence(self, text: str) -> dict[int, float]:
        """Return the sublinear term frequency, ``1 + log(count)``, of each matched cue, keyed by cue index."""
        counts = Counter(
            cue_index
            for end_index, matches in (
                self._automaton.iter(text) if len(self._automaton) else ()
            )
            for cue_index, length, is_whole_word in matches
            if (end_index < length or not text[end_index - length].isalpha())
            and not (is_whole_word and text[end_index + 1 : end_index + 2].isalpha())
        )
        return {cue_index: 1 + math.log(count) for cue_index, count in counts.items()}


def _length_feature(text: str) -> float:
    """Return the log-scaled text length, which corrects for longer texts matching more cues by chance."""
    return math.log1p(len(text) / 1000)


def _build_score_column(
    spark: SparkSession, model: ToxicityModel, text: Column
) -> Column:
    get_restorer = broadcast_restorer(spark, model.character_model)
    get_counter = cache_per_worker(spark, CueCounter, model.cues)
    weights = model.weights
    length_weight = model.length_weight
    bias = model.bias

    def compute_log_odds(raw_text: bytes) -> float:
        restored = get_restorer().restore(raw_text)
        cue_score = sum(
            weights[cue_index] * value
            for cue_index, value in get_counter().evidence(restored).items()
        )
        return bias + length_weight * _length_feature(restored) + cue_score

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                np.array([compute_log_odds(raw_text.as_py()) for raw_text in texts])
            )
        )

    return toxicity(text)


def _select_top_cues(
    examples_df: DataFrame, max_cues: int
) -> tuple[list[str], np.ndarray]:
    """Return the words and prefixes most associated with toxicity, and their log-likelihood ratios.

    Cues are counted over each text's distinct words. This accounts for longer texts having more chance
    matches, and a word repeated within a text counts once.
    """

    def count_cues(rows: Iterator[tuple]) -> Iterator[tuple]:
        clean_counts = Counter()
        toxic_counts = Counter()
        toxic_doc_freq = Counter()
        for label, text in rows:
            cue_counts = Counter(
                cue
                for word in set(_WORD_PATTERN.findall(text))
                for cue in _extract_word_cues(word)
            )
            (toxic_counts if label else clean_counts).update(cue_counts)
            toxic_doc_freq.update(cue_counts.keys() if label else ())
        yield from (
            (cue, toxic_counts[cue], clean_counts[cue], toxic_doc_freq[cue])
            for cue in toxic_counts.keys() | clean_counts.keys()
        )

    partial_counts_df = map_rows(
        examples_df, count_cues, "cue string, toxic long, clean long, toxic_texts long"
    )
    counts_df = partial_counts_df.groupBy("cue").agg(
        *[F.sum(name).alias(name) for name in partial_counts_df.columns[1:]]
    )
    candidates_df = materialize_coalesced(
        counts_df.filter(F.col("toxic_texts") >= _MIN_TOXIC_TEXTS)
    )
    totals = candidates_df.filter(F.col("cue") == _ANY_WORD).first()
    if totals is None or not totals.clean:
        return [], np.empty(0)
    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = totals.toxic / (totals.toxic + totals.clean)

    def compute_llr_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (toxic + clean) / expected_rate)
        ).otherwise(0)

    scored_df = candidates_df.filter(
        toxic / totals.toxic >= _MIN_ENRICHMENT * clean / totals.clean
    ).select(
        "cue",
        (
            compute_llr_term(toxic, base_rate) + compute_llr_term(clean, 1 - base_rate)
        ).alias("significance"),
    )
    top_rows = (
        scored_df.orderBy(F.desc("significance"), "cue").limit(max_cues).collect()
    )
    return [row.cue for row in top_rows], np.array(
        [row.significance for row in top_rows]
    )


def _extract_word_cues(word: str) -> list[str]:
    return [
        _ANY_WORD,
        f"{word} ",
        *(word[:length] for length in _STEM_LENGTHS if length <= len(word)),
    ]


def _build_training_examples(
    examples_df: DataFrame, cues: list[str]
) -> list[_TrainingExample]:
    """Extract features for each labelled text and its two halves, in a deterministic order."""

    def extract_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        counter = CueCounter(cues)
        for label, text in rows:
            words = text.split()
            for is_whole, variant in (
                (True, text),
                (False, " ".join(words[::2])),
                (False, " ".join(words[1::2])),
            ):
                features = counter.evidence(variant)
                yield label, is_whole, _length_feature(variant), list(features), list(
                    features.values()
                )

    schema = "label long, is_whole boolean, length double, cues array<int>, values array<double>"
    return sorted(
        map(
            _TrainingExample._make,
            map_rows(examples_df, extract_features, schema).collect(),
        )
    )


def _fit_logistic(
    examples: list[_TrainingExample], l1_penalties: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Fit an elastic-net logistic regression using projected Adam, with a per-cue L1 penalty.

    Returns the cue weights, the length weight and the bias.
    """
    # Add an empty, clean example so the fit is well defined even with no training data.
    labels, is_whole, lengths, cue_indices, values = zip(
        _TrainingExample(0, True, 0.0, [], []), *examples
    )
    labels = np.array(labels)
    lengths = np.array(lengths)
    sample_weights = np.where(
        is_whole, 1, _HALF_TEXT_WEIGHT_SCALE / (_HALF_TEXT_WEIGHT_SCALE + sum(is_whole))
    )
    row_indices = np.repeat(
        np.arange(len(labels)), [len(indices) for indices in cue_indices]
    )
    cue_indices, values = np.concatenate(cue_indices).astype(np.intp), np.concatenate(
        values
    )
    parameters, first_moment, second_moment = (
        np.zeros(len(l1_penalties) + 2) for _ in range(3)
    )
    weights = parameters[:-2]
    for step in range(_TRAINING_STEPS):
        cue_scores = np.bincount(
            row_indices, weights[cue_indices] * values, len(labels)
        )
        error = sample_weights * (
            _sigmoid(cue_scores + parameters[-2] * lengths + parameters[-1]) - labels
        )
        cue_gradient = (
            np.bincount(cue_indices, error[row_indices] * values, len(l1_penalties))
            + l1_penalties
        )
        gradient = (
            np.append(cue_gradient, [error @ lengths + parameters[-2], error.sum()])
            + _L2_PENALTY * parameters
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        parameters -= (
            0.1
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
        parameters[-2] = min(parameters[-2], 0)
    return weights, float(parameters[-2]), float(parameters[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
