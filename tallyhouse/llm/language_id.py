"""Language identification using a byte-level convolutional network trained on labelled text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named
from tallyhouse.llm.byte_network import (
    Network,
    predict_probabilities,
    split_into_windows,
    train,
)
from tallyhouse.llm.frames import as_utf8_bytes, as_long_id, stratified_sample
from tallyhouse.llm.tasks import map_rows, batch_text_rows

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels, in output order. Both are unset if there was no training data."""

    languages: tuple[str, ...] = ()
    network: Network | None = None


def fit_language_model(
    training_data: DataFrame,
    *,
    max_documents: int = 8000,
    excerpt_bytes: int = 1024,
    steps_per_language: int = 100,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model on a sample of the rows that have a language label and non-empty text.

    The sample has at most ``max_documents`` rows, balanced by language. Each contributes an excerpt of at
    most ``excerpt_bytes`` at a pseudorandom offset. Sampling hashes only the text, so training is reproducible.
    """
    text = as_utf8_bytes(text_column)
    offset = F.pmod(
        F.hash(text), F.greatest(F.octet_length(text) - excerpt_bytes, F.lit(0)) + 1
    )
    excerpts = training_data.filter(
        named(language_column).isNotNull() & (F.octet_length(text) > 0)
    ).select(
        named(language_column).cast("string").alias("label"),
        F.substring(text, offset + 1, excerpt_bytes).alias("excerpt"),
    )
    sample = sorted(
        map(
            tuple,
            stratified_sample(excerpts, max_documents, F.xxhash64("excerpt")).collect(),
        )
    )
    if not sample:
        return LanguageModel()
    languages, labels = np.unique(
        np.array([label for label, _ in sample], object), return_inverse=True
    )
    windows, text_indices, _ = split_into_windows(
        [bytes(excerpt) for _, excerpt in sample]
    )
    steps = steps_per_language * max(len(languages), 4)
    return LanguageModel(
        tuple(languages), train(windows, labels[text_indices], len(languages), steps)
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the predicted language's probability) for each input row.

    Probabilities are averaged over all windows of a text, weighted by length. Ties go to the language
    that sorts first. Texts that are null or contain no letters get ``und`` with score 0, as do all
    texts if the model is untrained. Null ids and duplicate rows are preserved. Empty input produces
    empty output.
    """

    def predict_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batch_text_rows(rows):
            doc_ids, texts = zip(*batch)
            for doc_id, text, counts in zip(
                doc_ids, texts, _count_bytes_per_language(model, texts)
            ):
                if model.languages and any(
                    map(str.isalpha, text.decode(errors="replace"))
                ):
                    yield doc_id, model.languages[counts.argmax()], min(
                        float(counts.max() / counts.sum()), 1.0
                    )
                else:
                    yield doc_id, UNDETERMINED, 0.0

    rows = documents.select(
        as_long_id(id_column).alias("id"), as_utf8_bytes(text_column).alias("text")
    )
    return map_rows(
        rows, predict_partition, "doc_id long, lang_pred string, score double"
    )


def _count_bytes_per_language(
    model: LanguageModel, texts: tuple[bytes, ...]
) -> np.ndarray:
    """Return each text's probability-weighted byte count per language."""
    byte_counts = np.zeros((len(texts), len(model.languages)))
    if model.languages:
        windows, text_indices, lengths = split_into_windows(texts)
        np.add.at(
            byte_counts,
            text_indices,
            predict_probabilities(model.network, windows) * lengths[:, None],
        )
    return byte_counts
