"""Named queries that each apply one corpus operator to a full table and return row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, token_files, warc
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.language_id import fit_language_model, identify_languages
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.minhash import SimilarityConfig
from tallyhouse.llm.mixing import schedule_sources
from tallyhouse.llm.near_dedup import find_near_duplicates
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.tables import BYTE_BPE, WORD_BPE, read_corpus_table
from tallyhouse.llm.tokenizer import get_tokenizer_path
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyhouse.plans.scratch import make_scratch_path


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's position in a mix that weights each source by the square root of its size."""
    return schedule_sources(read_corpus_table(spark, source, "documents"))


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines shared by ten or more documents and return line counts and a hash of each remaining text."""
    cleaned_df = remove_repeated_lines(
        read_corpus_table(spark, source, "documents"),
        min_documents=10,
        keep_first=False,
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles and a similarity threshold of 0.8."""
    documents = read_corpus_table(spark, source, "documents")
    return find_near_duplicates(
        documents, SimilarityConfig(shingle_words=4, threshold=0.8)
    ).drop("row_key")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. The quarter marked ``held_out`` is excluded from training."""
    documents = read_corpus_table(spark, source, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_store(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents as compressed token ids, read them back, and return each one's offset and checksum."""
    location = make_scratch_path(spark, "tokens")
    documents = read_corpus_table(spark, source, "documents")
    token_files.write_tokens(
        documents, location, get_tokenizer_path(BYTE_BPE), end_id=2
    )
    tokens_df = token_files.read_tokens(spark, location)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, source, "documents")
    return bpe.with_digests(
        bpe.encode(documents, get_tokenizer_path(WORD_BPE), with_decoded=True)
    ).drop("ids")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity. Labels of the fifth marked ``held_out`` are excluded from training."""
    documents = read_corpus_table(spark, source, "documents")
    held_out = _in_fold(0, folds=5)
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, source, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th vector, excluding the vector itself."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def warc_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, then read back each record's metadata."""
    location = make_scratch_path(spark, "archive")
    warc.write_archive(read_corpus_table(spark, source, "pages"), location)
    records = warc.with_payload_sizes(
        warc.read_records(warc.read_index(spark, location), location)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring ASCII case."""
    return find_exact_duplicates(read_corpus_table(spark, source, "documents")).drop(
        "row_key"
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids yield null, so they are neither trained on nor held out."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold
