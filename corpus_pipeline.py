"""Build a mixed, tokenized training corpus from raw documents.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py SOURCE TARGET

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output
is written to Parquet and read back as the next stage's ``docs``, so losing an executor never
recomputes more than one stage. All stages except the last return complete document rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import bpe
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.minhash import SimilarityConfig
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.tables import WORD_BPE, read_corpus_table
from tallyhouse.llm.tokenizer import get_tokenizer_path
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity_model
from tallyhouse.plans.scratch import make_scratch_path
from tallyhouse.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled input. Null and empty texts are kept."""
    documents, labels = (
        read_corpus_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity_model(documents, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the highest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near duplicates. Texts without words are never clustered."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources (including null), weighted by the square root of their size, until all are exhausted."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and decoded text. Null text yields no ids."""
    return bpe.with_digests(
        bpe.encode(docs, get_tokenizer_path(WORD_BPE), with_decoded=True)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages, writing their output under ``target`` (default: the shared scratch directory)."""
    output_dir = target or make_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_no, (name, stage) in enumerate(STAGES, 1):
        path = f"{output_dir}/{stage_no}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="new folder for the tables of the stages")
    arguments = parser.parse_args()
    print(
        f"{run(build_session(), arguments.source, arguments.target).count()} documents tokenized"
    )
