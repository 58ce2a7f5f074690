"""Corpus table definitions and standard tokenizer file names."""

from pyspark.sql import DataFrame, SparkSession

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Columns read by the named queries. Extra columns are allowed.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
}


def read_corpus_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read all columns of ``<source>/<table>.parquet`` and validate that the required ones are present."""
    df = spark.read.parquet(f"{source}/{table}.parquet")
    if missing := [name for name in REQUIRED_COLUMNS[table] if name not in df.columns]:
        raise ValueError(f"{table} lacks the columns {missing}")
    return df
