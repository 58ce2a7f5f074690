"""Standardize employer names by clustering spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_name
from tallyhouse.operators.joins import join_groups
from tallyhouse.operators.spelling import with_spelling_cluster
from tallyhouse.plans.scratch import materialize


def cluster_employer_names(records: DataFrame) -> DataFrame:
    """Return one row per raw employer name, with the standard name and size of its spelling cluster.

    Names are normalized for case and whitespace, and share a cluster if a chain of single-character
    edits connects them. The standard name is the variant with the most records.
    """
    employer_counts = materialize(
        records.select("record_id", "employer")
        .distinct()
        .groupBy("employer")
        .agg(F.count("*").alias("record_count"))
        .withColumn("name", normalize_name("employer"))
        .filter(F.trim("employer") != "")
    )
    name_counts = employer_counts.groupBy("name").agg(
        F.sum("record_count").alias("records")
    )
    clustered_df = materialize(with_spelling_cluster(name_counts, "name", "records"))
    cluster_stats = clustered_df.groupBy("cluster").agg(
        F.min_by("name", F.struct(-F.col("records"), "name")).alias("standard_name"),
        F.count("*").alias("cluster_names"),
        F.sum("records").alias("cluster_records"),
    )
    return employer_counts.join(
        join_groups(clustered_df, cluster_stats, ["cluster"]), "name"
    ).select(
        "employer", "record_count", "standard_name", "cluster_names", "cluster_records"
    )
