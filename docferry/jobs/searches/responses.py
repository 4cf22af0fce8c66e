"""Jobs that count, flatten and audit search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.jobs.workspace import open_store, read_table
from docferry.operators import searches


def search_hit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count of each response, or null if its body is an error or cannot be parsed."""
    return searches.count_hits(read_table(spark, data_dir, "search_responses"))


def search_hits_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode responses into one row per hit, quarantining bodies that are not a complete JSON object."""
    store = open_store(spark, data_dir)
    responses = store.read("search_responses")
    store.write(searches.find_malformed_responses(responses), "rejects")
    return searches.explode_hits(responses)


def search_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed, empty and incomplete searches per index and month. A spike suggests a bad load."""
    return searches.summarize_monthly_health(
        read_table(spark, data_dir, "search_responses")
    )


def stale_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per index, the hits on documents that have since been deleted or changed.

    A high count means that searches are served from data that lags behind the loads.
    """
    responses, index_docs = (
        read_table(spark, data_dir, name) for name in ("search_responses", "index_docs")
    )
    return searches.count_stale_hits(responses, index_docs)
