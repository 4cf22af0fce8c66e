"""Analyze logged search responses, whose raw ``body`` may be a result, an error or malformed JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.json_values import (
    array_length,
    as_boolean,
    as_long,
    as_number,
    as_string,
    select_element_fields,
    get_path,
    with_json_object,
)
from docferry.functions.temporal import utc_month
from docferry.operators.distribute import repartition_to_cores


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``answer`` (the parsed body) and ``n_hits`` (null if the body has no hits array)."""
    parsed_df = with_json_object(repartition_to_cores(responses), "body", "answer")
    return parsed_df.withColumn("n_hits", array_length(F.col("answer.hits"), "$.hits"))


def find_malformed_responses(responses: DataFrame) -> DataFrame:
    """Return the original rows whose body is not a single complete JSON object."""
    return (
        parse_responses(responses)
        .filter(F.col("answer").isNull())
        .select(responses.columns)
    )


def count_hits(responses: DataFrame) -> DataFrame:
    return parse_responses(responses).select(
        "response_id",
        "n_hits",
        F.coalesce(F.col("n_hits") > 0, F.lit(False)).alias("has_hits"),
    )


def explode_hits(responses: DataFrame) -> DataFrame:
    """Return one row per hit, with its rank in the response and the response's total match count."""
    hits_object = F.col("answer.hits")
    hit = F.col("hit")
    total = F.coalesce(
        as_long(get_path(hits_object, "$.total")),
        as_long(get_path(hits_object, "$.total.value")),
    )
    hits = select_element_fields(
        hits_object, "$.hits", "_index", "_id", "_version", "_score"
    )
    return (
        parse_responses(responses)
        .withColumn("total_hits", total)
        .select("response_id", "total_hits", F.posexplode(hits).alias("place", "hit"))
        .select(
            "response_id",
            (F.col("place") + 1).alias("hit_rank"),
            as_string(hit["_index"]).alias("hit_index"),
            as_string(hit["_id"]).alias("hit_id"),
            as_long(hit["_version"]).alias("hit_version"),
            as_number(hit["_score"]).alias("score"),
            "total_hits",
        )
    )


def summarize_monthly_health(responses: DataFrame) -> DataFrame:
    """Count failed, empty and incomplete searches per index and UTC month."""
    parsed_body = F.col("answer")
    n_hits = F.col("n_hits")
    failed_shards = as_number(get_path(parsed_body["_shards"], "$.failed"))
    is_incomplete = as_boolean(parsed_body["timed_out"]) | (failed_shards > 0)
    return (
        parse_responses(responses)
        .groupBy("index_name", utc_month(F.col("requested_ts")).alias("request_month"))
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if(n_hits.isNull()).alias("n_failed"),
            F.count_if(n_hits == 0).alias("n_empty"),
            F.count_if(n_hits.isNotNull() & is_incomplete).alias("n_incomplete"),
            F.avg(n_hits).alias("mean_hits"),
            F.max(F.when(n_hits.isNotNull(), as_long(parsed_body["took"]))).alias(
                "max_took"
            ),
        )
    )


def count_stale_hits(responses: DataFrame, dump: DataFrame) -> DataFrame:
    """Count hits per index on documents that have since been deleted or updated, according to the dump.

    Hits are pre-aggregated by document and version so that popular documents do not skew the join.
    """
    join_keys = ["hit_index", "hit_id"]
    hit_counts_df = (
        explode_hits(responses)
        .groupBy(*join_keys, "hit_version")
        .count()
        .dropna(subset=join_keys)
    )
    versions_df = dump.groupBy(
        F.col("_index").alias("hit_index"), F.col("_id").alias("hit_id")
    ).agg(F.max("_version").alias("current_version"))
    is_stale = F.col("hit_version") < F.col("current_version")
    per_document_df = (
        hit_counts_df.join(versions_df, join_keys, "left")
        .groupBy(*join_keys)
        .agg(
            F.sum("count").alias("n_hits"),
            F.sum(F.when(is_stale, F.col("count")).otherwise(0)).alias("n_stale"),
            F.max("current_version").isNull().alias("is_gone"),
        )
    )
    return per_document_df.groupBy("hit_index").agg(
        F.sum("n_hits").alias("n_hits"),
        F.sum(F.when(F.col("is_gone"), F.col("n_hits")).otherwise(0)).alias("n_gone"),
        F.sum("n_stale").alias("n_stale"),
        F.count_if(~F.col("is_gone")).alias("n_documents"),
    )
