"""Extract jobs for a dump of raw JSON documents with no declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions.json_values import (
    as_long,
    as_string,
    elements,
    get_path,
    extract_strings,
)
from docferry.functions.text_types import parse_timestamp
from docferry.jobs.workspace import read_table
from docferry.operators.dumps import (
    DOCUMENT,
    discover_schemas,
    filter_by_index_pattern,
    discover_nested_paths,
    discover_nested_paths_from_json,
    read_fields,
    find_type_conflicts,
)
from docferry.operators.extract import publish
from docferry.operators.text_search import search
from docferry.sources.store import Params

LOG_INDEXES = "applog-*"
LOG_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
CHECKOUT_ERRORS = {"q": "checkout error"}


def index_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields of each index in the dump, with their types and how often they are populated.

    All documents are scanned rather than sampled, so rare fields are not missed.
    """
    return discover_schemas(read_table(spark, data_dir, "index_docs"))


def nested_field_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field paths at any depth, with their JSON types and how often they are populated, to plan nested fields.

    Covers each index in the dump, plus the logged search response bodies under a null index name.
    """
    response_paths_df = discover_nested_paths_from_json(
        read_table(spark, data_dir, "search_responses"), "body"
    )
    return discover_nested_paths(read_table(spark, data_dir, "index_docs")).union(
        response_paths_df
    )


def field_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log fields with conflicting types that would prevent reading the monthly indexes as one view.

    Returns one row per field and type, with the document count and the first and last index containing it.
    """
    return find_type_conflicts(
        filter_by_index_pattern(read_table(spark, data_dir, "index_docs"), LOG_INDEXES)
    )


def multi_index_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all monthly log indexes as the typed view ``logs``, handling schema drift.

    Timestamps may be epoch milliseconds or strings, statuses numbers or numeric strings, tags an array or a single
    string, and the client a hostname or an object. Values in any other format become null.
    """
    log = F.col(DOCUMENT)
    parsed_timestamp = parse_timestamp(as_string(log["ts"]), LOG_TIME_FORMAT)
    status_code = as_long(log["status"])
    status_text = as_string(log["status"])
    status = F.when(status_code.between(0, 999), status_code).when(
        status_text.rlike(r"\A[0-9]{1,3}\z"), status_text.cast("long")
    )
    single_tag_array = F.nullif(extract_strings(F.array(log["tags"])), F.array())
    fields = {
        "ts_ms": F.coalesce(as_long(log["ts"]), F.unix_millis(parsed_timestamp)),
        "log_level": as_string(log["level"]),
        "service": as_string(log["service"]),
        "status": status.cast("int"),
        "tags": F.coalesce(extract_strings(elements(log["tags"])), single_tag_array),
        "client_host": F.coalesce(
            as_string(log["client"]), as_string(get_path(log["client"], "$.host"))
        ),
    }
    dump_df = filter_by_index_pattern(
        read_table(spark, data_dir, "index_docs"), LOG_INDEXES
    )
    publish(read_fields(dump_df, fields), "logs")
    return spark.table("logs")


def ranked_text_extract(
    spark: SparkSession, data_dir: str, params: Params = CHECKOUT_ERRORS
) -> DataFrame:
    """Register all documents matching the query in ``params`` as the view ``matches``, with relevance scores."""
    publish(search(read_table(spark, data_dir, "index_docs"), params), "matches")
    return spark.table("matches")
