"""Bulk validation and lineage analysis for a DataFrame of jobs (``job_id``, JSON ``definition``)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.json_values import (
    as_boolean,
    as_long,
    as_string,
    select_element_fields,
    elements,
    is_string,
    kind,
    object_elements,
    extract_strings,
    with_json_object,
)
from docferry.functions.schemas import prevent_filter_pushdown
from docferry.operators.distribute import repartition_to_cores
from docferry.operators.graphs import find_shortest_paths
from docferry.operators.joins import salted_join
from docferry.plans.rules import (
    EXTRACT,
    INT_RANGE,
    LOAD,
    RULES,
    DEFAULT_STAGE_NAME,
    Rule,
    stage_runs_in,
)
from docferry.session import materialize
from docferry.sources.store import SaveMode


def find_definition_errors(jobs_df: DataFrame) -> DataFrame:
    """Return one row per config key error in extract and load stages, and one per unreadable definition.

    Each definition is parsed once and validated independently, so no join or aggregation is needed.
    """
    stage = F.col("stage")
    is_unreadable = F.col("is_unreadable")
    stages_df = (
        _parse_definitions(jobs_df)
        .select("job_id", object_elements(F.col("job.stages")).alias("stages"))
        .withColumn("is_unreadable", F.col("stages").isNull())
        .select(
            "job_id",
            "is_unreadable",
            F.posexplode_outer("stages").alias("stage_no", "stage"),
        )
    )
    stage_configs_df = stages_df.withColumns(
        {
            "stage_type": as_string(stage["type"]),
            "keys": F.map_filter(stage, lambda _, value: ~F.is_variant_null(value)),
        }
    )
    errors = F.when(
        is_unreadable,
        F.array(_error_struct(F.lit(None).cast("string"), F.lit("unreadable"))),
    )
    for stage_type in (EXTRACT, LOAD):
        is_of_type = F.col("stage_type") == stage_type
        errors = errors.when(
            is_of_type, _stage_errors(F.col("keys"), RULES[stage_type])
        )
    stage_name = F.when(
        ~is_unreadable, F.coalesce(as_string(stage["name"]), F.lit(DEFAULT_STAGE_NAME))
    )
    return stage_configs_df.select("*", F.inline(errors)).select(
        "job_id", "stage_no", stage_name.alias("stage_name"), "config_key", "error_kind"
    )


def _parse_definitions(jobs_df: DataFrame) -> DataFrame:
    return with_json_object(repartition_to_cores(jobs_df), "definition", "job")


def _error_struct(key: Column, error_kind: Column) -> Column:
    return F.struct(key.alias("config_key"), error_kind.alias("error_kind"))


def _stage_errors(keys: Column, rules: Mapping[str, Rule]) -> Column:
    unknown_keys = F.array_except(F.map_keys(keys), F.lit(list(rules)))
    unknown_key_errors = F.transform(
        unknown_keys, lambda key: _error_struct(key, F.lit("unknown"))
    )
    rule_results = [
        _error_struct(F.lit(key), _error_kind(keys[key], rule))
        for key, rule in rules.items()
        if rule.holds != "any"
    ]
    rule_errors = F.filter(
        F.array(*rule_results), lambda result: result["error_kind"].isNotNull()
    )
    return F.concat(unknown_key_errors, rule_errors)


def _error_kind(value: Column, rule: Rule) -> Column:
    when_missing = F.when(value.isNull(), "missing" if rule.required else None)
    return when_missing.when(
        ~F.coalesce(_satisfies_rule(rule, value), F.lit(False)), "invalid"
    )


def _satisfies_rule(rule: Rule, value: Column) -> Column:
    match rule.holds:
        case "string":
            return (
                as_string(value).isin(*rule.choices)
                if rule.choices
                else is_string(value)
            )
        case "int":
            return as_long(value).between(INT_RANGE[0], INT_RANGE[-1])
        case "boolean":
            return as_boolean(value).isNotNull()
    return F.forall(elements(value), is_string)


def _loads(jobs_df: DataFrame) -> DataFrame:
    """Return one row per load ``stage``, with all ``stages`` of its job. Omitted ``environments`` are null."""
    keys = ("type", "environments", "inputView", "outputView", "output", "saveMode")

    def parse_environments(environments: Column) -> Column:
        return F.when(
            kind(environments).isNotNull(),
            F.coalesce(extract_strings(elements(environments)), F.array()),
        )

    stages = F.transform(
        select_element_fields(F.col("job.stages"), "$", *keys),
        lambda stage: F.struct(
            parse_environments(stage["environments"]).alias("environments"),
            *[
                as_string(stage[key]).alias(key)
                for key in keys
                if key != "environments"
            ],
        ),
    )
    return (
        _parse_definitions(jobs_df)
        .select("job_id", prevent_filter_pushdown(stages).alias("stages"))
        .select("*", F.posexplode("stages").alias("stage_no", "stage"))
        .filter(F.col("stage.type") == LOAD)
    )


def _explode_environments(
    loads_df: DataFrame, default_environments: Column
) -> DataFrame:
    """Return one row per load and environment. Loads without a list use ``default_environments`` plus null."""
    fallback = F.array_append(default_environments, F.lit(None).cast("string"))
    return loads_df.withColumn(
        "environment",
        F.explode(F.array_distinct(F.coalesce("stage.environments", fallback))),
    )


def find_unregistered_views(jobs_df: DataFrame) -> DataFrame:
    """Find loads that would fail because no earlier stage registers their view in the same environment.

    A load without an environment list is checked against every environment named in its job, plus null,
    which represents any other environment.
    """
    input_view = F.col("stage.inputView")
    environment = F.col("environment")

    def registers_view(earlier_stage: Column) -> Column:
        is_enabled = stage_runs_in(earlier_stage["environments"], environment)
        return is_enabled & (
            F.lower(earlier_stage["outputView"]) == F.lower(input_view)
        )

    is_registered = F.exists(F.slice("stages", 1, F.col("stage_no")), registers_view)
    return (
        _explode_environments(
            _loads(jobs_df), F.flatten(F.array_compact("stages.environments"))
        )
        .filter(input_view.isNotNull() & ~F.coalesce(is_registered, F.lit(False)))
        .select("job_id", "stage_no", "environment", input_view.alias("input_view"))
    )


def find_overwrite_conflicts(jobs_df: DataFrame) -> DataFrame:
    """Find indexes written by multiple jobs in the same environment, where at least one job overwrites.

    Overwrite is the default, so a job that omits the save mode replaces the other jobs' data. A load
    without an environment list is compared in every environment named by other loads of that index,
    plus null, which represents any other environment.
    """
    overwrites = F.coalesce(
        F.col("stage.saveMode") == SaveMode.OVERWRITE.value, F.lit(True)
    )
    loads_df = materialize(
        _explode_environments(_loads(jobs_df), F.array().cast("array<string>"))
        .filter(F.col("stage.output").isNotNull())
        .select(
            "environment",
            F.col("stage.output").alias("index_name"),
            "job_id",
            overwrites.alias("overwrites"),
        )
    )
    envs_df = (
        loads_df.filter("environment IS NOT NULL")
        .select("index_name", "environment")
        .distinct()
    )
    expanded_df = salted_join(
        loads_df.filter("environment IS NULL").drop("environment"),
        envs_df,
        "index_name",
        "job_id",
    )
    per_job_df = (
        loads_df.unionByName(expanded_df)
        .groupBy("environment", "index_name", "job_id")
        .agg(F.bool_or("overwrites").alias("overwrites"))
    )
    return (
        per_job_df.groupBy("environment", "index_name")
        .agg(
            F.count("*").alias("n_jobs"),
            F.count_if("overwrites").alias("n_overwriting"),
            F.min(F.when(F.col("overwrites"), F.col("job_id"))).alias(
                "first_overwriting_job"
            ),
        )
        .filter("n_jobs > 1 AND n_overwriting > 0")
    )


def build_lineage_edges(jobs_df: DataFrame) -> DataFrame:
    """Return an ``upstream_index, downstream_index`` edge from each index a job reads to each it writes."""

    def get_index_names(stage_type: str, key: str) -> Column:
        def get_index_name(stage: Column) -> Column:
            return F.when(as_string(stage["type"]) == stage_type, as_string(stage[key]))

        return F.array_distinct(F.array_compact(F.transform("stages", get_index_name)))

    return (
        _parse_definitions(jobs_df)
        .select(
            select_element_fields(
                F.col("job.stages"), "$", "type", "input", "output"
            ).alias("stages")
        )
        .select(
            "*", F.explode(get_index_names(EXTRACT, "input")).alias("upstream_index")
        )
        .select(
            "upstream_index",
            F.explode(get_index_names(LOAD, "output")).alias("downstream_index"),
        )
    )


def compute_lineage(jobs_df: DataFrame) -> DataFrame:
    """Return each index's direct and transitive downstream indexes, with the minimum number of ``hops``."""
    return find_shortest_paths(
        build_lineage_edges(jobs_df), "upstream_index", "downstream_index"
    )
