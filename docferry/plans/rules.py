"""Config validation rules for each stage type, shared by the job runner and the bulk audit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from docferry.sources.store import OutputMode, SaveMode

EXTRACT = "IndexExtract"
LOAD = "IndexLoad"
TRANSFORM = "SqlTransform"
DEFAULT_STAGE_NAME = "unnamed stage"
INT_RANGE = range(-(2**31), 2**31)


@dataclass(frozen=True)
class Rule:
    """Config key constraints. ``holds`` is the type: ``string``, ``int``, ``boolean``, ``strings`` or ``any``."""

    holds: str
    required: bool = False
    choices: tuple[str, ...] = ()


_COMMON_STAGE_RULES = {
    "type": Rule("any"),
    "name": Rule("string", required=True),
    "description": Rule("string"),
    "environments": Rule("any"),
}
_INDEX_STAGE_RULES = {
    **_COMMON_STAGE_RULES,
    "numPartitions": Rule("int"),
    "partitionBy": Rule("strings"),
    "params": Rule("any"),
}
RULES = {
    EXTRACT: {
        **_INDEX_STAGE_RULES,
        "input": Rule("string", required=True),
        "outputView": Rule("string", required=True),
        "persist": Rule("boolean"),
    },
    LOAD: {
        **_INDEX_STAGE_RULES,
        "inputView": Rule("string", required=True),
        "output": Rule("string", required=True),
        "saveMode": Rule("string", choices=tuple(mode.value for mode in SaveMode)),
        "outputMode": Rule("string", choices=tuple(mode.value for mode in OutputMode)),
    },
    TRANSFORM: {
        **_COMMON_STAGE_RULES,
        "sql": Rule("string", required=True),
        "outputView": Rule("string", required=True),
    },
}


def runs_in(stage_environments: Sequence[str] | None, environment: str) -> bool:
    """Return whether a stage runs in ``environment``. A stage without an environment list always runs."""
    return stage_environments is None or environment in stage_environments


def stage_runs_in(stage_environments: Column, environment: Column) -> Column:
    """Evaluate ``runs_in`` as a column expression. A null environment represents any unlisted environment."""
    return stage_environments.isNull() | F.coalesce(
        F.array_contains(stage_environments, environment), F.lit(False)
    )
