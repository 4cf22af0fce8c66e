"""Parse and validate a single JSON job definition, reporting all errors at once."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

from docferry.plans.rules import INT_RANGE, RULES, DEFAULT_STAGE_NAME, Rule

Stage = dict[str, Any]


class ValidationIssue(NamedTuple):
    """A single error in a job definition. ``kind`` is unreadable, unknown, missing or invalid."""

    stage_no: int | None
    stage_name: str | None
    key: str | None
    kind: str

    def __str__(self) -> str:
        if self.stage_no is None:
            return "the definition is not a JSON object with an array of stages"
        return f"stage {self.stage_no} ({self.stage_name}): {self.kind} key {self.key}"


class JobDefinitionError(ValueError):
    """Raised when a job definition is invalid. ``faults`` lists the validation issues from all stages."""

    def __init__(self, issues: Sequence[ValidationIssue]) -> None:
        super().__init__("\n".join(map(str, issues)))
        self.faults = list(issues)


def parse_stages(definition: str) -> list[Stage]:
    """Validate a definition and return its stages in order. Keys with null values are treated as omitted."""
    try:
        job = json.loads(definition)
    except json.JSONDecodeError as exc:
        raise JobDefinitionError(
            [ValidationIssue(None, None, None, "unreadable")]
        ) from exc
    if not isinstance(job, dict) or not isinstance(job.get("stages"), list):
        raise JobDefinitionError([ValidationIssue(None, None, None, "unreadable")])

    stages = [_drop_null_values(stage) for stage in job["stages"]]
    issues = [
        ValidationIssue(
            stage_no,
            name if isinstance(name := stage.get("name"), str) else DEFAULT_STAGE_NAME,
            key,
            kind,
        )
        for stage_no, stage in enumerate(stages)
        for key, kind in _find_key_errors(stage)
    ]
    if issues:
        raise JobDefinitionError(issues)
    return stages


def _drop_null_values(stage: Any) -> Stage:
    entries = stage.items() if isinstance(stage, dict) else ()
    return {key: value for key, value in entries if value is not None}


def _find_key_errors(stage: Stage) -> Iterator[tuple[str, str]]:
    stage_type = stage.get("type")
    if not isinstance(stage_type, str) or stage_type not in RULES:
        yield "type", "missing" if stage_type is None else "invalid"
        return
    rules = RULES[stage_type]
    for key, value in stage.items():
        if key not in rules:
            yield key, "unknown"
        elif not (_satisfies_rule(rules[key], value) and _is_runnable(key, value)):
            yield key, "invalid"
    for key, rule in rules.items():
        if rule.required and key not in stage:
            yield key, "missing"


def _satisfies_rule(rule: Rule, value: Any) -> bool:
    match rule.holds:
        case "string":
            return isinstance(value, str) and (
                not rule.choices or value in rule.choices
            )
        case "int":
            return type(value) is int and value in INT_RANGE
        case "boolean":
            return isinstance(value, bool)
        case "strings":
            return isinstance(value, list) and all(
                isinstance(item, str) for item in value
            )
    return True


def _is_runnable(key: str, value: Any) -> bool:
    """Check runtime constraints not covered by the rules, so a job fails before any stage writes data."""
    match key:
        case "environments":
            return _satisfies_rule(Rule("strings"), value)
        case "params":
            return isinstance(value, dict) and not any(
                isinstance(item, dict | list | None) for item in value.values()
            )
        case "numPartitions":
            return value >= 1
    return True
