"""Parse string columns into the types given by a column specification, without failing on invalid values."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from docferry.functions.temporal import utc_date

# Strict regex for each datetime pattern token. Spark's parser alone is more lenient: it
# ignores case and accepts the year 0000 and shorter fractional seconds.
DATETIME_TOKEN_REGEXES = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "[0-9]{2}",
    "mm": "[0-9]{2}",
    "ss": "[0-9]{2}",
    "SSS": "[0-9]{3}",
    "XXX": "(?:Z|[+-][0-9]{2}:[0-9]{2})",
}
FORMAT_TOKEN_PATTERN = re.compile(
    r"'(?P<text>[^']*)'|(?P<letters>([A-Za-z])\3*)|(?P<sign>.)"
)
ZONE_LETTERS = "VzOXxZ"
DEFAULT_FORMATS = {
    "date": "yyyy-MM-dd",
    "time": "HH:mm:ss",
    "timestamp": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}
INTEGER_PATTERN = "[+-]?[0-9]+"
FLOAT_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


@dataclass(frozen=True)
class ColumnSpec:
    """Parsing rules for one string column. ``pattern`` is a regex that further restricts valid values."""

    name: str
    type: str
    trim: bool = True
    nullable: bool = True
    nullable_values: Sequence[str] = ()
    true_values: Sequence[str] = ("true",)
    false_values: Sequence[str] = ("false",)
    formatters: Sequence[str] = ()
    timezone_id: str = "UTC"
    precision: int = 38
    scale: int = 18
    pattern: str | None = None
    id: str | None = None
    description: str | None = None
    metadata: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.type not in PARSERS:
            raise ValueError(
                f"column {self.name}: type must be one of {', '.join(PARSERS)}"
            )

    def cleaned(self, raw: Column) -> Column:
        """Trim the text if configured, and replace any of ``nullable_values`` with null."""
        text = F.trim(raw) if self.trim else raw
        return (
            F.when(~text.isin(*self.nullable_values), text)
            if self.nullable_values
            else text
        )

    def typed(self, text: Column) -> Column:
        """Parse cleaned text into the target type, returning null if the text is null or invalid."""
        value = PARSERS[self.type](self, text)
        return F.when(_full_match(text, self.pattern), value) if self.pattern else value

    def is_bad(self, text: Column, value: Column) -> Column:
        return value.isNull() & text.isNotNull() if self.nullable else value.isNull()


def parse_column_specs(text: str) -> list[ColumnSpec]:
    """Parse a JSON array of column specs whose keys are the ``ColumnSpec`` field names in camelCase."""
    return [
        ColumnSpec(
            **{
                re.sub("([A-Z])", r"_\1", key).lower(): value
                for key, value in entry.items()
            }
        )
        for entry in json.loads(text)
    ]


def parse_timestamp(text: Column, pattern: str, timezone: str = "UTC") -> Column:
    """Parse ``text`` strictly against ``pattern``, using ``timezone`` if the pattern has no time zone."""
    tokens = list(FORMAT_TOKEN_PATTERN.finditer(pattern))
    matches_format = _full_match(text, "".join(map(_token_to_regex, tokens)))
    if not any(
        token["letters"] and token["letters"][0] in ZONE_LETTERS for token in tokens
    ):
        text = F.concat(text, F.lit(f" {timezone}"))
        pattern = f"{pattern} VV"
    return F.when(matches_format, F.try_to_timestamp(text, F.lit(pattern)))


def _token_to_regex(part: re.Match[str]) -> str:
    if part["letters"]:
        return DATETIME_TOKEN_REGEXES.get(part["letters"], ".+?")
    return re.escape(part["sign"] or part["text"] or "'")


def _full_match(text: Column, regex: str) -> Column:
    return text.rlike(rf"\A(?:{regex})\z")


def _parse_spec_timestamp(spec: ColumnSpec, text: Column, timezone: str) -> Column:
    patterns = spec.formatters or [DEFAULT_FORMATS[spec.type]]
    return F.coalesce(
        *[parse_timestamp(text, pattern, timezone) for pattern in patterns]
    )


def _parse_boolean(spec: ColumnSpec, text: Column) -> Column:
    return F.when(text.isin(*spec.true_values), True).when(
        text.isin(*spec.false_values), False
    )


def _parse_decimal(spec: ColumnSpec, text: Column) -> Column:
    integer_digits = spec.precision - spec.scale
    integer_regex = f"[0-9]{{1,{integer_digits}}}" if integer_digits else "0"
    fraction_regex = rf"(?:\.[0-9]{{1,{spec.scale}}})?" if spec.scale else ""
    value = text.try_cast(f"decimal({spec.precision},{spec.scale})")
    return F.when(_full_match(text, f"[+-]?{integer_regex}{fraction_regex}"), value)


def _time(spec: ColumnSpec, text: Column) -> Column:
    """Parse a time of day and normalize it to an ``HH:mm:ss`` string, regardless of input format."""
    seconds = F.pmod(
        F.unix_seconds(_parse_spec_timestamp(spec, text, "UTC")), F.lit(86_400)
    )
    timestamp = F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '2000-01-01 00:00:00'")
    )
    return F.substring(timestamp.cast("string"), 12, 8)


PARSERS: dict[str, Callable[[ColumnSpec, Column], Column]] = {
    "boolean": _parse_boolean,
    "date": lambda spec, text: utc_date(_parse_spec_timestamp(spec, text, "UTC")),
    "decimal": _parse_decimal,
    "double": lambda _, text: F.when(
        _full_match(text, FLOAT_PATTERN), text.try_cast("double")
    ),
    "integer": lambda _, text: F.when(
        _full_match(text, INTEGER_PATTERN), text.try_cast("int")
    ),
    "long": lambda _, text: F.when(
        _full_match(text, INTEGER_PATTERN), text.try_cast("bigint")
    ),
    "string": lambda _, text: text,
    "time": _time,
    "timestamp": lambda spec, text: _parse_spec_timestamp(spec, text, spec.timezone_id),
}
