"""Result type, reporting and error handling shared by all stages."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docferry.errors import StageError
from docferry.sources.store import Params
from docferry.streaming.reports import ProgressReporter

logger = logging.getLogger("docferry")

Report = dict[str, Any]

SECRET_KEY_PATTERN = re.compile(
    r"pass|pwd|secret|token|credential|authorization|(api|access).?key", re.I
)
URL_CREDENTIALS_PATTERN = re.compile(r"(?<=://)[^/\s]+(?=@)")
MASK = "***"


@dataclass(frozen=True)
class StageResult:
    """The rows that a stage published or wrote, its report and, for a stream, the running query."""

    rows: DataFrame
    report: Report
    query: StreamingQuery | None = None
    reporter: ProgressReporter | None = None

    def wait(self) -> StageResult:
        """Block until a streaming load terminates. On failure, raise ``StageError`` with the report."""
        if self.query is not None:
            with failures_carry(self.report):
                self.query.awaitTermination()
                self.reporter.catch_up()
        return self

    def stop(self) -> None:
        """Stop a streaming load immediately. An interrupted batch is loaded when the stream resumes."""
        if self.query is not None:
            self.query.stop()
            self.reporter.catch_up()

    def batches(self) -> DataFrame:
        """Return the batch reports so far for a running or stopped streaming load; see ``read_batch_reports``."""
        return self.reporter.batches()


def new_report(name: str | None, description: str | None, **settings: Any) -> Report:
    """Create a report whose keys follow the naming used in job definitions."""
    metadata = {"name": name, "description": description}
    return {
        key: value for key, value in metadata.items() if value is not None
    } | settings


def mask_secrets(params: Params | None) -> dict[str, str]:
    """Return params with passwords, tokens and URL credentials masked for use in reports and errors."""
    return {
        key: (
            MASK
            if SECRET_KEY_PATTERN.search(key)
            else URL_CREDENTIALS_PATTERN.sub(MASK, str(value))
        )
        for key, value in (params or {}).items()
    }


@contextmanager
def failures_carry(report: Report) -> Iterator[None]:
    """Wrap any exception raised in the block in a ``StageError`` that includes the current report."""
    try:
        yield
    except Exception as cause:
        raise StageError(report, cause) from cause


@contextmanager
def running(report: Report) -> Iterator[None]:
    """Run the body of a stage, and log its report as one JSON line when it succeeds."""
    with failures_carry(report):
        yield
    logger.info(json.dumps(report))
