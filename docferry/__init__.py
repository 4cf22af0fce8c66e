"""Move tables and streams into and out of document indexes with Spark, and verify the result."""

from docferry.errors import (
    FieldConflictError,
    IndexChangedError,
    IndexExistsError,
    IndexNotFoundError,
    StageError,
    VerificationError,
)
from docferry.operators.extract import extract
from docferry.operators.load import load, load_each_batch, load_routed
from docferry.operators.stage import StageResult
from docferry.plans.definition import JobDefinitionError
from docferry.plans.runner import reindex, run_job, transform
from docferry.sources.connector import ConnectorStore
from docferry.sources.files import FileStore
from docferry.sources.store import IndexStore, OutputMode, SaveMode

__all__ = [
    "ConnectorStore",
    "FieldConflictError",
    "FileStore",
    "IndexChangedError",
    "IndexExistsError",
    "IndexNotFoundError",
    "IndexStore",
    "JobDefinitionError",
    "OutputMode",
    "SaveMode",
    "StageError",
    "StageResult",
    "VerificationError",
    "extract",
    "load",
    "load_each_batch",
    "load_routed",
    "reindex",
    "run_job",
    "transform",
]
