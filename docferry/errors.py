"""Exceptions raised by this library."""

from __future__ import annotations

from typing import Any


class StageError(Exception):
    """A stage failed. ``detail`` holds its settings and ``__cause__`` the original error."""

    def __init__(self, detail: dict[str, Any], cause: BaseException) -> None:
        super().__init__(f"stage failed with settings {detail}: {cause}")
        self.detail = detail


class IndexNotFoundError(LookupError):
    """Nothing has been loaded into the requested index."""


class IndexExistsError(Exception):
    """The save mode does not allow writing to an existing index."""


class IndexChangedError(Exception):
    """A rewrite had no effect because the documents it read were replaced concurrently."""


class FieldConflictError(TypeError):
    """A field has conflicting types, which would prevent reading the documents as one table."""


class VerificationError(Exception):
    """The contents of an index do not match what a job wrote to it."""
