"""Aggregates over the live documents of a keyed index, maintained incrementally from its changes.

Streaming aggregations cannot retract rows, so they would double-count updated documents and keep counting deleted
ones. This module retracts a changed document from its old group and adds it to its new group.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.errors import IndexChangedError
from docferry.functions.schemas import field
from docferry.operators.stage import StageResult
from docferry.streaming.change_log import (
    COMPACTED_LABEL_PREFIX,
    MAX_LOADS,
    N_BUCKETS,
    BucketedSumIndex,
)
from docferry.streaming.versions import (
    VersionedIndex,
    Version,
    get_signed_changes,
    get_current_version,
)

COUNT = "n_docs"


@dataclass(frozen=True)
class DerivedTotals:
    """Maintains the document count (``COUNT``) and the sums of ``amounts``, grouped by ``groups``, in index ``name``.

    Both mappings hold named expressions over ``source`` documents. Amounts should be integers to avoid accumulating
    rounding errors. Null amounts count as zero, null grouping keys form their own group, and empty groups are omitted.
    """

    source: VersionedIndex
    name: str
    groups: Mapping[str, Column]
    amounts: Mapping[str, Column]
    _: KW_ONLY
    max_loads: int = MAX_LOADS
    n_buckets: int = N_BUCKETS

    def refresh(self) -> StageResult | None:
        """Apply source changes since the last refresh, or return None if there are none.

        The source may be written or compacted concurrently. Only groups whose totals change are written. The same
        load records the source version in its label, so each change is applied exactly once, even after a crash.
        """
        start_version = self.version()
        end_version = get_current_version(self.source)
        if start_version == end_version:
            return None
        changes_df = get_signed_changes(self.source, start_version, end_version)
        sign_col = "_" + max(changes_df.schema["document"].dataType.names, key=len)
        amounts = {COUNT: F.lit(1), **self.amounts}
        deltas_df = changes_df.select(
            "document.*", F.col("sign").alias(sign_col)
        ).select(
            *(group.alias(name) for name, group in self.groups.items()),
            *(
                (field(sign_col) * F.zeroifnull(amount)).alias(name)
                for name, amount in amounts.items()
            ),
        )
        net_deltas_df = self._sums.merge_step(deltas_df).filter(
            reduce(or_, (field(name) != 0 for name in amounts))
        )
        return self._sums.append(
            net_deltas_df, label=f"up-to-{end_version.writes}-{end_version.rewrites}"
        )

    def version(self) -> Version:
        """Return the latest source version reflected in the totals."""
        labels = [
            label
            for label in self.source.store.labels(self.name)
            if not label.startswith(COMPACTED_LABEL_PREFIX)
        ]
        matches = [re.fullmatch(r"up-to-(\d+)-(\d+)", label) for label in labels]
        if not all(matches):
            raise IndexChangedError(
                f"{self.name} has loads that are not derived from {self.source.name}"
            )
        return max(
            (Version(*map(int, match.groups())) for match in matches), default=Version()
        )

    def documents(self) -> DataFrame:
        return self._sums.documents().filter(F.col(COUNT) > 0)

    def compact(self) -> None:
        self._sums.compact()

    @property
    def _sums(self) -> BucketedSumIndex:
        layout = {"max_loads": self.max_loads, "n_buckets": self.n_buckets}
        return BucketedSumIndex(
            self.source.store, self.name, list(self.groups), **layout
        )
