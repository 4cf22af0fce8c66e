"""Read and write search cluster indexes through the cluster's Spark connector."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docferry.sources.store import Params, SaveMode


@dataclass(frozen=True)
class ConnectorStore:
    """Index store that passes index names, modes and params to a user-supplied Spark data source.

    ``format`` is the connector's registered name; ``stream_format`` is only needed if its streaming
    sink uses a different one. ``connection`` holds options shared by all stages, such as nodes, port
    and TLS. Stage params override them. Partition keys are passed to the writer's ``partitionBy``, or
    to the option named by ``keys_param`` for connectors that take routing keys as an option.

    Every load counts records as they are written. Connectors that predate Data Source V2 re-plan their
    input, so they receive a pre-planned DataFrame. Enable ``counts_records`` for a V2 connector: it
    then receives the view's original plan, and a load that it rejects triggers no shuffle.
    """

    spark: SparkSession
    format: str
    connection: Params = field(default_factory=dict, repr=False)
    stream_format: str | None = None
    counts_records: bool = False
    keys_param: str | None = None

    def read(self, index: str, params: Params | None = None) -> DataFrame:
        return (
            self.spark.read.format(self.format)
            .options(**self._options(params))
            .load(index)
        )

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, since the connector handles date and time serialization."""
        return df

    def write(
        self,
        df: DataFrame,
        index: str,
        save_mode: SaveMode = SaveMode.OVERWRITE,
        params: Params | None = None,
        *,
        partition_by: Sequence[str] = (),
        label: str | None = None,
    ) -> bool:
        """Delegate the write and save mode to the connector. Ignores ``label``; document IDs give idempotency."""
        writer = df.write.format(self.format).options(**self._options(params))
        if partition_by and self.keys_param:
            writer = writer.option(self.keys_param, ",".join(partition_by))
        elif partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.mode(save_mode.lower()).save(index)
        return True

    def start_stream(
        self, writer: DataStreamWriter, index: str, params: Params | None = None
    ) -> StreamingQuery:
        """Start a streaming query from a configured writer, using the connector's native sink."""
        sink = writer.format(self.stream_format or self.format)
        return sink.options(**self._options(params)).start(index)

    def _options(self, params: Params | None) -> dict[str, str]:
        return {**self.connection, **(params or {})}
