"""Replay a landed envelope table as a stream whose micro-batches follow its batch ids.

The stream carries only ranges of batch ids, one small file each.  A micro-batch
reads the envelopes of its range from the landed table, with the range as a
filter at the scan.  A range may lie in few files, which few tasks read, so its
envelopes are dealt evenly over tasks of bounded size before a job parses them.
The jobs scope their work by the ``batch_id`` column, so a micro-batch that holds
a range gives the same rows as one micro-batch per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpair.sources.tables import task_count

#: Envelopes in a range for each core, about; larger tables are replayed in more ranges.
RANGE_ROWS = 2_000_000


class Replay:
    """``messages`` in ``ranges`` of rising batch ids or more, staged below ``folder``."""

    def __init__(self, messages: DataFrame, folder: str, ranges: int = 4):
        self.messages, self.folder, self.staged = messages, folder, 0
        lo, hi, rows = messages.agg(F.min("batch_id"), F.max("batch_id"), F.count("*")).first()
        ranges = max(ranges, -(-rows // (RANGE_ROWS * messages.sparkSession.sparkContext.defaultParallelism)))
        lo, hi = (0, 0) if lo is None else (int(lo), int(hi))
        width = -(-(hi - lo + 1) // ranges)
        self.bounds = [(start, start + width - 1) for start in range(lo, hi + 1, width)]
        self.tasks = task_count(messages, -(-rows // len(self.bounds)))

    def stage(self, count: int | None = None) -> "Replay":
        """Offer the next ``count`` ranges to the stream, or all that are left."""
        spark, end = self.messages.sparkSession, len(self.bounds) if count is None else self.staged + count
        for low, high in self.bounds[self.staged:end]:
            spark.range(1).select(F.lit(low).alias("low"), F.lit(high).alias("high")).write.json(f"{self.folder}/range_{self.staged:05d}")
            self.staged += 1
        return self

    def stream(self) -> DataFrame:
        """The staged ranges, one per micro-batch, oldest first."""
        return (self.messages.sparkSession.readStream.schema("low long, high long")
                .option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").json(self.folder))

    def envelopes(self, batch: DataFrame) -> DataFrame:
        """The envelopes that a micro-batch of ranges stands for."""
        low, high = batch.agg(F.min("low"), F.max("high")).first()
        return self.messages.where(F.col("batch_id").between(low, high)).repartition(self.tasks, "topic", "partition", "offset")
