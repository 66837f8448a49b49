"""Replay a stored table through a streaming job, for backfills or to test checkpoint recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from spend_ledger.session import Scratch, hadoop_path

NUM_DELIVERIES = 3


class Feed:
    """A table split into deliveries that are moved into a stream's source directory one at a time.

    Each row is assigned to exactly one delivery by a hash of ``id_column``. Rows therefore arrive out of
    event-time order, which is the worst case for a live feed.
    """

    def __init__(
        self, df: DataFrame, id_column: str, num_deliveries: int = NUM_DELIVERIES
    ):
        self._spark = df.sparkSession
        self._scratch = Scratch(self._spark)
        self.waiting = list(range(num_deliveries))
        delivery_col = pmod(xxhash64(id_column), lit(num_deliveries))
        # Write each delivery separately, because a partitioned write would sort and spill the entire table.
        for (delivery_id,) in df.select(delivery_col).distinct().collect():
            df.filter(delivery_col == delivery_id).write.parquet(
                self._scratch.path(f"waiting/{delivery_id}"), compression="zstd"
            )
        fs, landing_dir = hadoop_path(self._spark, self._scratch.path("landed"))
        fs.mkdirs(landing_dir)
        reader = self._spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._scratch.path("landed"))

    def deliver(self) -> None:
        """Move the next pending delivery, if any, into the stream's source directory."""
        if not self.waiting:
            return
        delivery_id = self.waiting.pop(0)
        fs, source = hadoop_path(
            self._spark, self._scratch.path(f"waiting/{delivery_id}")
        )
        _, target = hadoop_path(
            self._spark, self._scratch.path(f"landed/{delivery_id}")
        )
        if fs.exists(source) and not fs.rename(source, target):
            raise OSError(f"Could not land {source.toString()}.")


def replay(job: Callable[..., None], *feeds: Feed) -> None:
    """Run ``job`` on the feeds' streams after each delivery. Each run resumes from the job's checkpoint."""
    while any(feed.waiting for feed in feeds):
        for feed in feeds:
            feed.deliver()
        job(*[feed.stream for feed in feeds])
