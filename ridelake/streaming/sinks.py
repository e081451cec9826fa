"""Stream sinks: append-only tables and keyed tables.

:class:`KeyedLogSink` keeps a keyed table as a log of micro-batches:
each batch writes its rows under its own batch id, and the table is read
as the latest row per key.  A batch replayed after a failure overwrites
its own folder, so the sink is idempotent and the stream exactly-once
end to end; a restart, even in a new process, needs only the folder and
the stream's checkpoint.  The latest-row read touches only the sink's own
rows, which number one or two per window, not the input events.  Every
``compact_every`` batches the sink also writes the whole table as a
snapshot, and reads skip every older folder (they can be expired by a
retention policy), so they open a bounded number of folders however long
the stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _write_unless_empty(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to ``path`` (replacing it), skipping a micro-batch with no rows.

    In append mode most micro-batches close no window; skipping them keeps
    the sink from filling with empty folders.  The rows are cached so the
    emptiness check does not compute them twice.
    """
    rows = rows.persist()
    try:
        if not rows.isEmpty():
            rows.write.mode("overwrite").parquet(path)
    finally:
        rows.unpersist()


class EpochAppendSink:
    """Append-only stream sink without keys, exactly once per micro-batch.

    Each micro-batch writes its rows to its own ``epoch=<id>`` folder,
    replacing that folder, so a batch replayed after a failure replaces its
    own earlier attempt instead of appending it twice.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        _write_unless_empty(batch, f"{self.path}/epoch={epoch_id}")

    def write_final(self, rows: DataFrame, last_epoch: int) -> None:
        """Add the windows still open when the input ended after micro-batch ``last_epoch``.

        They count until a resumed stream writes a later micro-batch, which
        has the complete windows.
        """
        _write_unless_empty(rows, f"{self.path}/epoch=after-{last_epoch}")

    def read(self, spark, schema) -> DataFrame:
        from ridelake.sources.fs import subfolder_names

        names = [n.removeprefix("epoch=") for n in subfolder_names(spark, self.path) if n.startswith("epoch=")]
        epochs = [int(n) for n in names if n.isdigit()]
        ends = [int(n.removeprefix("after-")) for n in names if not n.isdigit()]
        read = [str(n) for n in epochs]
        if ends and max(ends) >= max(epochs, default=-1):
            read.append(f"after-{max(ends)}")
        if not read:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[f"{self.path}/epoch={n}" for n in read])


class KeyedLogSink:
    """A keyed table kept as a log of micro-batches, read as the latest row per key."""

    BATCH = "_batch"
    SNAPSHOT_KIND = 9

    def __init__(self, path: str, keys: Sequence[str], compact_every: int = 100):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    def _write(self, rows: DataFrame, batch_id: int, kind: int) -> None:
        _write_unless_empty(rows, f"{self.path}/{self.BATCH}={batch_id:015d}-{kind}")

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Write one micro-batch's rows (replacing an earlier attempt of the same batch), and a snapshot when one is due."""
        self._write(batch, epoch_id, 0)
        if epoch_id % self.compact_every == self.compact_every - 1:
            self.compact(batch.sparkSession, batch.schema)

    def write_after(self, rows: DataFrame, epoch_id: int) -> None:
        """Write rows that follow micro-batch ``epoch_id`` and precede the next one."""
        self._write(rows, epoch_id, 1)

    def _folders(self, spark) -> list[str]:
        from ridelake.sources.fs import subfolder_names

        prefix = f"{self.BATCH}="
        return [n[len(prefix):] for n in subfolder_names(spark, self.path) if n.startswith(prefix)]

    def write_load(self, rows: DataFrame) -> None:
        """Write the rows of a batch load after all that the sink holds."""
        ids = [int(name.split("-")[0]) for name in self._folders(rows.sparkSession)]
        self._write(rows, max(ids, default=-1) + 1, 0)

    def live_folders(self, spark) -> list[str]:
        """The newest snapshot and the batches after it."""
        folders = self._folders(spark)
        snapshots = [b for b in folders if b.endswith(f"-{self.SNAPSHOT_KIND}")]
        return [b for b in folders if b >= max(snapshots, default="")]

    def read(self, spark, schema: T.StructType) -> DataFrame:
        """The table: for every key, its row from the latest batch that wrote it."""
        folders = self.live_folders(spark)
        if not folders:
            return spark.createDataFrame([], schema)
        logged = T.StructType([*schema.fields, T.StructField(self.BATCH, T.StringType())])
        paths = [f"{self.path}/{self.BATCH}={name}" for name in folders]
        df = spark.read.schema(logged).option("basePath", self.path).parquet(*paths)
        latest = Window.partitionBy(*self.keys).orderBy(F.col(self.BATCH).desc())
        return (
            df.withColumn("_rank", F.row_number().over(latest))
            .where(F.col("_rank") == 1)
            .drop("_rank", self.BATCH)
        )

    def compact(self, spark, schema: T.StructType) -> None:
        """Write the current table as a snapshot after the latest batch written so far.

        Run it between micro-batches (or with the stream stopped); later
        batches keep overriding the snapshot's rows by key.
        """
        batches = self._folders(spark)
        if not batches:
            return
        last = max(int(b.split("-")[0]) for b in batches)
        current = self.read(spark, schema)
        self._write(current, last, self.SNAPSHOT_KIND)
