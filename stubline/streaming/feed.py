"""Run a file stream and pass each micro-batch to a job exactly once.

Rows can arrive months late and must still be counted, so no watermark could safely evict their
state. The jobs therefore keep state in warehouse tables instead of the executors' state store, and
update it from ``foreachBatch``, where joins can also adapt to skewed keys. Writes are idempotent:
Spark replays an interrupted batch under the same label, and the tables skip committed labels.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stubline.operators.joins import union_all
from stubline.session import map_concurrently
from stubline.sources.folders import Folder
from stubline.sources.schemas import SCHEMAS, id_column
from stubline.sources.scratch import scratch_scope
from stubline.sources.tables import Extracts, Tables
from stubline.sources.warehouse import Warehouse

# Takes the tables, with each streamed table limited to its new rows, and the batch label.
BatchHandler = Callable[[Tables, str], None]


@dataclass(frozen=True)
class Inbox:
    """A landing folder where new Parquet files appear, at any depth, under ``<table>.parquet/``.

    This matches the layout of the extracts, so a table stored as a folder can be streamed in place.
    By default a job processes the available files and returns. With a trigger interval in ``every``
    (such as ``"1 minute"``) it keeps running. ``max_files`` limits the size of a micro-batch.
    """

    path: str
    every: str | None = None
    max_files: int | None = None

    def run(
        self,
        tables: Tables,
        streamed_tables: Sequence[str],
        warehouse: Warehouse,
        job: str,
        handler: BatchHandler,
    ) -> None:
        """Call ``handler`` on each batch of ``streamed_tables`` that ``job`` has not processed."""

        def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_tables = {
                table: batch_df.filter(col("_table") == table).select(
                    SCHEMAS[table].names
                )
                for table in streamed_tables
            }
            with scratch_scope(tables.spark):
                handler(tables.replacing(**batch_tables), f"{job}.{batch_id}")

        inbox = Folder(tables.spark, str(self.path))
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            union_all(
                (self._stream(inbox, table) for table in streamed_tables),
                fill_missing=True,
            )
            .writeStream.option(
                "checkpointLocation", (warehouse.folder / f"progress/{job}").path
            )
            .foreachBatch(dispatch_batch)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _stream(self, inbox: Folder, table: str) -> DataFrame:
        folder = inbox / f"{table}.parquet"
        folder.create()
        reader = folder.spark.readStream.schema(SCHEMAS[table]).options(
            recursiveFileLookup=True,
            # By default Spark skips files more than a week older than the newest one.
            maxFileAge="36500d",
        )
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(folder.path).withColumn("_table", lit(table))


@dataclass(frozen=True)
class Backfill:
    """Replays existing rows to a job in ``deliveries`` micro-batches of roughly equal size.

    Extracts stored as folders with enough files are streamed in place, and a later run picks up
    any files added since. Other tables must be copied to be split into batches. Ids increase in
    arrival order, so each batch is an id range. The batches pass through the ``inbox`` folder of
    the job's output, where more files can be added later.
    """

    deliveries: int = 3

    def run(
        self,
        tables: Tables,
        streamed_tables: Sequence[str],
        warehouse: Warehouse,
        job: str,
        handler: BatchHandler,
    ) -> None:
        """Run the job on each remaining batch."""
        if source_inbox := self._in_place(tables, streamed_tables, warehouse, job):
            source_inbox.run(tables, streamed_tables, warehouse, job, handler)
            return
        inbox = warehouse.folder / "inbox"
        staging_folders = map_concurrently(
            tables.spark, lambda t: self._stage(tables, t, warehouse), streamed_tables
        )
        pending_partitions = sorted(
            {name for folder in staging_folders for name in folder.names()}
        )
        for name in pending_partitions:
            for table, folder in zip(streamed_tables, staging_folders):
                if (folder / name).exists():
                    (folder / name).move_to(inbox / f"{table}.parquet" / name)
            Inbox(inbox.path).run(tables, streamed_tables, warehouse, job, handler)
        if not pending_partitions:
            # An earlier run moved the last batch to the inbox but may not have finished it.
            Inbox(inbox.path).run(tables, streamed_tables, warehouse, job, handler)

    def _in_place(
        self,
        tables: Tables,
        streamed_tables: Sequence[str],
        warehouse: Warehouse,
        job: str,
    ) -> Inbox | None:
        """Return the extracts as an inbox if possible. A resumed job keeps its original mode."""
        already_staged = all(
            warehouse.table(f"backfill/{table}").commits() for table in streamed_tables
        )
        if already_staged or not isinstance(tables, Extracts):
            return None
        file_counts = [
            tables.location(table).count_files() for table in streamed_tables
        ]
        has_checkpoint = (warehouse.folder / f"progress/{job}").exists()
        if not has_checkpoint and (
            min(file_counts) == 0 or max(file_counts) < self.deliveries
        ):
            return None
        return Inbox(
            tables.folder.path, max_files=-(-max(file_counts) // self.deliveries)
        )

    def _stage(self, tables: Tables, table: str, warehouse: Warehouse) -> Folder:
        """Stage a table once, partitioned by batch; a rerun finds only the pending partitions."""
        staging_table = warehouse.table(f"backfill/{table}")
        if not staging_table.commits():
            df, id_col = tables[table], id_column(table)
            probabilities = [i / self.deliveries for i in range(1, self.deliveries)]
            boundaries = df.approxQuantile(id_col, probabilities, 0.01)
            batch_index = sum(
                ((col(id_col) > boundary).cast("int") for boundary in boundaries),
                lit(0),
            )
            staging_table.replace(
                df.withColumn("delivery", batch_index), partition_by=["delivery"]
            )
        return Folder(tables.spark, staging_table.commits()[-1].path)


Feed = Inbox | Backfill
