"""Start streaming jobs that write to a store, and backfill them from source tables."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lpad, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from servicebay.operators.changes import increment_totals
from servicebay.session import settings
from servicebay.sources.schema import TABLES
from servicebay.sources.scratch import scratch_scope
from servicebay.sources.store import Store, Upsert
from servicebay.sources.tables import Tables

Sink = Callable[[DataFrame, int], None]

STREAMS = "_streams"
BACKFILL_BATCHES = 3

# SQL expression that orders each table's rows during a backfill.
ARRIVAL_ORDER = {
    "write_requests": "request_id",
    "service_history": "unix_date(service_date)",
}

# Keys are never evicted, so state must not be limited by the heap. Session settings override these.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, folder: str, table: str, **options: object
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders using the table's declared schema."""
    reader = spark.readStream.schema(TABLES[table].schema)
    return reader.options(recursiveFileLookup=True, **options).parquet(folder)


def start(
    rows: DataFrame, store: Store, job: str, sink: Sink, **trigger: object
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to `sink`, resuming from the job's checkpoint.

    `trigger` takes the arguments of `DataStreamWriter.trigger`. Spark may replay the last batch
    after a restart, so the sink must be idempotent.
    """
    spark = rows.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            sink(batch_df, batch_id)

    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", store.folder / f"{STREAMS}/{job}/checkpoint")
        .foreachBatch(process_batch)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    state_conf = {
        name: spark.conf.get(name, None) or value
        for name, value in STATE_SETTINGS.items()
    }
    with settings(spark, state_conf):
        return writer.start()


def add_to_totals(
    store: Store,
    table: str,
    key: Sequence[str],
    increments_df: DataFrame,
    batch_id: int,
) -> None:
    """Add a batch's sums to a table of running totals, unless the batch was already applied."""
    stamp = f"batch {batch_id}"
    if not store.is_stamped(table, stamp):
        totals_df = (
            increment_totals(store.read(table), increments_df, key)
            if table in store
            else increments_df
        )
        store.commit(Upsert(table, totals_df, key), stamp=stamp)


def backfill(
    db: Tables,
    store: Store,
    job: str,
    table: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int,
) -> None:
    """Replay a source table through a job in arrival order, blocking until it is fully processed.

    The table is split into batches once. They are moved to the job's inbox one at a time, so an
    interrupted backfill resumes and a completed one is a no-op. Add later rows directly to the
    inbox: backfilling a changed table could double-count its old rows, so it raises ValueError.
    """
    backlog_dir = f"{STREAMS}/{job}/backlog"
    inbox_dir = f"{STREAMS}/{job}/inbox"
    pending_dir = f"{backlog_dir}/{db.fingerprint([table])}"
    if not store.folder.has(pending_dir):
        if store.folder.names(backlog_dir):
            raise ValueError(
                f"{job} was fed another {table}; add rows to {store.folder / inbox_dir}"
            )
        staging_dir = f"{STREAMS}/{job}/{uuid.uuid4().hex}"
        # Backfills don't need personal data, and passwords must not be written to the inbox.
        _write_batches(
            db[table].drop("person"),
            ARRIVAL_ORDER[table],
            num_batches,
            store.folder / staging_dir,
        )
        store.folder.rename(staging_dir, pending_dir)
    query = start_job(read_file_stream(db.spark, store.folder.make(inbox_dir), table))
    try:
        query.processAllAvailable()
        for name in store.folder.names(pending_dir):
            if name.startswith("batch="):
                store.folder.rename(
                    f"{pending_dir}/{name}",
                    f"{inbox_dir}/{name.removeprefix('batch=')}",
                )
                query.processAllAvailable()
    finally:
        query.stop()


def _write_batches(
    rows: DataFrame, order_expr: str, num_batches: int, folder: str
) -> None:
    """Write the rows to `batch=<n>` partitions of roughly equal size, without a shuffle."""
    order_col = expr(order_expr)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        rows.agg(percentile_approx(order_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    if not boundaries:
        rows.write.parquet(f"{folder}/batch=0")
        return
    batch_index = sum(
        when(order_col > boundary, 1).otherwise(0) for boundary in boundaries
    )
    batched_df = rows.withColumn(
        "batch", lpad(batch_index.cast("string"), len(str(num_batches)), "0")
    )
    batched_df.write.partitionBy("batch").parquet(folder)
