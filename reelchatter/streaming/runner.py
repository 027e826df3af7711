"""Stream files from a landing directory and commit each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelchatter.scratch import discarding_steps, materialize
from reelchatter.session import ROCKSDB_STATE_STORE_CONF
from reelchatter.sources import files
from reelchatter.sources.dataset import Commit, Dataset

MAX_BATCH_BYTES = 16 * 2**30


def read_landing_stream(
    spark: SparkSession, path: str, schema: str, **options: str | int
) -> DataFrame:
    """Stream Parquet files from ``path``, processing any backlog in size-limited micro-batches.

    File source ``options``, such as ``maxFilesPerTrigger``, replace the default limit.
    """
    source_options = options or {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **source_options)
        .parquet(path)
    )


def start(
    stream: DataFrame,
    store_path: str,
    name: str,
    process_batch: Callable[[Commit, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on every micro-batch, with one store commit per batch.

    With an ``interval`` such as "1 minute" the query keeps running; otherwise it processes the
    available data and stops. It is checkpointed in the store under ``name``, so a restart resumes
    where it left off. The batch ID is committed with the batch's writes, which makes replay after a
    crash idempotent. A lost checkpoint is an error, since continuing would skip or duplicate rows.
    On a cluster, the state store defaults to RocksDB unless the session has configured one.
    """
    spark = stream.sparkSession
    if not spark.sparkContext.master.startswith("local"):
        for setting, value in ROCKSDB_STATE_STORE_CONF.items():
            spark.conf.set(setting, spark.conf.get(setting, value))
    checkpoint_path = f"{store_path}/checkpoints/{name}"
    progress_key = f"progress_of_{name}"

    @discarding_steps(spark)
    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # Compute even a replayed batch so the streaming state catches up. Continuing in the
        # caller's session restores adaptive query execution, which the streaming session disables.
        materialized_batch = materialize(batch, spark=spark)
        store = Dataset(spark, store_path)
        query_id = files.read_json_document(spark, f"{checkpoint_path}/metadata")["id"]
        last_committed = store.notes.get(progress_key, {"query": query_id, "batch": -1})
        if query_id != last_committed["query"] or batch_id < last_committed["batch"]:
            raise RuntimeError(
                f"{checkpoint_path} does not match what the store has taken in"
            )
        if batch_id > last_committed["batch"]:
            with store.commit() as commit:
                process_batch(commit, materialized_batch)
                commit.notes[progress_key] = {"query": query_id, "batch": batch_id}

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
