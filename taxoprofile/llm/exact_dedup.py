"""Exact deduplication of a stream of documents against everything seen before.

Structured Streaming keeps one state row per distinct text, on disk (RocksDB) and without expiry:
the text's digest leads to the identifier and the place of the row that stays.  Each batch only
touches the digests it brings.  Where a digest is met again, the texts themselves are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir

ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition's state is closed once committed: local disks never hold all partitions at once.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _located(docs: DataFrame) -> DataFrame:
    """Each row with its digest and its place: identifier first, then file and row in the file."""
    place = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(place.alias("place"), F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", text_digest(F.col("text")))


def update_registry(spark: SparkSession, path: str, state_dir: str) -> DataFrame:
    """Stream the documents not read before from the Parquet files of ``path`` into the registry.

    ``state_dir`` is a shared folder that holds the stream's state and the registry between runs.
    Returns the registry: digest, keeper (place of the row with the largest doc_id, then of the
    last file and row among equals) and group_size.  A batch that is repeated after a failure
    overwrites its own rows, so nothing is counted twice.
    """
    schema = spark.read.parquet(path).select("doc_id", "text").schema
    pattern = f"{path[:-1]}[{path[-1]}]"  # streams take a single file only where a pattern names it
    before = {key: spark.conf.get(key, None) for key in ROCKSDB}
    for key, value in ROCKSDB.items():
        spark.conf.set(key, value)
    try:
        seen = _located(spark.readStream.schema(schema).parquet(pattern)).groupBy("digest").agg(F.max("place").alias("keeper"), F.count("*").alias("group_size"))

        def publish(changed: DataFrame, batch: int) -> None:
            changed.write.mode("overwrite").parquet(f"{state_dir}/registry/batch={batch}")

        (seen.writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", f"{state_dir}/stream").trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return registry(spark, state_dir)


def registry(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest state of every digest."""
    versions = spark.read.parquet(f"{state_dir}/registry")
    latest = F.max_by(F.struct("keeper", "group_size"), "batch").alias("latest")
    return versions.groupBy("digest").agg(latest).select("digest", "latest.*")


def mark_copies(spark: SparkSession, path: str, known: DataFrame) -> DataFrame:
    """One row per document of ``path``: doc_id, keep_id, group_size, kept, digest.

    Null text counts as empty.  Of equal texts exactly one row is kept, even among rows that share
    their doc_id or have none.  Wherever a digest is met again the texts themselves are compared, in
    the task that reads them first: should two texts ever share a digest, the job stops instead of
    dropping one.
    """
    docs = _located(spark.read.parquet(path))
    texts = docs.groupBy("digest").agg(F.size(F.collect_set("text")).alias("n_texts"))
    clash = F.raise_error(F.concat(F.lit("two texts share the digest "), "digest")).cast("long")
    checked = known.join(texts, "digest").select(F.col("digest").alias("of"), "keeper", F.when(F.col("n_texts") == 1, F.col("group_size")).otherwise(clash).alias("group_size"))
    return docs.join(checked, F.col("digest") == F.col("of")).select(
        F.col("place.doc_id").alias("doc_id"), F.col("keeper.doc_id").alias("keep_id"), "group_size", F.col("place").eqNullSafe(F.col("keeper")).alias("kept"), "digest")


def find_copies(spark: SparkSession, path: str) -> DataFrame:
    """``mark_copies`` of a table against itself, with a registry made for this run."""
    return mark_copies(spark, path, update_registry(spark, path, scratch_dir(spark, "copies")))
