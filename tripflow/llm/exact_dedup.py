"""Find documents with exactly equal texts by a stateful stream.

Every document arrives in a stream as a SHA-256 digest, its id and where
its text lies.  Keyed state, kept on disk by RocksDB and never expired,
retains per digest the document to keep, its location and the number of
copies.  A digest seen twice is only a hit: the full texts are then compared
with the retained one, and should two different texts ever share a digest,
their documents are regrouped by the text itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import pinned, shared_folder, texts

_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Reserving disk ahead costs megabytes for each of many small stores.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text):
    return F.sha2(text, 256)


def _retained(spark, arrivals: str, folder: str, files_per_batch: int | None) -> DataFrame:
    """Final state per digest: keep (doc_id, position, file) and group_size."""
    changes = f"{folder}/changes"
    stream = spark.readStream.schema(spark.read.parquet(arrivals).schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    state = stream.parquet(arrivals).groupBy("digest").agg(
        F.max(F.struct("doc_id", "position", "file")).alias("keep"), F.count("*").alias("group_size")
    )
    spark.range(0).select(
        F.lit("").alias("digest"),
        F.lit(None).cast(state.schema["keep"].dataType).alias("keep"),
        F.lit(0).cast("bigint").alias("group_size"),
    ).write.parquet(f"{changes}/batch=-1")

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    before = {key: spark.conf.get(key, None) for key in _STATE}
    for key, value in _STATE.items():
        spark.conf.set(key, value)
    try:
        run = (
            state.writeStream.outputMode("update").foreachBatch(write_changes)
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
        )
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)
    run.awaitTermination()
    # The count of a digest only grows, so its latest change is the largest.
    latest = F.max(F.struct("group_size", "keep")).alias("last")
    return spark.read.parquet(changes).groupBy("digest").agg(latest).select("digest", "last.keep", "last.group_size")


def exact_groups(docs: DataFrame, digest=sha256, files_per_batch: int | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest.

    Texts are equal when identical byte by byte; a null text counts as
    empty.  Of equal texts the row with the largest doc_id is kept, of
    repeated rows with that id exactly one; null ids rank lowest.  An empty
    table gives no rows.  ``files_per_batch`` bounds a micro-batch.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "exact-dedup")
    arrivals = f"{folder}/arrivals"
    digested = texts(docs).withColumn("digest", digest(F.col("text")))
    digested.select("doc_id", "digest", F.monotonically_increasing_id().alias("position"), F.input_file_name().alias("file")).write.parquet(arrivals)
    state = pinned(_retained(spark, arrivals, folder, files_per_batch))

    hits = digested.join(state.where("group_size > 1").select("digest", "keep"), "digest")
    hits = pinned(hits.select("digest", "doc_id", "text", F.col("keep.doc_id").eqNullSafe(F.col("doc_id")).alias("retained")))
    kept_text = hits.where("retained").groupBy("digest").agg(F.min("text").alias("kept_text"))
    clashing = pinned(hits.join(kept_text, "digest").where("text != kept_text").select("digest").distinct())

    rows = spark.read.parquet(arrivals)
    grouped = rows.join(state, "digest").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("position") == F.col("keep.position")).alias("kept"), "digest"
    )
    if clashing.isEmpty():
        return grouped
    # Different texts under one digest: group those few by the text itself.
    same = hits.join(clashing, "digest").withColumn("row", F.monotonically_increasing_id())
    same = pinned(same)
    by_text = same.groupBy("digest", "text").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    apart = same.join(by_text, ["digest", "text"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "digest"
    )
    return grouped.join(clashing, "digest", "left_anti").select(apart.columns).unionByName(apart)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all its columns kept."""
    source = F.struct(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(id_col).alias("id"))
    key = F.concat_ws(":", sha256(source["text"]), source["id"].cast("string"))
    kept = exact_groups(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))).where("kept")
    keys = kept.select(F.concat_ws(":", "digest", F.col("doc_id").cast("string")).alias("_kept_key"))
    joined = docs.withColumn("_kept_key", key).join(keys, "_kept_key", "left_semi")
    return joined.dropDuplicates(["_kept_key"]).drop("_kept_key")
