"""Streaming versions of the row-level jobs over raw claim files as they arrive.

Each job reads new raw Parquet files from a folder, applies the same Column
rules as its batch twin, and appends to tables whose progress is kept in a
checkpoint folder, so a stopped job resumes where it left off without losing
or repeating rows. Sinks are exactly-once: the file sink commits through its
own log, and ``foreachBatch`` writes each micro-batch into a folder named by the
batch id, so a replayed batch overwrites its own output.

Duplicate detection is the only stateful part: for each claim id the state holds the
lowest raw row number seen so far, kept together for a bucket of claim ids. A row is a duplicate once a lower copy is
known, so when a lower copy arrives late, the previously lowest row is emitted
then; nothing emitted is ever withdrawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from claimscope.operators.cleaning import load_typed
from claimscope.operators.quality import Vocabulary, quarantine_rules, row_defects
from claimscope.schemas import RAW_COLUMNS, RAW_SCHEMA, TYPED_RAW_SCHEMA

ISSUE_SCHEMA = T.StructType([
    T.StructField("_raw_row_id", T.LongType()), T.StructField("claim_id", T.StringType()),
    T.StructField("issue_type", T.StringType()), T.StructField("value", T.StringType()),
])
#: Claim ids share this many states, so that Python is called once for many claims
CLAIM_BUCKETS = 4_096
_FIRST_COPIES_STATE = T.StructType([
    T.StructField("claim_ids", T.ArrayType(T.StringType())), T.StructField("lowest_row_ids", T.ArrayType(T.LongType())),
    T.StructField("copies", T.ArrayType(T.LongType())),
])


def raw_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """New raw extract files under ``source_dir`` as a stream, columns bound by name."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir).select(*RAW_COLUMNS)


def _await(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
    return query


def load_typed_stream(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append typed rows to a table partitioned by ingestion batch."""
    writer = (load_typed(stream).writeStream.format("parquet").partitionBy("ingestion_batch")
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_dir)


def read_typed_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(TYPED_RAW_SCHEMA).parquet(table_dir).select(*RAW_COLUMNS)


def quarantine_stream(stream: DataFrame, vocab: Vocabulary, accept_dir: str, quarantine_dir: str,
                      checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Route each arriving row to the ACCEPT or the QUARANTINE table."""
    ruled = quarantine_rules(stream, vocab)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for outcome, target in (("ACCEPT", accept_dir), ("QUARANTINE", quarantine_dir)):
                (batch.where(F.col("validation_outcome") == outcome).write.mode("overwrite")
                 .parquet(f"{target}/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    writer = ruled.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_routed_table(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("_raw_row_id", T.LongType()), T.StructField("claim_id", T.StringType()),
        T.StructField("amount_rule", T.StringType()), T.StructField("date_rule", T.StringType()),
        T.StructField("region_rule", T.StringType()), T.StructField("validation_outcome", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ])
    return spark.read.schema(schema).parquet(table_dir).drop("batch_id")


def _later_copies(_: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit rows that are not the lowest raw row of their claim id, as soon as that is known.

    The state of a bucket holds, for each of its claim ids, the lowest row number and
    how many rows had it.
    """
    first = {claim: (row, copies) for claim, row, copies in zip(*state.get)} if state.exists else {}
    rows: list[int] = []
    claims: list[str] = []
    for chunk in chunks:
        for claim, row in zip(chunk["claim_id"].tolist(), chunk["_raw_row_id"].tolist()):
            lowest, copies = first.get(claim, (row, 0))
            if row == lowest:
                first[claim] = (row, copies + 1)
                continue
            if row < lowest:
                first[claim] = (row, 1)
            later, times = (lowest, copies) if row < lowest else (row, 1)
            rows.extend([later] * times)
            claims.extend([claim] * times)
    state.update((list(first), [row for row, _ in first.values()], [copies for _, copies in first.values()]))
    if rows:
        yield pd.DataFrame({"_raw_row_id": rows, "claim_id": claims, "issue_type": "Duplicate Row", "value": claims})


def defects_stream(stream: DataFrame, vocab: Vocabulary, table_dir: str, checkpoint_dir: str,
                   available_now: bool = True) -> StreamingQuery:
    """Append every defect found on arriving rows to an issue table."""
    rows = row_defects(stream, vocab)
    bucket = F.pmod(F.xxhash64("claim_id"), F.lit(CLAIM_BUCKETS)).alias("bucket")
    copies = (stream.where("claim_id is not null").select(bucket, "_raw_row_id", "claim_id").groupBy("bucket")
              .applyInPandasWithState(_later_copies, ISSUE_SCHEMA, _FIRST_COPIES_STATE, "append",
                                      GroupStateTimeout.NoTimeout))
    issues = rows.select(*ISSUE_SCHEMA.fieldNames()).unionByName(copies)
    writer = (issues.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_dir)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish, raising its failure if any."""
    return _await(query)
