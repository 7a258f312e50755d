"""A published claims fact that is kept current as ingestion batches arrive.

A batch is repaired, typed and gated by itself, then added as new files. Files of
earlier batches are never rewritten: where two batches carry the same claim, the row
with the lower raw row number counts and the other one is listed as outdated. The
batch log is written last and names the files of each batch, so a batch that stopped
part-way is invisible and is simply published again.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import publish as PB
from claimscope.operators import quality as Q
from claimscope.operators.measures import money_sum
from claimscope.schemas import AS_OF, RAW_COLUMNS
from claimscope.session import progress_dir, work_dir
from claimscope.sources.tables import read_manifest, read_raw

REPORT = ("ingestion_batch string, raw_rows bigint, claims_added bigint, claims_replaced bigint, "
          "published_claims bigint, published_incurred decimal(28,2)")
_LOG = f"{REPORT}, files string, position int"
_OUTDATED = "_raw_row_id bigint, total_incurred decimal(18,2), was_published boolean"


class BatchedClaims:
    """The claims fact below ``folder``, published batch by batch."""

    def __init__(self, spark: SparkSession, folder: str, as_of: _dt.date = AS_OF):
        self.spark, self.folder, self.as_of = spark, folder.rstrip("/"), as_of
        self._schema = None

    def _log(self) -> list:
        """One row per published batch, in order of publication."""
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.folder}/log").orderBy("position").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _rows(self, log: list) -> DataFrame | None:
        """The typed rows that count after the batches of ``log``."""
        if not log:
            return None
        folders = [f"{self.folder}/{row.files}" for row in log]
        if self._schema is None:
            self._schema = self.spark.read.parquet(f"{folders[0]}/claims").schema
        rows = self.spark.read.schema(self._schema).parquet(*[f"{f}/claims" for f in folders])
        outdated = self.spark.read.schema(_OUTDATED).parquet(*[f"{f}/outdated" for f in folders])
        return rows.join(outdated, "_raw_row_id", "left_anti")

    def report(self) -> DataFrame:
        """What each published batch added or replaced."""
        return self.spark.createDataFrame([tuple(row)[:6] for row in self._log()], REPORT)

    def fact(self) -> DataFrame:
        """The published fact, one row per claim."""
        rows = self._rows(self._log())
        if rows is None:
            raise LookupError(f"no batch is published below {self.folder}")
        return PB.to_fact(rows)

    def publish(self, batch: str | None, raw: DataFrame, manifest: DataFrame) -> bool:
        """Publish the raw rows of one batch; returns False when it is published already.

        Only manifest entries for rows of the batch apply. Raises ``GateError`` and
        leaves the fact as it was when the batch breaks a publishing rule.
        """
        log = self._log()
        if any(row.ingestion_batch == batch for row in log):
            return False
        files = f"batch-{uuid.uuid4().hex}"
        path = f"{self.folder}/{files}"
        listed = manifest.join(raw.select(F.col("_raw_row_id").alias("raw_row_id")), "raw_row_id", "left_semi")
        PB.typed_claims(raw, listed, check=False).write.parquet(f"{path}/claims")
        arrived = self.spark.read.parquet(f"{path}/claims")
        Q.assert_gate(Q.gate_report(arrived, self.as_of))

        key = ["claim_id", "_raw_row_id", "total_incurred"]
        published = self._rows(log)
        before = arrived.select(*key).limit(0) if published is None else published.select(*key)
        old, new = before.alias("old"), arrived.select(*key).alias("new")
        wins = F.col("new._raw_row_id") < F.col("old._raw_row_id")
        (new.join(old, F.col("new.claim_id") == F.col("old.claim_id"))
         .select(*[F.when(wins, F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in key[1:]], wins.alias("was_published"))
         .write.parquet(f"{path}/outdated"))
        outdated = self.spark.read.schema(_OUTDATED).parquet(f"{path}/outdated").agg(
            F.count(F.lit(1)).alias("known"), F.count_if("was_published").alias("replaced"), money_sum("total_incurred").alias("gone"))
        counts = (arrived.agg(F.count(F.lit(1)).alias("claims"), money_sum("total_incurred").alias("incurred"))
                  .join(outdated).join(raw.agg(F.count(F.lit(1)).alias("raw_rows"))).first())
        added = counts.claims - counts.known
        claims, incurred = (log[-1].published_claims, log[-1].published_incurred) if log else (0, 0)
        entry = (batch, counts.raw_rows, added, counts.replaced, claims + added,
                 incurred + (counts.incurred or 0) - (counts.gone or 0), files, len(log))
        self.spark.createDataFrame([entry], _LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        return True


def incremental_claims_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish the extract's batches in ascending order and report what each one changed.

    A later call over the same extract goes on with the first unpublished batch.
    The rows still to publish are first written by batch, so that each batch reads
    only its own rows.
    """
    store = BatchedClaims(spark, progress_dir(spark, "claims-batches", f"{root.rstrip('/')}/claims_raw.parquet"))
    raw, manifest = read_raw(spark, root), read_manifest(spark, root)
    done = {row.ingestion_batch for row in store.report().collect()}
    waiting = sorted({row[0] for row in raw.select("ingestion_batch").distinct().collect()} - done, key=lambda b: b or "")
    if waiting:
        by_batch = work_dir(spark, "raw-by-batch")
        raw.withColumn("arrival", F.col("ingestion_batch")).where(F.coalesce("arrival", F.lit("")).isin([b or "" for b in waiting])).write.partitionBy(
            "arrival").parquet(by_batch)
        split = spark.read.schema(f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in raw.schema)}, arrival string").parquet(by_batch)
        for batch in waiting:
            store.publish(batch, split.where(F.col("arrival").eqNullSafe(batch)).select(*RAW_COLUMNS), manifest)
    return store.report()
