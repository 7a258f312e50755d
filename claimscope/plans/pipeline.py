"""The refresh from raw extract to published star, summaries and QA.

Stages run in order and each starts only when the earlier ones succeeded:
validate the extract against the manifest, repair and type it, gate it, publish
the star schema, publish the portfolio summary and the review-capacity table,
and run the QA checklist. Every run writes into a new folder of its own; the
run becomes the published one only when all stages succeeded, by adding a
marker file, so a stop part-way leaves earlier published outputs untouched and a
rerun simply starts a new folder. Each stage reads back what it wrote, so later
stages and callers never recompute earlier ones.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.operators import publish as PB
from claimscope.operators import quality as Q
from claimscope.operators import review as V
from claimscope.operators.cleaning import check_correction_targets, resolution_log
from claimscope.schemas import AS_OF, DIMENSIONS, FACT_COLUMNS, FACT_SCHEMA
from claimscope.session import work_dir
from claimscope.sources.calendar import calendar_dimension
from claimscope.sources.tables import read_dimensions, read_manifest, read_raw


class ValidationError(RuntimeError):
    """Some manifest-listed defects were not found in the raw extract."""


class ClaimsRefresh:
    """One refresh run over the tables under ``root``, writing below ``out_dir``.

    An extract and a manifest given as DataFrames are used instead of those under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, out_dir: str, as_of: _dt.date = AS_OF,
                 raw: DataFrame | None = None, manifest: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.out_dir = out_dir.rstrip("/")
        self.as_of = as_of
        self.raw = read_raw(spark, root) if raw is None else raw
        self.manifest = read_manifest(spark, root) if manifest is None else manifest
        self.dims = read_dimensions(spark, root)
        self.vocab = Q.Vocabulary.from_dimensions(self.dims["dim_region"], self.dims["dim_status"],
                                                  self.dims["dim_claim_type"])
        self._validation = None
        self._fact = None
        self._scenarios = None

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    # -- validation -------------------------------------------------------------
    def write_validation(self) -> tuple[DataFrame, DataFrame]:
        """Write the issue log and the validation summary; return both, read back."""
        if self._validation is None:
            confirmed = Q.confirm_manifest(self.raw, self.manifest, self.vocab, self.as_of)
            confirmed.write.mode("errorifexists").parquet(self.path("_confirmed_manifest"))
            confirmed = self.spark.read.parquet(self.path("_confirmed_manifest"))
            Q.issue_log(confirmed).write.parquet(self.path("issue_log"))
            issues = self.spark.read.parquet(self.path("issue_log"))
            Q.validation_summary(self.raw, confirmed, issues).write.parquet(self.path("validation_summary"))
            summary = self.spark.read.parquet(self.path("validation_summary"))
            summary.coalesce(1).write.json(self.path("validation_summary.json"))
            self._validation = (issues, summary)
        return self._validation

    def validate(self) -> DataFrame:
        """Write the issue log and the validation summary; fail when a listed defect
        is not confirmed, naming the missed seed ids. Returns the issue log."""
        issues, summary = self.write_validation()
        missed = summary.select(F.size("missed_seed_ids").alias("n"),
                                F.slice("missed_seed_ids", 1, 50).alias("sample")).first()
        if missed.n:
            raise ValidationError(f"{missed.n} listed defects not confirmed, e.g. {', '.join(missed.sample)}; "
                                  f"all are listed in {self.path('validation_summary')}")
        return issues

    def validation_summary(self) -> DataFrame:
        """The summary of the validation run, missed seed ids included; never fails on a miss."""
        return self.write_validation()[1]

    def resolution_log(self) -> DataFrame:
        """Write the log of manifest changes beside the issue log; never fails on a miss."""
        self.write_validation()
        resolution_log(self.raw, self.manifest).write.parquet(self.path("issue_resolution_log"))
        return self.spark.read.parquet(self.path("issue_resolution_log"))

    # -- star -------------------------------------------------------------------
    def typed_claims(self, check: bool = True) -> DataFrame:
        return PB.typed_claims(self.raw, self.manifest, check=check)

    def gate_report(self) -> DataFrame:
        """Write the publishing-gate violation counts; fail when any is above zero."""
        Q.gate_report(self.typed_claims(check=False), self.as_of).write.parquet(self.path("gate_report"))
        report = self.spark.read.parquet(self.path("gate_report"))
        Q.assert_gate(report)
        return report

    def build_star(self) -> DataFrame:
        """Repair, type, gate and publish the fact, nine dimensions and the calendar."""
        if self._fact is not None:
            return self._fact
        self.validate()
        check_correction_targets(self.raw, self.manifest)
        typed = self.typed_claims(check=False)
        typed.write.parquet(self.path("_typed_claims"))
        typed = self.spark.read.parquet(self.path("_typed_claims"))
        Q.assert_gate(Q.gate_report(typed, self.as_of))
        fact = PB.to_fact(typed).withColumn("loss_month", F.date_format("loss_date", "yyyy-MM"))
        # Range-cluster by month (claim id splits a busy month over several tasks) so each
        # task writes few month folders and the file count stays near the task count.
        (fact.repartitionByRange(F.col("loss_month"), F.col("claim_id"))
         .write.partitionBy("loss_month").parquet(self.path("fact_claims")))
        tables = {name: self.dims[name] for name in DIMENSIONS}
        tables["calendar_dimension"] = calendar_dimension(self.spark)
        # Small independent writes: submit them as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            for done in [pool.submit(df.write.parquet, self.path(name)) for name, df in tables.items()]:
                done.result()
        self._fact = self.read_fact()
        self.register_views()
        return self._fact

    def read_fact(self) -> DataFrame:
        schema = T.StructType([*FACT_SCHEMA.fields, T.StructField("loss_month", T.StringType())])
        return self.spark.read.schema(schema).parquet(self.path("fact_claims")).select(*FACT_COLUMNS)

    def register_views(self, prefix: str = "") -> None:
        """Expose fact, dimensions, calendar and issue log as named SQL tables."""
        self._fact.createOrReplaceTempView(f"{prefix}fact_claims")
        for name in (*DIMENSIONS, "calendar_dimension"):
            self.spark.read.parquet(self.path(name)).createOrReplaceTempView(f"{prefix}{name}")
        self.validate().createOrReplaceTempView(f"{prefix}issue_log")

    # -- summaries --------------------------------------------------------------
    def scenarios(self) -> DataFrame:
        """The review-capacity scenario table, written beside the star."""
        if self._scenarios is None:
            V.capacity_scenarios(self.build_star()).write.parquet(self.path("capacity_scenarios"))
            self._scenarios = self.spark.read.parquet(self.path("capacity_scenarios"))
        return self._scenarios

    def metrics(self) -> DataFrame:
        """The portfolio summary, as a table and as a JSON document with the
        capacity scenarios nested as a list."""
        fact = self.build_star()
        issues = self.validate()
        metrics = PB.portfolio_metrics(fact, self.dims["dim_status"], self.raw, self.manifest, issues,
                                       self.as_of)
        metrics.write.parquet(self.path("portfolio_metrics"))
        metrics = self.spark.read.parquet(self.path("portfolio_metrics"))
        scenarios = self.scenarios()
        nested = scenarios.agg(
            F.array_sort(F.collect_list(F.struct(*scenarios.columns))).alias("capacity_scenarios"))
        metrics.crossJoin(nested).coalesce(1).write.json(self.path("portfolio_metrics.json"))
        return metrics

    def qa(self) -> DataFrame:
        fact = self.build_star()
        checks = PB.qa_dataset_checks(fact, self.validate(), self.manifest, self.dims, self.as_of)
        checks.write.parquet(self.path("qa_checks"))
        return self.spark.read.parquet(self.path("qa_checks"))

    def run(self) -> DataFrame:
        """Every stage in order; the run is published only when all succeeded."""
        self.validate()
        self.build_star()
        self.metrics()
        checks = self.qa()
        publish_run(self.spark, self.out_dir)
        return checks


def publish_run(spark: SparkSession, run_dir: str) -> str:
    """Mark a completed run folder as published by creating a new marker file beside it.

    Markers are never rewritten; the published run is the one with the latest marker.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    run_path = jvm.org.apache.hadoop.fs.Path(run_dir)
    fs = run_path.getFileSystem(conf)
    name = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    marker = jvm.org.apache.hadoop.fs.Path(run_path.getParent(), f"_published/{name}")
    stream = fs.create(marker, False)
    stream.write(bytearray(run_path.getName().encode()))
    stream.close()
    return marker.toString()


def new_run(spark: SparkSession, root: str, name: str, raw: DataFrame | None = None,
            manifest: DataFrame | None = None) -> ClaimsRefresh:
    """A refresh writing into a new run folder under the shared checkpoint root."""
    base = work_dir(spark, name)
    return ClaimsRefresh(spark, root, f"{base}/run-{uuid.uuid4().hex[:12]}", raw=raw, manifest=manifest)


def published_run(spark: SparkSession, base_dir: str) -> str | None:
    """The folder of the latest published run under ``base_dir``, or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    markers = jvm.org.apache.hadoop.fs.Path(f"{base_dir.rstrip('/')}/_published")
    fs = markers.getFileSystem(conf)
    if not fs.exists(markers):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(markers)
                   if not s.getPath().getName().startswith((".", "_")))
    if not names:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(markers, names[-1]))
    try:
        run_name = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return f"{base_dir.rstrip('/')}/{run_name}"
