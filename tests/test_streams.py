"""Streaming jobs over raw files arriving in several batches, with a restart in between."""

import os
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimscope.operators import cleaning, quality
from claimscope.plans import streams as jobs
from claimscope.schemas import RAW_SCHEMA
from claimscope.sources.tables import read_dimensions, read_raw
from claimscope.streaming import streams as S
from tests.oracle import data_root

PARTS = 5


@pytest.fixture(scope="module")
def arrival(spark):
    """The sf0.01 raw extract split into files by a hash of the row number, so copies of
    one claim land in different files and arrive in any order."""
    raw = read_raw(spark, data_root("sf0.01"))
    staging = Path(tempfile.mkdtemp(prefix="claimscope-arrival-"))
    files = []
    for i in range(PARTS):
        out = staging / f"part{i}"
        raw.where(F.pmod(F.xxhash64("_raw_row_id"), F.lit(PARTS)) == i).coalesce(1).write.parquet(str(out))
        files.append(next(out.glob("*.parquet")))
    return raw, files


def _feed(files, source: Path, which) -> None:
    for i in which:
        shutil.copy(files[i], source / f"batch{i}.parquet")


def _vocab(spark):
    dims = read_dimensions(spark, data_root("sf0.001"))
    return quality.Vocabulary.from_dimensions(dims["dim_region"], dims["dim_status"], dims["dim_claim_type"])


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_defect_stream_survives_a_restart_and_matches_batch(spark, arrival):
    raw, files = arrival
    base = Path(tempfile.mkdtemp(prefix="claimscope-stream-"))
    source = base / "source"
    source.mkdir()
    vocab = _vocab(spark)
    table, checkpoint = str(base / "issues"), str(base / "checkpoint")
    _feed(files, source, [3, 4])
    S.run(S.defects_stream(S.raw_stream(spark, str(source), max_files_per_trigger=1), vocab, table, checkpoint))
    _feed(files, source, [0, 1, 2])
    S.run(S.defects_stream(S.raw_stream(spark, str(source), max_files_per_trigger=1), vocab, table, checkpoint))
    streamed = spark.read.schema(S.ISSUE_SCHEMA).parquet(table)
    _same(streamed, quality.detect_defects(raw, vocab))
    assert streamed.groupBy("_raw_row_id", "issue_type").count().where("count > 1").count() == 0


def test_many_claims_share_a_state_and_late_lower_copies_are_found(spark, tmp_path):
    def rows(low, high, claim):
        made = {"_raw_row_id": F.col("id"), "claim_id": claim}
        return spark.range(low, high).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA])

    claim = F.concat(F.lit("made-up-"), F.col("id") % 6000)
    late = rows(6000, 12000, claim).unionByName(rows(6000, 6005, claim)).unionByName(rows(20000, 20003, F.lit(None)))
    source, vocab = tmp_path / "source", _vocab(spark)
    for raw in (late, rows(0, 50, claim)):
        raw.coalesce(1).write.mode("append").parquet(str(source))
        query = S.run(S.defects_stream(S.raw_stream(spark, str(source)), vocab, str(tmp_path / "issues"), str(tmp_path / "checkpoint")))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= S.CLAIM_BUCKETS
    copies = spark.read.schema(S.ISSUE_SCHEMA).parquet(str(tmp_path / "issues")).where("issue_type = 'Duplicate Row'")
    assert copies.count() == 55
    _same(copies, quality.duplicate_defects(spark.read.schema(RAW_SCHEMA).parquet(str(source))))


def test_quarantine_stream_routes_each_row_once(spark, arrival):
    raw, files = arrival
    base = Path(tempfile.mkdtemp(prefix="claimscope-stream-"))
    source = base / "source"
    source.mkdir()
    vocab = _vocab(spark)
    accept, hold, checkpoint = str(base / "accept"), str(base / "hold"), str(base / "checkpoint")
    _feed(files, source, [0, 2])
    S.run(S.quarantine_stream(S.raw_stream(spark, str(source), max_files_per_trigger=1), vocab, accept, hold, checkpoint))
    _feed(files, source, [1, 3, 4])
    S.run(S.quarantine_stream(S.raw_stream(spark, str(source), max_files_per_trigger=1), vocab, accept, hold, checkpoint))
    accepted, held = S.read_routed_table(spark, accept), S.read_routed_table(spark, hold)
    assert accepted.where("validation_outcome <> 'ACCEPT'").count() == 0
    assert held.where("validation_outcome <> 'QUARANTINE'").count() == 0
    _same(accepted.unionByName(held), quality.quarantine_rules(raw, vocab))


def test_typed_stream_appends_every_row_once(spark, arrival):
    raw, files = arrival
    base = Path(tempfile.mkdtemp(prefix="claimscope-stream-"))
    source = base / "source"
    source.mkdir()
    table, checkpoint = str(base / "typed"), str(base / "checkpoint")
    _feed(files, source, [4])
    S.run(S.load_typed_stream(S.raw_stream(spark, str(source), max_files_per_trigger=2), table, checkpoint))
    _feed(files, source, [0, 1, 2, 3])
    S.run(S.load_typed_stream(S.raw_stream(spark, str(source), max_files_per_trigger=2), table, checkpoint))
    _same(S.read_typed_table(spark, table), cleaning.load_typed(raw))


def test_a_replaced_delivery_is_read_anew_and_an_added_file_goes_on(spark, arrival):
    _, files = arrival
    root = Path(tempfile.mkdtemp(prefix="claimscope-delivery-"))
    table = root / "claims_raw.parquet"
    expected = lambda *which: cleaning.load_typed(spark.read.parquet(*[str(files[i]) for i in which]))
    shutil.copy(files[0], table)
    _same(jobs.stream_load_typed_claims(spark, str(root)), expected(0))
    shutil.copy(files[1], table)
    os.utime(table, (2_000_000_000, 2_000_000_000))
    _same(jobs.stream_load_typed_claims(spark, str(root)), expected(1))

    folder = root / "many" / "claims_raw.parquet"
    folder.mkdir(parents=True)
    _feed(files, folder, [0])
    first = jobs.stream_load_typed_claims(spark, str(folder.parent)).inputFiles()
    _feed(files, folder, [2])
    both = jobs.stream_load_typed_claims(spark, str(folder.parent))
    _same(both, expected(0, 2))
    assert set(first) < set(both.inputFiles())
    (folder / "batch0.parquet").unlink()
    _same(jobs.stream_load_typed_claims(spark, str(folder.parent)), expected(2))
