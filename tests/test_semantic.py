"""The named-measure summary agrees with the dedicated jobs; CSV interchange keeps padding."""

import tempfile

import pytest
from pyspark.sql import functions as F

from claimscope.operators import  semantic
from claimscope.sources import files
from claimscope.sources.tables import read_fact, read_raw
from tests.oracle import data_root


def test_raw_csv_round_trip_keeps_padding(spark):
    raw = read_raw(spark, data_root("sf0.01"))
    out = tempfile.mkdtemp(prefix="claimscope-csv-") + "/raw"
    files.write_csv(raw, out)
    back = files.read_raw_csv(spark, out)
    assert back.count() == raw.count()
    padded = raw.where(F.col("channel").rlike("^ | $")).select("_raw_row_id", "channel")
    assert padded.count() > 0
    assert padded.exceptAll(back.select("_raw_row_id", "channel")).count() == 0
    cols = [c for c in raw.columns if c != "_raw_row_id"]
    nonempty = raw.select("_raw_row_id", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in cols])
    assert nonempty.exceptAll(back).count() == 0


def test_the_handler_baseline_ignores_handlers_and_keeps_other_groups(spark):
    rows = [("N", 1, 1), ("N", 1, 0), ("N", 2, 1), ("N", 2, 1), ("S", 1, 0), ("S", 2, 1)]
    claims = spark.createDataFrame(rows, "region string, handler_key int, sla_met_flag int").withColumns(
        {c: F.lit(0) for c in ("reopened_flag", "complaint_flag")} | {"claim_amount": F.lit(10)})
    index = "Handler Service Index"
    one = semantic.summarize(claims, [index], handlers=F.col("handler_key") == 1).first()
    assert one[index] == pytest.approx((1 / 3) / (4 / 6))
    by = {(r.region, r.handler_key): r[index] for r in semantic.summarize(claims, [index], ["region", "handler_key"]).collect()}
    assert by == pytest.approx({("N", 1): 0.5 / 0.75, ("N", 2): 1 / 0.75, ("S", 1): 0.0, ("S", 2): 1 / 0.5})


def test_csv_cells_arrive_as_they_were_sent(spark, tmp_path):
    # made-up cells with everything that CSV could change
    cells = [" a ", "\tb", "c,d", 'e"f', '"', "g\nh", "i\r\nj", "k\r", "\\", 'l\\"', "007", "é\u0001", "#m", None]
    columns = [c for c in files.MANIFEST_COLUMNS if c != "raw_row_id"]
    sent = spark.createDataFrame(list(enumerate(cells)), "raw_row_id long, cell string").select(
        *[F.col("cell").alias(c) for c in reversed(columns)], "raw_row_id")
    files.write_csv(sent, str(tmp_path / "manifest"))
    got = {r.raw_row_id: (r.seed_id, r.resolution) for r in files.read_manifest_csv(spark, str(tmp_path / "manifest")).collect()}
    assert got == {i: (c, c) for i, c in enumerate(cells)}
