import pytest
from pyspark.sql import functions as F

from loanbook.plans.quality import jobs
from loanbook.sources.parquet import read_table
from tests.conftest import data_folder


def test_quarantine_splits_every_row_once(spark, scratch):
    folder, out = data_folder("odd"), f"{scratch}/quarantine"
    quarantined = jobs.inputs_quarantine(spark, folder, output_folder=out)
    for table in ("receipts", "movements"):
        written = spark.read.parquet(f"{out}/{table}")
        clean = written.where(F.col("status") == "clean")
        held = quarantined.where(F.col("source") == table).count()
        assert clean.count() + held == read_table(spark, folder, table).count()
        assert clean.where(F.size("reasons") > 0).count() == 0
        assert held > 0
    reasons = {r for row in quarantined.select("reasons").collect() for r in row.reasons}
    assert reasons == {"missing_id_part", "bad_audit_stamp", "unknown_concept"}


@pytest.mark.parametrize("empty", [("receipts",), ("movements",), ("receipts", "movements")])
def test_quarantine_of_empty_tables(spark, scratch, empty):
    folder, source = data_folder("odd"), f"{scratch}/source"
    for table in ("receipts", "movements", "catalog_values"):
        rows = read_table(spark, folder, table)
        (rows.limit(0) if table in empty else rows).write.parquet(f"{source}/{table}.parquet")
    held = jobs.inputs_quarantine(spark, source, output_folder=f"{scratch}/quarantine")
    assert {r.source for r in held.select("source").distinct().collect()} == {"receipts", "movements"} - set(empty)
