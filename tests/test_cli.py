from loanbook import cli
from tests.conftest import data_folder


def test_daily_command_writes_the_partition(spark, scratch, capsys):
    assert cli.main(["daily", "--input", data_folder("sf0.001"), "--output", f"{scratch}/ledger",
                     "--date", "2022-06-15", "--cutoff", "2022-07-01"]) == 0
    out = capsys.readouterr().out
    assert out.startswith("daily: ") and int(out.split()[1]) > 0
    assert spark.read.parquet(f"{scratch}/ledger").count() == int(out.split()[1])
