"""Laws that hold for any input; rows are generated for the test."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanbook.config import COMPONENT_LABELS, LedgerConfig
from loanbook.operators.catalog import label_movements
from loanbook.operators.components import component_line, component_lines
from loanbook.operators.currency import attach_movement_currency, movement_currency_lookup
from loanbook.plans.ledger.booking import loan_ledger_day
from loanbook.schema import INPUT_SCHEMAS, RECEIPT_AMOUNT_COLUMNS
from loanbook.sources.parquet import LedgerInputs
from tests.helpers import spark_rows

DAY = dt.date(2022, 6, 15)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

amounts = st.one_of(st.none(), st.decimals(min_value=-50, max_value=50, places=2, allow_nan=False))
branches = st.sampled_from(["10010001", "100100012", "10010002 ", "1001"])
accounts = st.one_of(st.none(), st.sampled_from(["23", "3", "0000000001", "1"]))
stamps = st.one_of(st.none(), st.sampled_from(["2022-06-15-10.20.30.1", "BAD", "2022-06-15-10.20.30"]))


@st.composite
def receipt_rows(draw):
    n = draw(st.integers(min_value=1, max_value=12))
    rows = []
    for _ in range(n):
        row = {
            "contract_entity_branch_id": draw(branches), "associated_contract_account_id": draw(accounts),
            "gl_account_date": DAY, "movement_sequence_id": draw(stamps), "user_audit_id": "U",
            "settlement_date": draw(st.sampled_from([DAY, None])), "transaction_date": DAY,
        }
        for c in RECEIPT_AMOUNT_COLUMNS:
            row[c] = draw(amounts)
        rows.append(tuple(row[f.name] for f in INPUT_SCHEMAS["receipts"].fields))
    return rows


@st.composite
def movement_world(draw):
    movements = [
        (draw(branches), draw(accounts), DAY, draw(stamps), draw(st.sampled_from(["01", "02", " 1", None])), DAY,
         "U", Decimal(draw(st.integers(-5, 5))))
        for _ in range(draw(st.integers(min_value=1, max_value=10)))
    ]
    snapshot = [
        (draw(branches), draw(st.sampled_from(["23", "3", "0000000001"])), draw(st.sampled_from(["MXP", "USD", None])),
         DAY)
        for _ in range(draw(st.integers(min_value=0, max_value=6)))
    ]
    catalog = [("C362", "D", "011", "01 PAGO"), ("C362", "D", "012", "PAGO2"), ("C362", "D", "021", "CARGO")]
    return movements, snapshot, catalog


@SETTINGS
@given(rows=receipt_rows())
def test_unpivot_equals_six_branches_appended(spark, rows):
    receipts = spark.createDataFrame(rows, INPUT_SCHEMAS["receipts"])
    appended = None
    for label in COMPONENT_LABELS:
        part = component_line(receipts, label)
        part = part.withColumn("gf_detail_loan_amount", F.col("gf_detail_loan_amount").cast("decimal(21,2)"))
        appended = part if appended is None else appended.unionByName(part)
    assert spark_rows(component_lines(receipts)) == spark_rows(appended)


@SETTINGS
@given(world=movement_world())
def test_currency_sets_equal_lookup_distinct_join_back(spark, world):
    movements_rows, snapshot_rows, catalog_rows = world
    movements = spark.createDataFrame(movements_rows, INPUT_SCHEMAS["movements"])
    snapshot = spark.createDataFrame(snapshot_rows, INPUT_SCHEMAS["accounts"])
    catalog = spark.createDataFrame(catalog_rows, INPUT_SCHEMAS["catalog_values"])
    labelled = label_movements(movements, catalog)
    pairs = movement_currency_lookup(labelled, snapshot).select("g_movement_id", "g_detail_loan_currency_id").distinct()
    chained = labelled.join(pairs, "g_movement_id", "left")
    columns = sorted(chained.columns)
    assert spark_rows(attach_movement_currency(labelled, snapshot).select(columns)) == spark_rows(chained.select(columns))


@SETTINGS
@given(rows=receipt_rows(), world=movement_world())
def test_ledger_ignores_partitioning(spark, rows, world):
    movements_rows, snapshot_rows, catalog_rows = world
    frames = dict(
        receipts=spark.createDataFrame(rows, INPUT_SCHEMAS["receipts"]),
        movements=spark.createDataFrame(movements_rows, INPUT_SCHEMAS["movements"]),
        accounts=spark.createDataFrame(snapshot_rows, INPUT_SCHEMAS["accounts"]),
        catalog=spark.createDataFrame(catalog_rows, INPUT_SCHEMAS["catalog_values"]),
    )
    cfg = LedgerConfig(business_date=DAY, cutoff_date="2022-07-01")
    one = loan_ledger_day(LedgerInputs(**{k: v.coalesce(1) for k, v in frames.items()}), cfg)
    many = loan_ledger_day(LedgerInputs(**{k: v.repartition(7) for k, v in frames.items()}), cfg)
    assert spark_rows(one) == spark_rows(many)


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from(["d1", "d2"]), st.one_of(st.none(), st.integers(-3, 3))),
                       min_size=1, max_size=40))
def test_range_rank_equals_window_rank(spark, values):
    from pyspark.sql import Window

    from loanbook.operators.ranking import rank_descending

    df = spark.createDataFrame(values, "g string, v int")
    expected = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())).cast("int"))
    got = rank_descending(df, ["g"], "v", "r", ranges=4)
    assert spark_rows(got) == spark_rows(expected)


@SETTINGS
@given(counts=st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=5),
       per_task=st.integers(min_value=1, max_value=8))
def test_salted_join_equals_plain_join(spark, counts, per_task):
    from loanbook.operators.skew import salted_key_join

    rows = [(f"k{i}", j) for i, n in enumerate(counts) for j in range(n)] + [("k0", 0)] * 3
    facts = spark.createDataFrame(rows, "k string, v int")
    per_key = facts.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("top"))
    plain = facts.join(per_key, "k")
    salted = salted_key_join(facts, per_key, ["k"], "n", rows_per_task=per_task)
    columns = sorted(plain.columns)
    assert spark_rows(salted.select(columns)) == spark_rows(plain.select(columns))


@settings(SETTINGS, max_examples=5)
@given(edges=st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1, max_size=25))
def test_connected_components_match_union_find(spark, edges):
    from loanbook.operators.linking import connected_components

    pairs = [(a, b) for a, b in edges if a != b]
    if not pairs:
        return
    links = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "node int, other int").distinct()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    expected = {n: find(n) for n in {x for p in pairs for x in p}}
    got = {r.node: r.label for r in connected_components(links, rows_per_task=2).collect()}
    assert got == expected


def test_long_chains_and_large_stars_are_followed_to_the_end(spark):
    from loanbook.operators.linking import connected_components

    chain = [(i, i + 1) for i in range(200)]
    star = [(5000, i) for i in range(1000, 5000)]
    links = spark.createDataFrame(chain + star, "node int, other int")
    labels = {r.node: r.label for r in connected_components(links, rows_per_task=500).collect()}
    assert {labels[i] for i in range(201)} == {0}
    assert {labels[i] for i in range(1000, 5001)} == {1000}


def test_the_list_of_hot_keys_has_an_upper_size(spark):
    from loanbook.operators import skew

    per_key = spark.range(30_000).withColumn("n", F.lit(2_000_000))
    least = skew.hot_key_size(per_key, "n", 1_000_000)
    assert per_key.where(F.col("n") > least).count() <= skew.MOST_HOT_KEYS
