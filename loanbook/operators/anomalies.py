"""Unusual amounts, scored against the history of the same account.

For every (source, branch, account, kind) the typical size is the median of
the absolute amounts and the spread their median absolute deviation, both from
``percentile_approx`` (a mergeable sketch, so a very busy account is summarized
in pieces). A line scores by how many orders of magnitude it sits from the
typical size, and by a robust z-score. A receipt keyed to the wrong account or
typed a million times too large stands out with a magnitude near 6. The typical
size of the kind over all accounts stands beside it, for accounts whose own
history is short. Reversals and zero amounts are scored by their size like all
others; only a null amount has nothing to score. Sizes count from one currency
unit up, so a zero has a magnitude too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.config import RECEIPT_COMPONENTS
from loanbook.operators.skew import salted_key_join
from loanbook.session import stored

KEYS = ["source", "contract_entity_branch_id", "associated_contract_account_id", "kind"]
# A line is flagged when it is at least this many orders of magnitude from typical.
MAGNITUDE_THRESHOLD = 3.0
# Scale factor making the median absolute deviation comparable to a standard deviation.
MAD_SCALE = 1.4826
# Rank accuracy of the per-account medians: within 1% of the history's size,
# plenty for a typical size, and a small sketch for each of many accounts.
TYPICAL_ACCURACY = 100


def amount_observations(receipts: DataFrame, movements: DataFrame) -> DataFrame:
    """Receipt components and movements as (source, account, kind, date, stamp, amount).

    A component is the sum of its terms that are not null, and null only if all of them are.
    """
    components = []
    for label, terms in RECEIPT_COMPONENTS:
        total = sum((F.coalesce(F.col(term), F.lit(0)) for term in terms), F.lit(0)).cast("double")
        components.append(F.struct(F.lit(label).alias("kind"), F.when(F.coalesce(*terms).isNotNull(), total).alias("amount")))
    receipts_side = receipts.select(
        F.lit("receipts").alias("source"),
        "contract_entity_branch_id",
        "associated_contract_account_id",
        "transaction_date",
        "movement_sequence_id",
        F.inline(F.array(*components)),
    )
    movements_side = movements.select(
        F.lit("movements").alias("source"),
        "contract_entity_branch_id",
        "associated_contract_account_id",
        F.coalesce("concept_id", F.lit("")).alias("kind"),
        "transaction_date",
        "movement_sequence_id",
        F.col("movement_amount").cast("double").alias("amount"),
    )
    return receipts_side.unionByName(movements_side).where(F.col("amount").isNotNull())


def score_amounts(observations: DataFrame, threshold: float = MAGNITUDE_THRESHOLD,
                  rows_per_task: int = 1_000_000) -> DataFrame:
    size = F.abs(F.col("amount"))
    # Several steps below read the observations and the first join's result; each is computed once and stored compressed.
    # One key column: rows without an account then meet their own history, too. The keys stand in it alone.
    observations = observations.select(F.struct(*KEYS).alias("history"), "transaction_date", "movement_sequence_id", "amount")
    observations = stored(observations, "amounts")
    per_account = observations.groupBy("history").agg(
        F.percentile_approx(F.abs("amount"), 0.5, TYPICAL_ACCURACY).alias("typical_amount"),
        F.count(F.lit(1)).alias("history_rows"),
    )
    # One row per (source, kind); adaptive execution broadcasts it once measured small.
    per_kind = observations.groupBy(F.col("history.source").alias("source"), F.col("history.kind").alias("kind")).agg(
        F.percentile_approx(F.abs("amount"), 0.5, TYPICAL_ACCURACY).alias("kind_typical_amount")
    )
    typical = per_account.withColumns({"source": F.col("history.source"), "kind": F.col("history.kind")})
    typical = typical.join(per_kind, ["source", "kind"]).drop("source", "kind")
    # A busy account's lines are spread over several tasks for both joins back.
    with_typical = stored(salted_key_join(observations, typical, ["history"], "history_rows", rows_per_task), "typical_amounts")
    spread = (
        with_typical.groupBy("history")
        .agg(
            F.percentile_approx(F.abs(size - F.col("typical_amount")), 0.5, TYPICAL_ACCURACY).alias("mad"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    scored = salted_key_join(with_typical, spread, ["history"], "_rows", rows_per_task).drop("_rows")
    magnitude = F.log10((size + 1) / (F.col("typical_amount") + 1))
    robust_z = F.when(F.col("mad") > 0, (size - F.col("typical_amount")) / (F.lit(MAD_SCALE) * F.col("mad")))
    return scored.select(
        "history.*",
        "transaction_date",
        "movement_sequence_id",
        "amount",
        "typical_amount",
        "kind_typical_amount",
        "history_rows",
        magnitude.alias("magnitude_score"),
        robust_z.alias("robust_z"),
        (F.abs(magnitude) >= F.lit(threshold)).alias("is_outlier"),
    )
