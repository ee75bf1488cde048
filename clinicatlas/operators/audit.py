"""Audit tables for the failures and totals that a collector only writes to its log."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicatlas.operators.listings import OUTCOMES
from clinicatlas.schemas import PLACE_KEY, UNIT_KEY

_STATE_KEY = ["country", "state"]


def rejects(listings: DataFrame, details: DataFrame, orphans: DataFrame) -> DataFrame:
    """Return one row per failed page and failure stage: search, listing, detail or match."""

    def select_failures(
        pages: DataFrame, stage_expr: str, reason_expr: str
    ) -> DataFrame:
        df = pages.selectExpr(
            f"{stage_expr} AS stage",
            "page_id",
            f"{reason_expr} AS reason",
            *UNIT_KEY,
            "captured_at",
        )
        return df.filter("reason IS NOT NULL")

    stage_failures = [
        select_failures(
            listings,
            "if(outcome = 'yes', 'listing', 'search')",
            "if(outcome = 'yes', reason, nullif(outcome, 'no'))",
        ),
        select_failures(details, "'detail'", "reason"),
        select_failures(orphans, "'match'", "cause"),
    ]
    return reduce(DataFrame.union, stage_failures)


def compute_state_totals(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Count searches by outcome, cities, records found and unreadable pages for each state."""
    count_exprs = {
        **{f"n_{outcome}": f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES},
        "bad_listings": "count_if(outcome = 'yes' AND reason IS NOT NULL)",
        "records": "sum(if(outcome = 'yes', array_size(records), 0))",
    }
    search_totals = (
        listings.groupBy(*PLACE_KEY)
        .agg(
            F.count("*").alias("searches"),
            *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
        )
        .groupBy(*_STATE_KEY)
        .agg(
            F.sum("searches").alias("searches"),
            F.count("*").alias("cities"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
    )
    detail_totals = details.groupBy(*_STATE_KEY).agg(
        F.count("*").alias("detail_tries"), F.count("reason").alias("bad_details")
    )
    return search_totals.join(detail_totals, _STATE_KEY, "full").fillna(0)
