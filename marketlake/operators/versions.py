"""Company versions: the current version of a ticker, overall or as of a day.

The company dimension is append-only. A ticker's current version has the
latest ``company_time_stamp``; ties go to the larger ``company_id``. For
loads and reports that must see the dimension as it stood on day D, each
version gets a validity range ``[valid_from, valid_to)`` of days, and a
lookup is an equi-join on the ticker plus a range test, so it never
broadcasts or scans the whole dimension per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.firsts import keep_last_per_key


def current_versions(dim_companies: DataFrame) -> DataFrame:
    """One row per ``company_ticket``: its newest version."""
    return keep_last_per_key(dim_companies, ["company_ticket"], ["company_time_stamp", "company_id"])


def version_ranges(dim_companies: DataFrame) -> DataFrame:
    """(company_ticket, company_id, valid_from, valid_to) for every version
    that is ever current; valid_to is null for the version current now."""
    stamped = dim_companies.select(
        "company_ticket", "company_id", F.to_date("company_time_stamp").alias("valid_from"),
        "company_time_stamp",
    ).where(F.col("company_ticket").isNotNull())
    per_stamp = stamped.groupBy("company_ticket", "company_time_stamp").agg(
        F.max("company_id").alias("company_id"), F.min("valid_from").alias("valid_from")
    )
    by_time = Window.partitionBy("company_ticket").orderBy("company_time_stamp")
    return per_stamp.select(
        "company_ticket",
        "company_id",
        "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"),
    )


def match_current_version(
    df: DataFrame, ticker_col: str, day_col: str, ranges: DataFrame, id_alias: str = "matched_company_id"
) -> DataFrame:
    """Inner-join rows to the version current on their day; rows whose
    ticker has no version stored on or before that day are dropped."""
    r = ranges.select(
        F.col("company_ticket").alias("_v_ticker"),
        F.col("company_id").alias(id_alias),
        F.col("valid_from").alias("_v_from"),
        F.col("valid_to").alias("_v_to"),
    )
    cond = (
        (F.col(ticker_col) == F.col("_v_ticker"))
        & (F.col(day_col) >= F.col("_v_from"))
        & (F.col("_v_to").isNull() | (F.col(day_col) < F.col("_v_to")))
    )
    return df.join(r, cond, "inner").drop("_v_ticker", "_v_from", "_v_to")
