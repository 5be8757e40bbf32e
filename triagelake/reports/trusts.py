"""Trust-level four-hour performance from the cleaned provider table.

The table counts every patient in both a monthly and a quarterly row. To avoid double counting, each function
either filters to monthly rows or includes the period type in its keys.

Trust windows run only on `deduplicate_returns` or `get_monthly_shares` output, so the period count bounds their size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count_distinct,
    desc,
    isnotnull,
    lag,
    row_number,
    struct,
)

from triagelake.functions.dates import month_number, month_start
from triagelake.functions.measures import (
    RED_THRESHOLD,
    gap_to_target,
    rag_band,
    share_within_4h,
)
from triagelake.operators.grouping import split_duplicate_candidates
from triagelake.operators.ordering import (
    exact_quantiles,
    top_n_rows,
    with_descending_rank,
    join_nearest,
)

MONTHLY = "Monthly"
QUARTERLY = "Quarterly"

# Lower volumes indicate a walk-in centre, which meets the standard easily and would distort comparisons.
LARGE_TRUST_ATTENDANCES = 100_000


def is_monthly() -> Column:
    """Return a predicate for rows whose period type exactly matches ``MONTHLY``."""
    return col("period_type") == MONTHLY


def filter_by_period_type(providers_df: DataFrame, period_type: str) -> DataFrame:
    """Filter to one period type so rows can be summed without double counting."""
    return providers_df.filter(col("period_type") == period_type)


def filter_valid_returns(providers_df: DataFrame) -> DataFrame:
    """Keep rows with a known period type and a non-null report date and trust code."""
    is_known_type = col("period_type").isin(MONTHLY, QUARTERLY)
    return providers_df.filter(
        is_known_type & isnotnull("report_date") & isnotnull("org_code")
    )


def deduplicate_returns(providers_df: DataFrame) -> DataFrame:
    """Deduplicate by period type, date and trust, taking the maximum of each restated value.

    Restatements are rare, so for large tables only the duplicate candidates are sorted and shuffled.
    """
    keys = ("org_code", "period_type", "report_date")
    value_columns = ("org_name", "region", "pct_within_4h")
    candidates_df, unique_df = split_duplicate_candidates(
        filter_valid_returns(providers_df).select(*keys, *value_columns),
        keys,
        providers_df.count(),
    )
    return (
        candidates_df.groupBy(*keys)
        .agg(*(F.max(column).alias(column) for column in value_columns))
        .union(unique_df)
    )


def get_monthly_shares(providers_df: DataFrame) -> DataFrame:
    """Return the maximum published share per trust and calendar month, using monthly returns only."""
    return (
        filter_valid_returns(providers_df)
        .filter(is_monthly())
        .groupBy("org_code", month_start("report_date").alias("report_month"))
        .agg(F.max("pct_within_4h").alias("share"))
    )


def _trust_history_window() -> WindowSpec:
    return Window.partitionBy("org_code", "period_type").orderBy("report_date")


def with_period_change(returns_df: DataFrame) -> DataFrame:
    """Add ``pct_change``, the difference from the trust's previous row of the same period type, regardless of gaps."""
    return returns_df.withColumn(
        "pct_change",
        col("pct_within_4h") - lag("pct_within_4h").over(_trust_history_window()),
    )


def rank_by_performance(providers_df: DataFrame) -> DataFrame:
    """Rank trusts within each period (1 is best) and add the change from each trust's previous period."""
    period_keys = ["period_type", "report_date"]
    ranked_df = with_descending_rank(
        deduplicate_returns(providers_df),
        period_keys,
        "pct_within_4h",
        "performance_rank",
    )
    return with_period_change(ranked_df).select(
        *period_keys,
        "org_code",
        "org_name",
        "region",
        "pct_within_4h",
        "performance_rank",
        "pct_change",
    )


def performance_gap(providers_df: DataFrame) -> DataFrame:
    """Compute the exact p10, median and p90 of trusts' four-hour shares per period, and the p90 - p10 gap."""
    deciles = {"weak_pct": 0.1, "median_pct": 0.5, "strong_pct": 0.9}
    quantiles_df = exact_quantiles(
        deduplicate_returns(providers_df),
        ["period_type", "report_date"],
        "pct_within_4h",
        deciles,
    )
    return quantiles_df.withColumn("gap", col("strong_pct") - col("weak_pct"))


def rag_status(providers_df: DataFrame) -> DataFrame:
    """Return the red/amber/green (RAG) band, gap to target and previous band per trust and period."""
    share = col("pct_within_4h")
    return deduplicate_returns(providers_df).select(
        "period_type",
        "report_date",
        "org_code",
        share,
        rag_band(share).alias("rag"),
        gap_to_target(share).alias("gap_to_target"),
        lag(rag_band(share)).over(_trust_history_window()).alias("previous_rag"),
    )


def get_latest_status(providers_df: DataFrame) -> DataFrame:
    """Return each trust's latest published monthly share, with its date and RAG band."""
    latest = F.max(struct("report_date", "pct_within_4h"))
    return (
        filter_valid_returns(providers_df)
        .filter(is_monthly() & isnotnull("pct_within_4h"))
        .groupBy("org_code")
        .agg(
            latest["report_date"].alias("published_date"),
            latest["pct_within_4h"].alias("pct_within_4h"),
            rag_band(latest["pct_within_4h"]).alias("rag"),
        )
    )


def regional_summary(providers_df: DataFrame) -> DataFrame:
    """Compute total attendances, unweighted mean performance and trust count per region from monthly rows."""
    return (
        providers_df.filter(is_monthly())
        .groupBy("region")
        .agg(
            F.sum("attendances").alias("total_attendances"),
            avg("pct_within_4h").alias("avg_pct_within_4h"),
            count_distinct("org_code").alias("trust_count"),
        )
    )


def compute_overall_performance(providers_df: DataFrame) -> DataFrame:
    """Compute each trust's total attendances and four-hour share across its complete monthly rows."""
    is_complete = (
        isnotnull("org_code") & isnotnull("attendances") & isnotnull("over_4h")
    )
    return (
        providers_df.filter(is_monthly() & is_complete)
        .groupBy("org_code")
        .agg(
            F.max("org_name").alias("org_name"),
            F.max("region").alias("region"),
            F.sum("attendances").alias("attendances"),
            share_within_4h(F.sum("attendances"), F.sum("over_4h")).alias(
                "pct_within_4h"
            ),
        )
    )


def compute_average_changes(providers_df: DataFrame) -> DataFrame:
    """Compute the mean month-over-month change for each trust with at least one non-null change.

    The mean is rounded so that floating-point summation order cannot break a tie or flip a sign.
    """
    return (
        with_period_change(deduplicate_returns(providers_df.filter(is_monthly())))
        .groupBy("org_code")
        .agg(
            F.max("org_name").alias("org_name"),
            F.count("pct_change").alias("changes"),
            F.round(avg("pct_change"), 12).alias("avg_change"),
        )
        .filter(col("changes") > 0)
    )


def find_worst_performers(
    providers_df: DataFrame,
    count: int = 10,
    min_attendances: int = LARGE_TRUST_ATTENDANCES,
) -> DataFrame:
    """Return the large trusts with the lowest overall four-hour share."""
    large_trusts_df = (
        compute_overall_performance(providers_df)
        .filter(col("attendances") >= min_attendances)
        .drop("region")
    )
    banded_df = large_trusts_df.withColumn("rag", rag_band(col("pct_within_4h")))
    return top_n_rows(
        banded_df, [asc_nulls_last("pct_within_4h"), asc("org_code")], count
    )


def biggest_improvers(providers_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the trusts with the highest mean month-over-month change."""
    return top_n_rows(
        compute_average_changes(providers_df),
        [desc("avg_change"), asc("org_code")],
        count,
    )


def red_streaks(providers_df: DataFrame) -> DataFrame:
    """Find each trust's streaks of consecutive months in the red band. A month with no share ends a streak."""
    latest_month = (
        filter_valid_returns(providers_df)
        .filter(is_monthly())
        .agg(F.max(month_start("report_date")))
        .scalar()
    )
    red_row_number = row_number().over(
        Window.partitionBy("org_code").orderBy("report_month")
    )
    return (
        get_monthly_shares(providers_df)
        .filter(col("share") < RED_THRESHOLD)
        .withColumn("streak", month_number("report_month") - red_row_number)
        .groupBy("org_code", "streak")
        .agg(
            F.min("report_month").alias("streak_start"),
            F.max("report_month").alias("streak_end"),
            F.count("*").cast("int").alias("months"),
            F.min("share").alias("worst_pct"),
        )
        .drop("streak")
        .withColumn("ongoing", col("streak_end") == latest_month)
    )


def find_peer_pairs(providers_df: DataFrame) -> DataFrame:
    """Match each red-band trust to the improving, non-red trust in its region with the closest attendance count."""
    trusts_df = (
        compute_overall_performance(providers_df)
        .filter(col("attendances") > 0)
        .drop("org_name")
    )
    is_red = col("pct_within_4h") < RED_THRESHOLD
    improving_df = compute_average_changes(providers_df).filter(col("avg_change") > 0)
    candidate_peers_df = (
        trusts_df.filter(~is_red)
        .join(improving_df, "org_code")
        .select("region", "attendances", "org_code", "avg_change")
    )
    return join_nearest(
        trusts_df.filter(is_red), candidate_peers_df, ["region"], "attendances", "peer"
    ).select(
        *trusts_df.columns,
        col("peer.org_code").alias("peer_code"),
        col("peer.attendances").alias("peer_attendances"),
        col("peer.avg_change").alias("peer_avg_change"),
    )
