"""Map codes in the detailed reports to codes in the provider statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from triagelake.identity.aliases import filter_detail_aliases, filter_provider_aliases
from triagelake.operators.joins import null_safe_join
from triagelake.operators.reshape import union_by_name
from triagelake.sources.scratch import materialise

# Names shared by more providers than this are treated as common. Affects only the join strategy, never the result.
COMMON_NAME_THRESHOLD = 32


def code_crosswalk(
    aliases_df: DataFrame, common_name_threshold: int = COMMON_NAME_THRESHOLD
) -> DataFrame:
    """Return one row per detail code with its provider, matched by code or else by an unambiguous shared name."""
    codes_df = (
        aliases_df.groupBy(col("code").alias("detail_code"))
        .agg(
            bool_or("is_provider").alias("same_code"),
            bool_and("is_provider").alias("provider_only"),
        )
        .filter(~col("provider_only"))
    )
    same_code = col("same_code")
    match_count = zeroifnull("candidates")
    matched_by = (
        when(same_code, "code")
        .when(match_count == 1, "name")
        .when(match_count > 1, "ambiguous")
        .otherwise("none")
    )
    return codes_df.join(
        find_name_candidates(aliases_df, common_name_threshold), "detail_code", "left"
    ).select(
        "detail_code",
        when(same_code, col("detail_code"))
        .when(match_count == 1, col("candidate"))
        .alias("provider_code"),
        matched_by.alias("matched_by"),
        when(same_code, 1).otherwise(match_count).alias("candidates"),
    )


def find_name_candidates(
    aliases_df: DataFrame, common_name_threshold: int = COMMON_NAME_THRESHOLD
) -> DataFrame:
    """Return the exact count and smallest code of the providers that share a name with each detail code.

    Joining on a common name, such as a placeholder, would cause a quadratic row explosion. Instead, codes with
    the same set of common names form a cohort, whose providers are looked up and counted once. Only rare names
    are joined directly, adding any providers not already in the cohort.
    """
    providers_df = filter_provider_aliases(aliases_df).filter(isnotnull("name"))
    name_flags_df = providers_df.groupBy("name").agg(
        (count("*") > common_name_threshold).alias("is_common")
    )
    shared_names_df = materialise(
        null_safe_join(
            filter_detail_aliases(aliases_df), name_flags_df, ["name"], "inner"
        )
    )
    common_names_df = shared_names_df.filter("is_common")
    rare_names_df = shared_names_df.filter(~col("is_common"))
    agg_exprs = (
        count_distinct("provider_code").alias("candidates"),
        F.min("provider_code").alias("candidate"),
    )

    rare_pairs_df = rare_names_df.join(providers_df, "name")
    if common_names_df.isEmpty():
        return rare_pairs_df.groupBy("detail_code").agg(*agg_exprs)

    # Key each set of names by two independent 64-bit hashes. XOR avoids sorting or collecting the names.
    cohort_key = struct(
        *(
            bit_xor(xxhash64(lit(seed), "name")).alias(seed)
            for seed in ("first", "second")
        )
    )
    cohorts_df = common_names_df.groupBy("detail_code").agg(cohort_key.alias("cohort"))
    cohort_names_df = (
        null_safe_join(common_names_df, cohorts_df, ["detail_code"])
        .select("cohort", "name")
        .distinct()
    )
    cohort_providers_df = cohort_names_df.join(providers_df, "name").select(
        "cohort", "provider_code"
    )

    common_matches_df = null_safe_join(
        cohorts_df, cohort_providers_df.groupBy("cohort").agg(*agg_exprs), ["cohort"]
    )
    rare_matches_df = (
        null_safe_join(rare_pairs_df, cohorts_df, ["detail_code"])
        .join(cohort_providers_df, ["cohort", "provider_code"], "left_anti")
        .groupBy("detail_code")
        .agg(*agg_exprs)
    )
    return (
        union_by_name([common_matches_df, rare_matches_df])
        .groupBy("detail_code")
        .agg(
            F.sum("candidates").alias("candidates"),
            F.min("candidate").alias("candidate"),
        )
    )
