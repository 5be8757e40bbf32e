"""Match the cover sheet of each detailed return to a provider.

Names are entered as free text, and codes may be missing, absent from the provider statistics or belong to another
organisation. Name and code are therefore resolved independently and then compared. Each distinct name is matched once,
and votes are aggregated before the shuffle to avoid skew: even for a sender of a third of all sheets, the cost depends
only on its number of name variants.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    nullif,
    when,
)

from triagelake.functions.text import canonical_code, normalised_label
from triagelake.identity.aliases import filter_provider_aliases
from triagelake.identity.fuzzy import match_names
from triagelake.operators.joins import join_summary, null_safe_join
from triagelake.sources.scratch import materialise


def link_cover_sheets(
    sheets_df: DataFrame, aliases_df: DataFrame, crosswalk_df: DataFrame
) -> DataFrame:
    """Return each sheet with its provider matches by name and by code, and the resolved ``provider_code``.

    ``matched_by`` is ``name_and_code``, ``name`` or ``code`` for a matched sheet. The rest need manual review:
    ``conflict`` if name and code match different providers, ``ambiguous`` if the name matches several and the code
    matches none, and otherwise ``none`` (e.g. the sender is not a provider). Only `proposed` name matches are used.
    """
    normalised_df = sheets_df.select(
        "cover_id",
        "period_label",
        "org_code",
        "org_name",
        nullif(canonical_code("org_code"), lit("")).alias("code"),
        nullif(normalised_label("org_name"), lit("")).alias("name"),
    )
    variants_df = materialise(
        normalised_df.filter(isnotnull("name")).groupBy("code", "name").count()
    )
    names_df = materialise(
        match_names(variants_df.select("name").distinct(), aliases_df).select(
            "name",
            when(col("status") == "proposed", col("provider_code")).alias(
                "name_provider"
            ),
            "similarity",
            "status",
        )
    )
    codes_df = _resolve_code_providers(
        null_safe_join(variants_df, names_df, ["name"]), aliases_df, crosswalk_df
    )

    name_provider = col("name_provider")
    code_provider = col("code_provider")
    matched_by = (
        when(name_provider == code_provider, "name_and_code")
        .when(name_provider != code_provider, "conflict")
        .when(isnotnull(name_provider), "name")
        .when(isnotnull(code_provider), "code")
        .when(col("status") == "ambiguous", "ambiguous")
        .otherwise("none")
    )
    return join_summary(
        join_summary(normalised_df, names_df, ["name"]), codes_df, ["code"]
    ).select(
        *normalised_df.drop("code", "name").columns,
        when(matched_by != "conflict", coalesce(name_provider, code_provider)).alias(
            "provider_code"
        ),
        matched_by.alias("matched_by"),
        name_provider,
        code_provider,
        "similarity",
    )


def _resolve_code_providers(
    variants_df: DataFrame, aliases_df: DataFrame, crosswalk_df: DataFrame
) -> DataFrame:
    """Map each ``code`` to a ``code_provider`` by exact match, then crosswalk, then majority vote of named sheets."""
    votes_df = (
        variants_df.filter(isnotnull("code"))
        .groupBy("code", "name_provider")
        .agg(F.sum("count").alias("votes"))
    )
    majority_provider = when(
        2 * F.max("votes") > F.sum("votes"), max_by("name_provider", "votes")
    )
    majority_df = votes_df.groupBy("code").agg(majority_provider.alias("winner"))
    return (
        filter_provider_aliases(aliases_df)
        .select(
            col("provider_code").alias("code"),
            "provider_code",
            lit(1).alias("precedence"),
        )
        .union(crosswalk_df.select("detail_code", "provider_code", lit(2)))
        .union(majority_df.select("code", "winner", lit(3)))
        .filter(isnotnull("provider_code"))
        .groupBy("code")
        .agg(min_by("provider_code", "precedence").alias("code_provider"))
    )
