"""Collect the name aliases of each organisation code and group codes that share a name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, nullif

from triagelake.functions.text import canonical_code, normalised_label
from triagelake.operators.cleaning import drop_header_rows
from triagelake.operators.components import connected_components
from triagelake.operators.joins import null_safe_join
from triagelake.operators.reshape import union_by_name
from triagelake.sources.datasets import PROVIDERS, Dataset
from triagelake.sources.scratch import materialise


def build_aliases(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Extract the distinct ``code``, ``name`` and ``is_provider`` rows from raw tables and materialise them for reuse.

    Codes are trimmed and upper-cased, names are normalised, and blank names become null. This is the only scan of
    the large tables that matching needs. Deduplicating first means each variant is normalised once, not per row.
    """
    variants_df = union_by_name(
        drop_header_rows(raw_df, dataset).select(
            col(dataset.code_column).alias("code"),
            col(dataset.name_column).alias("name"),
            lit(dataset == PROVIDERS).alias("is_provider"),
        )
        for dataset, raw_df in tables.items()
    ).distinct()
    normalised_df = variants_df.withColumns(
        {
            "code": canonical_code("code"),
            "name": nullif(normalised_label("name"), lit("")),
        }
    )
    return materialise(normalised_df.filter(col("code") != "").distinct())


def filter_provider_aliases(aliases_df: DataFrame) -> DataFrame:
    """Return the `build_aliases` rows that come from the provider statistics."""
    return aliases_df.filter("is_provider").select(
        col("code").alias("provider_code"), "name"
    )


def filter_detail_aliases(aliases_df: DataFrame) -> DataFrame:
    """Return the `build_aliases` rows that come from the detailed reports."""
    return aliases_df.filter(~col("is_provider")).select(
        col("code").alias("detail_code"), "name"
    )


def identity_groups(aliases_df: DataFrame) -> DataFrame:
    """Return each code with the smallest code and size of its connected component, linking codes by shared names.

    Each code is linked to the smallest code with the same name, so n codes sharing a name produce n edges.
    """
    named_df = aliases_df.filter(isnotnull("name"))
    min_codes_df = named_df.groupBy("name").agg(F.min("code").alias("first_code"))
    edges_df = null_safe_join(named_df, min_codes_df, ["name"]).select(
        "code", "first_code"
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "org_code")
    members_df = (
        aliases_df.select(col("code").alias("org_code"))
        .distinct()
        .join(components_df, "org_code", "left")
        .select("org_code", coalesce("component", "org_code").alias("group_code"))
    )
    group_sizes_df = members_df.groupBy("group_code").agg(
        count("*").alias("group_size")
    )
    return null_safe_join(members_df, group_sizes_df, ["group_code"])
