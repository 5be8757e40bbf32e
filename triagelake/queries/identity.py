"""Entity resolution queries that match organisations in the detailed reports to provider trusts."""

from pyspark.sql import DataFrame, SparkSession

from triagelake.identity import aliases, cover_sheets, crosswalk, fuzzy
from triagelake.reports import demographics
from triagelake.sources.datasets import (
    ACTIVITY,
    COVER_SHEETS_TABLE,
    PROVIDERS,
    SUPPLEMENTARY,
)
from triagelake.sources.lakehouse import Lakehouse
from triagelake.sources.sheet_catalog import DEMOGRAPHIC_BREAKDOWNS
from triagelake.sources.tables import SourceTables

CROSSWALK_TABLE = "org_code_crosswalk"


def code_crosswalk(
    spark: SparkSession, source: str, lakehouse: Lakehouse | None = None
) -> DataFrame:
    """Write the mapping from detailed report codes to provider codes to Silver, including the match method."""
    silver = (lakehouse or Lakehouse.scratch(spark)).silver
    return silver.replace(
        CROSSWALK_TABLE,
        crosswalk.code_crosswalk(_read_code_names(SourceTables(spark, source))),
    )


def identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group codes that refer to the same organisation across renames, code changes and takeovers."""
    return aliases.identity_groups(_read_code_names(SourceTables(spark, source)))


def proposed_providers(spark: SparkSession, source: str) -> DataFrame:
    """Suggest the best fuzzy provider match, for manual review, for each organisation unmatched by code or name."""
    aliases_df = _read_code_names(SourceTables(spark, source))
    return fuzzy.propose_providers(aliases_df, crosswalk.code_crosswalk(aliases_df))


def cover_sheet_providers(spark: SparkSession, source: str) -> DataFrame:
    """Match manually entered cover sheets to providers and flag sheets whose name and code conflict."""
    tables = SourceTables(spark, source)
    aliases_df = _read_code_names(tables)
    crosswalk_df = crosswalk.code_crosswalk(aliases_df)
    return cover_sheets.link_cover_sheets(
        tables.read(COVER_SHEETS_TABLE), aliases_df, crosswalk_df
    )


def trust_patient_mix(spark: SparkSession, source: str) -> DataFrame:
    """Join each provider's patient mix to its performance so that one trust filter applies to both charts."""
    tables = SourceTables(spark, source)
    crosswalk_df = crosswalk.code_crosswalk(_read_code_names(tables))
    return demographics.build_trust_drilldown(
        tables.breakdown_rows(DEMOGRAPHIC_BREAKDOWNS),
        crosswalk_df,
        tables.dated(PROVIDERS),
    )


def _read_code_names(tables: SourceTables) -> DataFrame:
    return aliases.build_aliases(tables.raw([PROVIDERS, ACTIVITY, SUPPLEMENTARY]))
