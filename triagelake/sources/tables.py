"""Readers for cleaned data, backed by either raw Parquet tables or the Silver layer."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from triagelake.operators import cleaning, eras
from triagelake.operators.events import deduplicate_events
from triagelake.sources import storage
from triagelake.sources.datasets import (
    CAPTURED_EVENT_COLUMNS,
    CLEANED_EVENT_COLUMNS,
    DELIVERIES_TABLE,
    DELIVERY_COLUMNS,
    EVENTS_TABLE,
    MESSAGE_COLUMNS,
    MESSAGES_TABLE,
    DATASETS_BY_REPORT,
    Dataset,
    to_ddl_schema,
)
from triagelake.sources.lakehouse import Lakehouse, Layer, stream_files
from triagelake.sources.sheet_catalog import (
    PUBLISHED_SHEETS,
    SHEET_CATALOG_TABLE,
    Sheet,
    load_sheets,
)

Source = str | Lakehouse

# Raw tables with a fixed schema. All other schemas are inferred from the files.
_FIXED_SCHEMAS = {
    DELIVERIES_TABLE: to_ddl_schema(DELIVERY_COLUMNS),
    EVENTS_TABLE: to_ddl_schema(CAPTURED_EVENT_COLUMNS),
    MESSAGES_TABLE: to_ddl_schema(MESSAGE_COLUMNS),
    SHEET_CATALOG_TABLE: to_ddl_schema(dict.fromkeys(Sheet._fields, "string")),
}

# Silver lineage metadata. It is not part of the statistics, so it is excluded from reports.
_LINEAGE_COLUMNS = ("source_file", "ingested_at", "delivery")


class CleanedTables(ABC):
    """Interface to the six cleaned statistics tables, the cleaned arrival events and the sheet catalog."""

    sheets: Sequence[Sheet]

    @abstractmethod
    def cleaned(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's cleaned rows."""

    @abstractmethod
    def events(
        self, columns: Collection[str] = tuple(CLEANED_EVENT_COLUMNS)
    ) -> DataFrame:
        """Return the selected columns of the valid, deduplicated events."""

    def dated(self, dataset: Dataset) -> DataFrame:
        """Return cleaned rows with a non-null date, for jobs that compute only maxima or distinct values.

        Exact duplicates do not affect those jobs and may remain, which avoids a deduplication shuffle.
        """
        return self.cleaned(dataset).filter(isnotnull("report_date"))

    def breakdown_rows(
        self,
        breakdowns: Collection[str] | None = None,
        repeats_ok: bool = False,
        major_only: bool = False,
    ) -> DataFrame:
        """Combine both eras of the detailed report into one long table, optionally filtered by breakdown type.

        With ``repeats_ok``, exact duplicates may remain, as in `dated`. ``major_only`` reads only the sheets for major
        departments.
        """
        sheets = [
            sheet
            for sheet in self.sheets
            if breakdowns is None or sheet.breakdown_type in breakdowns
        ]
        if major_only:
            sheets = list(filter(eras.counts_major_departments, sheets))
        reports = {
            report: self._cleaned_sheets(
                dataset, eras.map_sheets_to_breakdowns(sheets, report), repeats_ok
            )
            for report, dataset in DATASETS_BY_REPORT.items()
        }
        return eras.merge_eras(reports, sheets)

    def _cleaned_sheets(
        self, dataset: Dataset, sheets: Collection[str], repeats_ok: bool
    ) -> DataFrame:
        return self.cleaned(dataset).filter(col("sheet").isin(list(sheets)))


class SourceTables(CleanedTables):
    """Reader for a folder of raw ``<name>.parquet`` tables, one per input. Cleaning is applied at query time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder).rstrip("/")

    def location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a raw table without cleaning it."""
        return self.spark.read.load(
            self.location(table), "parquet", _FIXED_SCHEMAS.get(table)
        )

    def stream(self, table: str) -> DataFrame:
        """Read the events, messages or deliveries table as a stream."""
        return stream_files(self.spark, self.location(table), _FIXED_SCHEMAS[table])

    def raw(self, datasets: Sequence[Dataset]) -> dict[Dataset, DataFrame]:
        """Read the raw statistics table for each given dataset."""
        return {dataset: self.read(dataset.name) for dataset in datasets}

    @cached_property
    def sheets(self) -> Sequence[Sheet]:
        return load_sheets(self.read(SHEET_CATALOG_TABLE))

    def cleaned(self, dataset: Dataset) -> DataFrame:
        return cleaning.clean(self.read(dataset.name), dataset)

    def events(
        self, columns: Collection[str] = tuple(CLEANED_EVENT_COLUMNS)
    ) -> DataFrame:
        return deduplicate_events(self.read(EVENTS_TABLE), columns)

    def dated(self, dataset: Dataset) -> DataFrame:
        return cleaning.dated_rows(self.read(dataset.name), dataset)

    def _cleaned_sheets(
        self, dataset: Dataset, sheets: Collection[str], repeats_ok: bool
    ) -> DataFrame:
        raw_df = self.read(dataset.name)
        return (
            cleaning.sheet_rows(raw_df, sheets)
            if repeats_ok
            else cleaning.distinct_sheet_rows(raw_df, sheets)
        )


class StoredSilver(CleanedTables):
    """Reader for a lakehouse's Silver layer, where data is cleaned at write time."""

    def __init__(
        self, silver: Layer, sheets: Sequence[Sheet] = PUBLISHED_SHEETS
    ) -> None:
        self.silver = silver
        self.sheets = sheets

    def cleaned(self, dataset: Dataset) -> DataFrame:
        df = self.silver.read(dataset.name).drop(*_LINEAGE_COLUMNS)
        # Spark cannot infer the type of a date partition column when all its values are null.
        return df.withColumn("report_date", col("report_date").cast("date"))

    def events(
        self, columns: Collection[str] = tuple(CLEANED_EVENT_COLUMNS)
    ) -> DataFrame:
        return self.silver.read(
            EVENTS_TABLE, to_ddl_schema(CLEANED_EVENT_COLUMNS)
        ).select(*columns)


def cleaned_tables(spark: SparkSession, source: Source) -> CleanedTables:
    """Return a reader for a lakehouse's Silver layer or for a folder of raw tables."""
    return (
        StoredSilver(source.silver)
        if isinstance(source, Lakehouse)
        else SourceTables(spark, source)
    )
