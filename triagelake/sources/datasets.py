"""Registry of published statistics datasets and schemas for the live feed."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from triagelake.functions.names import quoted


@dataclass(frozen=True)
class Dataset:
    """A combined statistics file and its table, which has the same name in Bronze and Silver.

    The Silver table is partitioned by ``partition_column``. Rows shuffled during cleaning are clustered again by
    ``filter_column``.
    """

    name: str
    file_name: str
    column_types: Mapping[str, str] = field(compare=False)
    code_column: str = "org_code"
    name_column: str = "org_name"
    region_column: str = "region"
    has_footers: bool = False
    partition_column: str | None = None
    filter_column: str | None = None


def _columns_of_type(data_type: str, *columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, data_type)


ATTENDANCE_COUNTS = ("attendances_type_1", "attendances_type_2", "attendances_other")
SUMMARY_COUNTS = (
    *ATTENDANCE_COUNTS,
    "over_4h",
    "wait_4_12h_from_decision_to_admit",
    "wait_12h_plus",
    "emergency_admissions_via_ae",
)
TRUST_PERIOD_COLUMNS = ("report_date", "period_label", "org_code", "org_name", "region")
_METRIC_COLUMNS = ("period_label", "report_date", "metric", "value")

MONTHLY_SUMMARY = Dataset(
    "monthly_ae_summary",
    "monthly_AE_summary.csv",
    _columns_of_type("string", *TRUST_PERIOD_COLUMNS)
    | _columns_of_type("bigint", *SUMMARY_COUNTS),
    has_footers=True,
    partition_column="report_date",
)
PROVIDERS = Dataset(
    "ae_by_provider",
    "AE_by_provider.csv",
    _columns_of_type("string", "period_type", *TRUST_PERIOD_COLUMNS)
    | {"attendances": "bigint", "over_4h": "bigint", "pct_within_4h": "double"},
)
GROWTH_RATES = Dataset(
    "nel_ytd_growth_rates",
    "NEL_YTD_growth_rates.csv",
    _columns_of_type("string", *TRUST_PERIOD_COLUMNS)
    | {"is_region_row": "boolean", "ytd_activity": "bigint"}
    | _columns_of_type("double", "ytd_growth", "zero_day_los_share"),
)
ACTIVITY = Dataset(
    "ecds_activity",
    "ECDS_Activity.csv",
    _columns_of_type(
        "string",
        "sheet",
        "parent_organisation",
        "organisation",
        "organisation_code",
        *_METRIC_COLUMNS,
    ),
    code_column="organisation_code",
    name_column="organisation",
    region_column="parent_organisation",
    filter_column="sheet",
)
PERFORMANCE = Dataset(
    "ecds_performance",
    "ECDS_Performance.csv",
    _columns_of_type(
        "string", "sheet", "region", "org_name", "org_code", *_METRIC_COLUMNS
    ),
)
SUPPLEMENTARY = Dataset(
    "ecds_supplementary",
    "ECDS_Supplementary.csv",
    PERFORMANCE.column_types,
    filter_column="sheet",
)

DATASETS = (
    MONTHLY_SUMMARY,
    PROVIDERS,
    GROWTH_RATES,
    ACTIVITY,
    PERFORMANCE,
    SUPPLEMENTARY,
)

# Long-format datasets (one row per metric). Values are strings because they may be privacy suppression markers.
METRIC_DATASETS = (ACTIVITY, PERFORMANCE, SUPPLEMENTARY)

# The two eras of the detailed report, keyed by their source label in the merged table.
NEWER_REPORT = "ECDS_Activity"
OLDER_REPORT = "ECDS_Supplementary"
DATASETS_BY_REPORT = {NEWER_REPORT: ACTIVITY, OLDER_REPORT: SUPPLEMENTARY}

# Date range of the published statistics.
FIRST_PUBLISHED_DAY = date(2023, 4, 1)
LAST_PUBLISHED_DAY = date(2026, 3, 31)

COVER_SHEETS_TABLE = "detail_cover_sheets"
DELIVERIES_TABLE = "monthly_csv_files"
EVENTS_TABLE = "ae_events_stream"
MESSAGES_TABLE = "ae_event_messages"

# The fields of an arrival message.
EVENT_FIELDS = {
    "event_id": "string",
    "arrival_time": "string",
    "org_code": "string",
    "org_name": "string",
    "attendance_type": "int",
    "age_band": "string",
    "gender": "string",
    "disposition": "string",
}
CAPTURED_EVENT_COLUMNS = EVENT_FIELDS | {"ingested_at": "timestamp"}
CLEANED_EVENT_COLUMNS = CAPTURED_EVENT_COLUMNS | {"arrival_time": "timestamp"}
MESSAGE_COLUMNS = {
    "message_id": "bigint",
    "shard_no": "int",
    "enqueued_at": "timestamp",
    "body": "string",
}
DELIVERY_COLUMNS = {
    "file_id": "bigint",
    "file_name": "string",
    "delivered_at": "timestamp",
    "content": "string",
}


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string with quoted column names."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )
