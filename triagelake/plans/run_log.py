"""Run log for refresh jobs, stored in the audit layer so that it survives process restarts."""

import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from triagelake.session import create_literal_df
from triagelake.sources.datasets import to_ddl_schema
from triagelake.sources.lakehouse import Layer

RUN_LOG_TABLE = "run_log"
FAILURE_NOTICES_TABLE = "failure_notices"

STARTED = "started"
SUCCEEDED = "succeeded"
REUSED = "reused"
FAILED = "failed"
SKIPPED = "skipped"

_RUN_COLUMNS = {"job_name": "string", "run_id": "string", "started_at": "timestamp"}
_LOG_COLUMNS = _RUN_COLUMNS | {
    "stage": "string",
    "status": "string",
    "rows_stored": "bigint",
}
_NOTICE_COLUMNS = _RUN_COLUMNS | {
    "stage": "string",
    "status": "string",
    "error": "string",
}


class StageOutcome(NamedTuple):
    """The outcome of one stage of a run."""

    stage: str
    status: str
    rows_stored: int | None = None


class StageFailed(RuntimeError):
    """Raised when a stage fails, after the stage outcomes and a failure notice have been written."""


def run_stages(
    job_name: str,
    stages: Mapping[str, Callable[[], int | None]],
    audit: Layer,
    resume: bool,
) -> str:
    """Run stages in order, log each outcome, and return the run ID.

    A stage may return the number of rows it wrote. A failure skips the remaining stages. With ``resume``,
    stages that the previous run completed before it failed or was interrupted are reused.
    """
    run_metadata = (job_name, uuid.uuid4().hex, datetime.now(UTC))

    def log(*outcomes: StageOutcome) -> None:
        _append_entries(
            audit,
            RUN_LOG_TABLE,
            [run_metadata + outcome for outcome in outcomes],
            _LOG_COLUMNS,
        )

    stage_names = list(stages)
    reusable_stages = (
        _get_stages_to_skip(job_name, stage_names, audit) if resume else set()
    )
    if not reusable_stages:
        # Log the start, or an older run would be mistaken for the latest if this one is killed in its first stage.
        log(StageOutcome(stage_names[0], STARTED))
    for index, name in enumerate(stage_names):
        if name in reusable_stages:
            log(StageOutcome(name, REUSED))
            continue
        try:
            rows_stored = stages[name]()
        except Exception as error:
            log(
                StageOutcome(name, FAILED),
                *(StageOutcome(stage, SKIPPED) for stage in stage_names[index + 1 :]),
            )
            notice = (*run_metadata, name, "Failed", f"{type(error).__name__}: {error}")
            _append_entries(audit, FAILURE_NOTICES_TABLE, [notice], _NOTICE_COLUMNS)
            raise StageFailed(
                f"{job_name} run {run_metadata[1]} failed in stage {name}"
            ) from error
        log(StageOutcome(name, SUCCEEDED, rows_stored))
    return run_metadata[1]


def read_run_history(job_name: str, audit: Layer) -> DataFrame:
    """Return the stage outcomes of every run of a job."""
    return _read_log_entries(job_name, audit).filter(col("status") != STARTED)


def _append_entries(
    audit: Layer, table: str, entries: list[tuple], column_types: Mapping[str, str]
) -> None:
    """Append entries to a table and register it, so they are immediately visible through the catalog."""
    entries_df = create_literal_df(audit.spark, entries, column_types)
    audit.append(table, entries_df)
    audit.register(table, entries_df.schema)


def _read_log_entries(job_name: str, audit: Layer) -> DataFrame:
    if not audit.holds(RUN_LOG_TABLE):
        return create_literal_df(audit.spark, [], _LOG_COLUMNS)
    return audit.read(RUN_LOG_TABLE, to_ddl_schema(_LOG_COLUMNS)).filter(
        col("job_name") == job_name
    )


def _get_stages_to_skip(job_name: str, stages: list[str], audit: Layer) -> set[str]:
    last_run = _read_log_entries(job_name, audit).orderBy(desc("started_at")).first()
    if last_run is None:
        return set()
    is_done = (
        (col("run_id") == last_run.run_id)
        & col("stage").isin(stages)
        & col("status").isin(SUCCEEDED, REUSED)
    )
    completed = {
        outcome.stage
        for outcome in read_run_history(job_name, audit)
        .filter(is_done)
        .take(len(stages))
    }
    return set() if completed.issuperset(stages) else completed
