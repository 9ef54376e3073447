"""Resumable pipeline from a raw import to marts and a validation report. A restart skips completed stages."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ebbtide.billing import Billing
from ebbtide.operators.frames import create_single_row_df
from ebbtide.periods import to_utc
from ebbtide.plans.loading import load_billing_tables
from ebbtide.plans.marts import refresh_marts, register_views
from ebbtide.plans.reports import VALIDATION_REPORT, validate
from ebbtide.sources.files import read_billing
from ebbtide.sources.tables import Warehouse

JOURNAL_TABLE = "run_journal"

_JOURNAL_SCHEMA = StructType().add("stage", "string").add("as_of", "string")
_START_STAGE = "start"


def _read_loaded_billing(raw: Billing, target: Warehouse) -> Billing:
    return raw.with_tables(
        **read_billing(target.spark, target.folder, target.file_format).tables()
    )


def _run_load_stage(raw: Billing, target: Warehouse, _: datetime) -> None:
    load_billing_tables(raw, target)


def _run_marts_stage(raw: Billing, target: Warehouse, as_of: datetime) -> None:
    billing = _read_loaded_billing(raw, target)
    register_views(billing)
    refresh_marts(billing, target, as_of)


def _run_validation_stage(raw: Billing, target: Warehouse, as_of: datetime) -> None:
    target.table(VALIDATION_REPORT).replace(
        validate(_read_loaded_billing(raw, target), as_of)
    )


STAGES = {
    "load": _run_load_stage,
    "marts": _run_marts_stage,
    "validation": _run_validation_stage,
}


def run_pipeline(raw: Billing, target: Warehouse, as_of: datetime) -> list[str]:
    """Load a raw import, build the marts from the loaded rows only, and write the validation report.

    Each completed stage is recorded in the journal in `target`. If the previous run did not finish, this
    call resumes it, skipping the recorded stages and reusing that run's `as_of`. Returns the stages it ran.
    """
    journal = target.table(JOURNAL_TABLE)
    recorded_stages = dict(journal.read(_JOURNAL_SCHEMA).collect())
    is_resuming = (
        _START_STAGE in recorded_stages and not STAGES.keys() <= recorded_stages.keys()
    )
    as_of = (
        datetime.fromisoformat(recorded_stages[_START_STAGE])
        if is_resuming
        else to_utc(as_of)
    )

    def build_journal_entry(stage: str) -> DataFrame:
        return create_single_row_df(target.spark, stage=stage, as_of=as_of.isoformat())

    if not is_resuming:
        journal.replace(build_journal_entry(_START_STAGE))
    pending_stages = [
        name for name in STAGES if not (is_resuming and name in recorded_stages)
    ]
    for name in pending_stages:
        STAGES[name](raw, target, as_of)
        journal.append(build_journal_entry(name))
    return pending_stages
