"""Refresh orchestration: landing, bronze, silver, gold and summary, each run only if the previous stage succeeded."""

import logging
from collections.abc import Callable
from datetime import UTC, date, datetime

from carelake.functions.dates import as_utc
from carelake.jobs import stages
from carelake.jobs.incremental import update_gold, update_silver
from carelake.jobs.journal import Run
from carelake.serving.narrative import Narrator, RuleBasedNarrator
from carelake.sources.bronze import get_latest_source_date
from carelake.sources.deliveries import RawTables
from carelake.sources.lake import Lake

log = logging.getLogger(__name__)

PATIENT_MERGE_STEP = "silver.patients"


class FullRefreshNeeded(ValueError):
    """Raised when a load can't be applied incrementally."""


def refresh(
    lake: Lake,
    deliveries: RawTables | None,
    run_date: date | None,
    clock: datetime | None = None,
    *,
    as_of: date | None = None,
    incremental: bool = False,
    narrator: Narrator | None = None,
    on_step: Callable[[str], None] | None = None,
) -> Run:
    """Refresh the lake for one run date, or for all dates if `run_date` is `None`.

    If `deliveries` is `None`, the files must already be in the landing zone. `clock` is the timestamp for lineage,
    patient versions and the summary, and defaults to now. Ages are computed as of its date unless `as_of` is given.
    `on_step` is called with the name of each completed step, and can abort the run by raising.

    An `incremental` refresh produces the same tables, but updates them using only this run date's rows. The
    previous refresh must have finished, and the run date must not precede the latest one in bronze.
    """
    if incremental:
        if run_date is None or run_date < (
            get_latest_source_date(lake.spark, lake.path("bronze")) or run_date
        ):
            raise FullRefreshNeeded(
                "Only the newest run date can be applied incrementally."
            )
        if Run.is_unfinished(lake):
            raise FullRefreshNeeded(
                "The last refresh didn't finish; resume it, or run a full one."
            )
    clock = as_utc(clock or datetime.now(UTC))
    run = Run.begin(lake, run_date, clock, as_of or clock.date(), incremental)
    if deliveries is None:
        run.record("landing")
    _run_remaining_steps(run, deliveries, narrator, on_step)
    return run


def resume(
    lake: Lake,
    deliveries: RawTables | None = None,
    *,
    narrator: Narrator | None = None,
    on_step: Callable[[str], None] | None = None,
) -> Run:
    """Resume the lake's latest refresh from the interrupted stage, using its original run date and timestamp.

    Bronze rows and patient versions are never duplicated, regardless of where the run stopped. `deliveries` is
    required only if landing failed.
    """
    run = Run.latest(lake)
    _run_remaining_steps(run, deliveries, narrator, on_step)
    return run


def _run_remaining_steps(
    run: Run,
    deliveries: RawTables | None,
    narrator: Narrator | None,
    on_step: Callable[[str], None] | None,
) -> None:
    lake = run.lake
    completed_steps = run.finished_steps()

    def mark_completed(step: str) -> None:
        run.record(step)
        log.info("Refresh %d finished %s", run.number, step)
        if on_step:
            on_step(step)

    if "landing" not in completed_steps:
        if deliveries is None:
            raise ValueError(
                f"Refresh {run.number} stopped while landing; pass its deliveries again."
            )
        stages.run_landing(lake, deliveries, run.run_date)
        mark_completed("landing")
    if "bronze" not in completed_steps:
        stages.run_bronze(lake, run.run_date, run.clock, load_id=run.load_id)
        mark_completed("bronze")
    if "silver" not in completed_steps:
        if run.incremental:
            update_silver(lake, run.load_id, run.clock)
        else:
            stages.run_silver(
                lake, run.clock, on_merged=lambda: mark_completed(PATIENT_MERGE_STEP)
            )
        mark_completed("silver")
    if "gold" not in completed_steps:
        if run.incremental:
            update_gold(lake, run.load_id, run.as_of)
        else:
            stages.run_gold(lake, run.as_of)
        mark_completed("gold")
    if "summary" not in completed_steps:
        stages.run_summary(
            lake,
            run.clock,
            narrator or RuleBasedNarrator(),
            once="gold" in completed_steps,
        )
        mark_completed("summary")
