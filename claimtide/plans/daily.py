"""End-to-end daily pipeline: bronze to gold to serving to dashboard, with a quality gate after each build."""

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType

from claimtide import schemas
from claimtide.plans import gates, lakehouse, serving
from claimtide.runtime.folders import Folder
from claimtide.runtime.literals import create_literal_df
from claimtide.sources.lake import Lake

log = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"

_FINISHED_MARKER = "finished"
_REPORT_SCHEMA = schemas.columns(
    stage_no=IntegerType(),
    stage_name=schemas.TEXT,
    status=schemas.TEXT,
    failed_checks=schemas.COUNT,
    failures=schemas.COUNT,
)


class GateClosed(RuntimeError):
    """Raised when a run ends early because a stage failed its data quality checks."""


@dataclass(frozen=True)
class StageResult:
    """Outcome of a stage. ``failed_checks`` and ``failures`` are set only for test stages that ran."""

    stage_no: int
    stage_name: str
    status: str
    failed_checks: int | None = None
    failures: int | None = None


def run_daily(
    lake: Lake, bronze_df: DataFrame, strict: bool = False, keep_loaded: bool = False
) -> list[StageResult]:
    """Run the seven stages in order and return their results.

    If a quality gate fails, downstream stages are skipped and their existing output is left unchanged. Any other error
    propagates and leaves the run unfinished. The next call resumes that run, rerunning the checks but not the stages
    that already wrote their output. After a finished run, the next call starts a new one.

    A ``strict`` run fails on undated claims instead of quarantining them. With ``keep_loaded``, the export is appended
    to previously loaded data instead of overwriting it.
    """
    run_id, marker_folder = _get_or_create_run(lake)
    stages: dict[str, Callable[[], None]] = {
        "build_lakehouse": lambda: lakehouse.build_gold(
            lake, bronze_df, set_aside_undated=not strict
        ),
        "test_lakehouse": lambda: gates.require_passed(gates.check_gold(lake)),
        "export_gold": lambda: serving.export_gold(lake),
        "load_serving": lambda: serving.load_own_export(lake, run_id, keep_loaded),
        "build_serving": lambda: serving.build_mart(lake),
        "test_serving": lambda: gates.require_passed(gates.check_mart(lake)),
        "dashboard": lambda: serving.build_dashboard(lake),
    }
    results: list[StageResult] = []
    for stage_no, (name, stage_fn) in enumerate(stages.items(), start=1):
        if all(result.status == SUCCESS for result in results):
            results.append(_run_stage(stage_no, name, stage_fn, marker_folder))
        else:
            results.append(StageResult(stage_no, name, SKIPPED))
    marker_folder.create_text(_FINISHED_MARKER, datetime.now(UTC).isoformat())
    return results


def require_success(results: list[StageResult]) -> None:
    """Raise :class:`GateClosed` if any stage failed its checks."""
    for result in results:
        if result.status == FAILED:
            raise GateClosed(
                f"Stage {result.stage_name} failed {result.failed_checks} of its checks"
            )


def build_stage_report(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    """Return a run's results with one row per stage."""
    return create_literal_df(
        spark, [asdict(result) for result in results], _REPORT_SCHEMA
    )


def _get_or_create_run(lake: Lake) -> tuple[str, Folder]:
    """Return the id and marker folder of the latest run if it is unfinished, otherwise of a new run."""
    runs_folder = Folder(lake.spark, lake.path("runs"))
    run_ids = runs_folder.names("run-")
    is_unfinished = run_ids and not (runs_folder / run_ids[-1]).holds(_FINISHED_MARKER)
    run_id = (
        run_ids[-1] if is_unfinished else f"run-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    )
    return run_id, runs_folder / run_id


def _run_stage(
    stage_no: int, name: str, stage_fn: Callable[[], None], marker_folder: Folder
) -> StageResult:
    is_test = name.startswith("test_")
    if marker_folder.holds(name):
        log.info("Stage %s was finished by an earlier attempt of this run", name)
    else:
        start_time = time.monotonic()
        try:
            stage_fn()
        except gates.ChecksFailed as error:
            log.error("ALERT: stage %s failed its checks: %s", name, error)
            return StageResult(
                stage_no,
                name,
                FAILED,
                len(error.failed),
                sum(row.failures for row in error.failed),
            )
        except Exception:
            log.error("ALERT: stage %s stopped with an error", name)
            raise
        if not is_test:
            marker_folder.create_text(name, datetime.now(UTC).isoformat())
        log.info("Stage %s finished in %.0f s", name, time.monotonic() - start_time)
    failure_counts = (0, 0) if is_test else ()
    return StageResult(stage_no, name, SUCCESS, *failure_counts)
