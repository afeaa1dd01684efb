"""Sequential step runner with fail-fast behaviour, retries and resumable runs."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from adlogs.errors import DataError, StaleRunError
from adlogs.operators.rules import ValidationResult
from adlogs.sources.storage import Folder
from adlogs.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """A pipeline step and the tables it overwrites. Quality gates return a ``ValidationResult``."""

    name: str
    action: Callable[[Warehouse], object]
    tables: tuple[str, ...] = ()


@dataclass(frozen=True)
class StepResult:
    """The result of a step. ``done_earlier`` means a previous attempt of the run completed it."""

    step: Step
    status: Literal["succeeded", "done_earlier", "failed", "skipped"]
    verdict: ValidationResult | None = None
    error: str | None = None


@dataclass(frozen=True)
class RunReport:
    """The results of all steps in a run."""

    run_id: str
    results: tuple[StepResult, ...]

    @property
    def succeeded(self) -> bool:
        """Whether the run completed with no failed steps."""
        return all(result.status != "failed" for result in self.results)


def run_steps(
    warehouse: Warehouse,
    steps: Sequence[Step],
    run_id: str | None = None,
    retries: int = 1,
) -> RunReport:
    """Run the steps in order, checkpointing each completed step in the warehouse.

    A ``DataError`` or failed validation skips the remaining steps. Any other exception is retried
    ``retries`` times and then raised. Rerunning with the same ``run_id`` skips checkpointed steps.
    Steps are idempotent because each overwrites whole tables.
    """
    run_id = run_id or uuid.uuid4().hex
    checkpoints = Folder(warehouse.spark, warehouse.location(f"_runs/{run_id}"))
    results: list[StepResult] = []
    for step in steps:
        file_name = f"{step.name}.json"
        if any(result.status == "failed" for result in results):
            result = StepResult(step, "skipped")
        elif checkpoints.exists(file_name):
            if checkpoints.read_json(file_name) != _get_table_versions(warehouse, step):
                raise StaleRunError(
                    f"the tables of {step.name} changed after run {run_id}"
                )
            result = StepResult(step, "done_earlier")
        else:
            result = _run_with_retries(warehouse, step, retries)
            if result.status == "succeeded":
                checkpoints.create_json(file_name, _get_table_versions(warehouse, step))
        if result.error:
            log.error("run %s: %s failed: %s", run_id, step.name, result.error)
        else:
            log.info("run %s: %s %s", run_id, step.name, result.status)
        results.append(result)
    return RunReport(run_id, tuple(results))


def _run_with_retries(warehouse: Warehouse, step: Step, retries: int) -> StepResult:
    try:
        outcome = step.action(warehouse)
    except DataError as error:
        return StepResult(step, "failed", error=str(error))
    except Exception:
        if retries <= 0:
            raise
        log.warning("%s crashed and is tried again", step.name, exc_info=True)
        return _run_with_retries(warehouse, step, retries - 1)
    if not isinstance(outcome, ValidationResult):
        return StepResult(step, "succeeded")
    if outcome.passed:
        return StepResult(step, "succeeded", outcome)
    return StepResult(
        step, "failed", outcome, ", ".join(map(str, outcome.failed_rules))
    )


def _get_table_versions(warehouse: Warehouse, step: Step) -> dict[str, int]:
    return {name: warehouse.table(name).version() for name in step.tables}
