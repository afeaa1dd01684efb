"""Failure drills for the nightly refresh on real exports: a failed quality gate and a restart.

They demonstrate, on the cluster's own storage, that published tables stay intact after a failed
run. Each drill uses an isolated warehouse in the shared directory.
"""

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adlogs.operators.frames import create_local_df
from adlogs.plans.nightly import build_nightly_steps, refresh_from_logs
from adlogs.plans.runs import run_steps
from adlogs.plans.staging import load_logs
from adlogs.quality.reconciliation import compute_layer_totals
from adlogs.sources import inputs
from adlogs.sources.tables import Commit, Table
from adlogs.sources.warehouse import DATA_MODEL, Warehouse

log = logging.getLogger(__name__)


class SimulatedFailure(Exception):
    """The failure injected by the restart drill."""


class _FailingTable(Table):
    """A table that fails on commit, after its files are written but before they are published."""

    def commit(self, commit: Commit) -> None:
        raise SimulatedFailure(f"stopped while writing {self.location}")


class _FailingWarehouse(Warehouse):
    def table(self, name: str, partition_by: str | None = None) -> Table:
        table_cls = _FailingTable if name == DATA_MODEL else Table
        return table_cls(self.spark, self.location(name), partition_by)


def nightly_refresh_gated(spark: SparkSession, source: str) -> DataFrame:
    """Refresh from the prior export and then from the latest, and report every step of both runs.

    ``table_rows`` is read from storage after each run, to show that steps downstream of a failed
    quality gate leave their tables unchanged from the previous run.
    """
    warehouse = Warehouse.at(spark, None)
    rows = []
    for run_no, export_name in enumerate(
        (inputs.PRIOR_EXPORT, inputs.LATEST_EXPORT), start=1
    ):
        run = refresh_from_logs(inputs.read(spark, source, export_name), warehouse)
        row_counts = dict(
            compute_layer_totals(warehouse).select("table_name", "row_count").collect()
        )
        for step_no, result in enumerate(run.results, start=1):
            failed_checks = len(result.verdict.failed_rules) if result.verdict else None
            table_rows = (
                row_counts.get(result.step.tables[-1]) if result.step.tables else None
            )
            rows.append((run_no, step_no, result.status, failed_checks, table_rows))
    ddl = "run_no int, step_no int, status string, failed_checks bigint, table_rows bigint"
    return create_local_df(spark, rows, ddl)


def nightly_refresh_restart(spark: SparkSession, source: str) -> DataFrame:
    """Inject a failure into the data model step, resume the run and return per-table totals."""
    warehouse = Warehouse.at(spark, None)
    steps = build_nightly_steps(
        partial(load_logs, inputs.read(spark, source, inputs.PRIOR_EXPORT))
    )
    run_id = f"rehearsal-{uuid.uuid4().hex}"
    try:
        run_steps(_FailingWarehouse(spark, warehouse.root), steps, run_id, retries=0)
    except SimulatedFailure as error:
        log.info("%s; starting run %s again", error, run_id)
        run_steps(warehouse, steps, run_id)
    return compute_layer_totals(warehouse)
