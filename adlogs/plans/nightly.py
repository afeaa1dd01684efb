"""The nightly refresh: load an export, pass two quality gates and rebuild every model."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from adlogs.operators.models import campaign_metrics, with_report_labels
from adlogs.plans import gates, models
from adlogs.plans.csv_load import load_csv_files
from adlogs.plans.runs import RunReport, Step, run_steps
from adlogs.plans.staging import create_empty_staging, load_logs
from adlogs.sources.warehouse import (
    CAMPAIGN_DAILY_METRICS,
    CAMPAIGN_METRICS,
    DAILY_AD_LOGS,
    DATA_MODEL,
    STAGING,
    Warehouse,
)

_STAGING_MODELS = (DAILY_AD_LOGS, CAMPAIGN_DAILY_METRICS)

STEPS_AFTER_LOAD = (
    Step("check_staging", gates.check_staging),
    Step("build_staging_models", models.publish_staging_models, _STAGING_MODELS),
    Step("test_staging_models", gates.check_daily_logs),
    Step("build_data_model", models.publish_data_model, (DATA_MODEL,)),
    Step(
        "build_campaign_metrics", models.publish_campaign_metrics, (CAMPAIGN_METRICS,)
    ),
    Step("test_campaign_metrics", gates.check_campaign_metrics),
)


def build_nightly_steps(load_fn: Callable[[Warehouse], object]) -> tuple[Step, ...]:
    """Return the seven refresh steps, using ``load_fn`` to overwrite the staging table."""
    return (Step("load_staging", load_fn, (STAGING,)), *STEPS_AFTER_LOAD)


def refresh_from_csv(
    path: str, warehouse: Warehouse, run_id: str | None = None, **load_options
) -> RunReport:
    """Refresh the warehouse from the CSV files at ``path``.

    Pass the ``run_id`` of an interrupted run to resume it. Rejected files are logged and skipped.
    They fail the run only if no data rows remain, unless stricter ``load_csv_files`` options are set.
    """
    load_fn = partial(load_csv_files, path, **load_options)
    return run_steps(warehouse, build_nightly_steps(load_fn), run_id)


def refresh_from_logs(
    logs: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> RunReport:
    """Refresh the warehouse from an export that is already typed."""
    return run_steps(warehouse, build_nightly_steps(partial(load_logs, logs)), run_id)


def read_published_metrics(run: RunReport, warehouse: Warehouse) -> DataFrame:
    """Return the campaign metrics published by a run, or an empty DataFrame if the run failed."""
    if run.succeeded:
        return warehouse.read(CAMPAIGN_METRICS)
    return campaign_metrics(with_report_labels(create_empty_staging(warehouse.spark)))
