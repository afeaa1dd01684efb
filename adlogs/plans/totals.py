"""Aggregates maintained incrementally from new ledger entries.

An update appends one row of signed deltas per changed key, so its cost scales with the batch
rather than the table. Reads sum the rows for each key, and periodic compaction merges them into
one. The table records the last ledger version processed, so a repeated update is a no-op and the
next update catches up after a missed one.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlogs.functions.dates import week_start
from adlogs.operators.frames import sum_columns
from adlogs.plans.folding import compact_partitions
from adlogs.sources.tables import Table
from adlogs.sources.warehouse import Warehouse

_WEEK_COLUMN = "_week"


@dataclass(frozen=True)
class IncrementalAggregate:
    """Incrementally maintained sums per key. Columns with a leading underscore are internal.

    ``contributions`` maps ledger entries to the stored schema, and ``add_up`` aggregates such rows
    to one per key. ``finish`` derives the output from the final sums. If the keys include a ``day``
    column, the table is partitioned by its week so that compaction does not rewrite past weeks.
    """

    name: str
    contributions: Callable[[DataFrame], DataFrame]
    add_up: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals
    day: str | None = None

    def table(self, warehouse: Warehouse) -> Table:
        """Return the table of partial sums, which may hold several rows per key."""
        return warehouse.table(
            f"{self.name}_sums", partition_by=_WEEK_COLUMN if self.day else None
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current totals without internal columns."""
        totals = self.finish(self.add_up(self.table(warehouse).read()))
        return totals.select(
            [name for name in totals.columns if not name.startswith("_")]
        )

    def update(self, warehouse: Warehouse, ledger: Table) -> int:
        """Apply new ledger entries and return the number of changed keys."""
        table = self.table(warehouse)
        processed_version = table.position() or 0
        current_version = ledger.version()
        if processed_version == current_version:
            return 0
        deltas = self._combined(
            self.contributions(ledger.read_new_since(processed_version))
        )
        changed_key_count = table.append(deltas, current_version)
        compact_partitions(table, self._combined)
        compact_partitions(ledger)
        return changed_key_count

    def _combined(self, df: DataFrame) -> DataFrame:
        totals = self.add_up(df)
        return (
            totals.withColumn(_WEEK_COLUMN, week_start(self.day))
            if self.day
            else totals
        )


def signed_measures(measure_by_total: Mapping[str, str]) -> list[str]:
    """Build SQL expressions for a ledger entry's signed contribution to each total.

    Spend is cast to decimal because adding and then retracting a double leaves rounding error.
    """
    return [
        (
            "CAST(sign * spent AS DECIMAL(38, 15)) AS _exact_spent"
            if measure == "spent"
            else f"sign * {measure} AS {name}"
        )
        for name, measure in measure_by_total.items()
    ]


def summed_measures(measure_by_total: Mapping[str, str]) -> list[Column]:
    """Build aggregate expressions that sum either ``signed_measures`` output or stored totals."""
    output_exprs = [
        (
            f"double(sum(_exact_spent)) AS {name}"
            if measure == "spent"
            else f"sum({name}) AS {name}"
        )
        for name, measure in measure_by_total.items()
    ]
    return [*map(F.expr, output_exprs), *sum_columns("_exact_spent")]
