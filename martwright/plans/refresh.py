"""Full refresh pipeline: seven stages from sources to validated marts, stopping at the first failed quality gate."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from martwright.models.marts import CUSTOMER_MART, MARTS
from martwright.plans.build import build, compute_control_totals
from martwright.plans.ingest import ingest
from martwright.quality.checks import (
    QualityGateError,
    GateResult,
    evaluate_gate,
    run_checks,
)
from martwright.quality.reconcile import evaluate_reconciliation_gate
from martwright.quality.suites import (
    LANDING_CHECKS,
    MART_CHECKS,
    MODEL_TESTS,
    SOURCE_CHECKS,
)
from martwright.schemas import Tables
from martwright.sources.tables import literal_table
from martwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CHECK_RESULTS = "check_results"

STAGES = (
    "checks_sources",
    "ingest_sources",
    "checks_landing",
    "reconcile_counts",
    "build_models",
    "model_tests",
    "checks_marts",
)


@dataclass(frozen=True)
class StageResult:
    """Check results for a validation stage, or control totals for a write stage."""

    verdict: GateResult = GateResult()
    rows_written: int | None = None
    revenue: Decimal | None = None


@dataclass(frozen=True)
class RefreshReport:
    """Results of the executed stages, keyed by stage name."""

    started_at: datetime
    stages: dict[str, StageResult]

    def enforce(self) -> None:
        """Raise `QualityGateError` listing the failed checks if a quality gate stopped the refresh."""
        for stage, result in self.stages.items():
            result.verdict.enforce(stage)

    def record(self, warehouse: Warehouse) -> None:
        """Append the check results to the audit layer so they can be tracked across refreshes."""
        results_df = literal_table(
            warehouse.spark,
            [
                (self.started_at, name, *check)
                for name, stage in self.stages.items()
                for check in stage.verdict.results
            ],
            "started_at timestamp, stage string, check_name string, value double, outcome string",
        )
        warehouse.audit.commit(
            {
                CHECK_RESULTS: warehouse.audit.appended(
                    CHECK_RESULTS, results_df.coalesce(1)
                )
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row for each of the seven stages, including skipped stages."""
        return literal_table(
            spark,
            [
                (stage_no, stage, *self._measures(stage))
                for stage_no, stage in enumerate(STAGES, 1)
            ],
            "stage_no int, stage string, outcome string, checks_run int, checks_failed int, "
            "rows_written bigint, revenue decimal(38,2)",
        )

    def _measures(self, stage: str) -> tuple:
        if stage not in self.stages:
            return "skipped", None, None, None, None
        result = self.stages[stage]
        checks_run = len(result.verdict.results)
        checks_failed = len(result.verdict.failures)
        return (
            "fail" if checks_failed else "pass",
            checks_run,
            checks_failed,
            result.rows_written,
            result.revenue,
        )


def refresh(sources: Tables, warehouse: Warehouse) -> RefreshReport:
    """Run the stages in order until one fails.

    Each layer is overwritten before validation and is not rolled back on failure, so invalid rows can be
    inspected. To avoid exposing unvalidated marts to readers, use `publish.publish_if_valid`.
    """
    started_at, results = datetime.now(UTC), {}
    for stage, result in zip(STAGES, _run_stages(sources, warehouse), strict=True):
        results[stage] = result
        if result.verdict.failures:
            log.error(
                "Refresh stopped at %s",
                QualityGateError(stage, result.verdict.failures),
            )
            break
    return RefreshReport(started_at, results)


def _run_stages(sources: Tables, warehouse: Warehouse) -> Iterator[StageResult]:
    """Lazily run each stage in `STAGES` and yield its result."""
    yield StageResult(
        evaluate_gate(run_checks(sources, SOURCE_CHECKS, costly_scans=True))
    )

    loads = ingest(sources, warehouse, sample_rows=5)
    yield StageResult(rows_written=sum(load.rows_loaded for load in loads.values()))

    landing_tables = {name: load.stored for name, load in loads.items()}
    yield StageResult(evaluate_gate(run_checks(landing_tables, LANDING_CHECKS)))
    yield StageResult(evaluate_reconciliation_gate(sources, landing_tables))

    models = build(warehouse).models
    totals = {
        row.table_name: row
        for row in compute_control_totals(
            {name: models[name] for name in MARTS}
        ).collect()
    }
    yield StageResult(
        rows_written=sum(row.row_count for row in totals.values()),
        revenue=totals[CUSTOMER_MART].amount,
    )

    yield StageResult(
        evaluate_gate(run_checks({**landing_tables, **models}, MODEL_TESTS))
    )
    yield StageResult(evaluate_gate(run_checks(models, MART_CHECKS)))
