"""Write-audit-publish: readers stay on the last valid marts when a new build fails its checks."""

import logging
from dataclasses import dataclass

from martwright.models.marts import MartBuild
from martwright.models.staging import stage
from martwright.quality.checks import GateResult, evaluate_gate_rows, run_checks
from martwright.quality.suites import MART_CHECKS
from martwright.schemas import Tables
from martwright.sources.warehouse import TableFiles, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishCandidate:
    """Data files, row counts and check results for one build of the three marts."""

    files: dict[str, TableFiles]
    row_counts: dict[str, int]
    verdicts: dict[str, GateResult]

    @property
    def failures(self) -> list[str]:
        return [
            failure
            for gate_result in self.verdicts.values()
            for failure in gate_result.failures
        ]


def publish_if_valid(landing_tables: Tables, warehouse: Warehouse) -> PublishCandidate:
    """Write the marts as uncommitted files, then publish all three in a single commit if no check fails."""
    layer = warehouse.analytics
    files = MartBuild(stage(landing_tables), layer).write_all()
    results = run_checks(
        {name: layer.open(name, files[name]) for name in files}, MART_CHECKS
    ).collect()
    candidate = PublishCandidate(
        files,
        {row.dataset: int(row.value) for row in results if row.metric == "row_count"},
        {
            name: evaluate_gate_rows([row for row in results if row.dataset == name])
            for name in files
        },
    )
    if candidate.failures:
        log.warning(
            "The new marts failed %d checks and are not published",
            len(candidate.failures),
        )
    else:
        layer.commit(files)
    return candidate
