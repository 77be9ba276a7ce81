"""Resumable ingestion and mart builds that can be interrupted at any point."""

from collections.abc import Iterable, Iterator
from datetime import datetime

from martwright.models.marts import MARTS, MartBuild
from martwright.models.staging import stage
from martwright.plans.ingest import load_table, read_landing
from martwright.schemas import Tables
from martwright.sources.warehouse import Layer, TableFiles, Warehouse


def resume(sources: Tables, warehouse: Warehouse, run_id: str) -> Iterator[str]:
    """Write the landing tables and marts still pending for `run_id`, yielding each table name on completion.

    Each commit records the run that wrote the table. An interrupted write leaves only uncommitted files, so the
    table is rewritten on retry. Use a new `run_id` for each new batch of source data.

    Completed marts are checkpointed in the `drafts` layer. All three are then published in a single commit.
    """

    def get_pending_tables(layer: Layer, names: Iterable[str]) -> list[str]:
        committed = layer.snapshot().tables
        return [
            name
            for name in names
            if name not in committed or committed[name].notes.get("run_id") != run_id
        ]

    for name in get_pending_tables(warehouse.landing, sources):
        load_table(name, sources[name], warehouse, run_id=run_id)
        yield name

    drafts = warehouse.layer("drafts")
    analytics = warehouse.analytics
    if not get_pending_tables(analytics, MARTS):
        return
    if pending_marts := get_pending_tables(drafts, MARTS):
        mart_build = MartBuild(stage(read_landing(warehouse)), analytics, pending_marts)
        for completed_mart in MARTS.keys() - pending_marts:
            mart_build.refreshed_at = datetime.fromisoformat(
                drafts.snapshot().files(completed_mart).notes["built_at"]
            )
        for name in pending_marts:
            mart_files = mart_build.write(
                name, run_id=run_id, built_at=mart_build.refreshed_at.isoformat()
            )
            drafts.commit({name: analytics.lent(mart_files)})
            yield name
    draft_tables = drafts.snapshot().tables
    analytics.commit(draft_tables)
    drafts.commit(
        {name: TableFiles(files.schema, []) for name, files in draft_tables.items()}
    )
