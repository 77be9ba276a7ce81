"""Read each of the four sources from its configured location."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.cleaning import normalize_headers
from martwright.schemas import DATABASE_ENTITIES, ENTITY_SCHEMAS, ENTITY_ID_COLUMNS
from martwright.sources.csv_files import read_csv
from martwright.sources.database import Database
from martwright.sources.tables import table_path


class UnknownSourceError(LookupError):
    """Raised when a required source has no configured location."""


@dataclass(frozen=True)
class SourceLocations:
    """Source locations in order of precedence: the database (for its entities), a CSV path, then `data_dir`."""

    data_dir: str | None = None
    csv_paths: Mapping[str, str | None] = field(default_factory=dict)
    database: Database | None = None
    missing_marks: Sequence[str] = ()

    def read(self, spark: SparkSession, entity: str) -> DataFrame:
        """Read all columns of a source and normalize their names."""
        if self.database and entity in DATABASE_ENTITIES:
            return normalize_headers(
                self.database.read(
                    entity, ENTITY_ID_COLUMNS[entity], ENTITY_SCHEMAS[entity]
                )
            )
        if self.csv_paths.get(entity):
            return read_csv(
                spark,
                self.csv_paths[entity],
                ENTITY_SCHEMAS[entity],
                self.missing_marks,
            )
        if self.data_dir:
            return normalize_headers(
                spark.read.parquet(table_path(self.data_dir, f"raw_{entity}"))
            )
        raise UnknownSourceError(f"No location was given for the source {entity}.")
