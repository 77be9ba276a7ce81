"""Customer history as a type 2 slowly changing dimension (SCD2), built from successive full extracts.

A validity period is a maximal run of consecutive extracts in which a customer is present and unchanged. Its
exclusive end, `valid_to`, is the date of the next extract. A customer has at most one row per extract, which
bounds the size of every window partition in this module.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from martwright.models.staging import stage_customers
from martwright.sources.tables import literal_table
from martwright.sources.warehouse import Warehouse

HISTORY_TABLE = "customer_history"
TRACKED_COLUMNS = ("first_name", "last_name", "email", "country")


class CustomerHistory:
    """The stored SCD2 table. The latest processed extract date is recorded as its high-water mark."""

    def __init__(self, warehouse: Warehouse):
        self._layer = warehouse.layer("history")

    def exists(self) -> bool:
        return self._layer.exists(HISTORY_TABLE)

    def load(self, extracts: DataFrame) -> None:
        """Rebuild the history from any number of extracts in a single pass."""
        dates = get_extract_dates(extracts)
        history = build_scd2_history(
            stage_customers(extracts, keep=["extracted_on"]),
            "customer_id",
            TRACKED_COLUMNS,
            dates,
        )
        self._layer.replace(
            HISTORY_TABLE, history, through=str(max(dates, default=date.min))
        )

    def merge(self, extracts: DataFrame) -> None:
        """Merge extracts in date order, skipping those on or before the high-water mark."""
        high_water_mark = date.fromisoformat(
            self._layer.snapshot().files(HISTORY_TABLE).notes["through"]
        )
        for extract_date in get_extract_dates(extracts):
            if extract_date > high_water_mark:
                extract = extracts.filter(col("extracted_on") == extract_date)
                self._layer.replace(
                    HISTORY_TABLE,
                    _merge_extract(self.read(), extract, extract_date),
                    through=str(extract_date),
                )

    def read(self) -> DataFrame:
        return self._layer.read(HISTORY_TABLE)


def get_extract_dates(extracts: DataFrame) -> list[date]:
    return sorted(
        row.extracted_on for row in extracts.select("extracted_on").distinct().collect()
    )


def build_scd2_history(
    extracts: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    dates: Sequence[date] = (),
) -> DataFrame:
    """Build numbered SCD2 versions of `tracked_columns` per key. Pass the extract `dates` if already known."""
    date_pairs = pairwise(dates or get_extract_dates(extracts))
    next_extract_dates = literal_table(
        extracts.sparkSession, date_pairs, "extracted_on date, next_extract date"
    )
    window = Window.partitionBy(key).orderBy("extracted_on")
    state = struct(*tracked_columns)
    is_consecutive = lag("next_extract").over(window) == col("extracted_on")
    is_unchanged = lag(state).over(window) == state
    return (
        extracts.join(next_extract_dates, "extracted_on", "left")
        .withColumn("starts", when(is_consecutive & is_unchanged, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(window).cast("int"))
        .groupBy(key, "version", *tracked_columns)
        .agg(
            F.min("extracted_on").alias("valid_from"),
            max_by("next_extract", "extracted_on").alias("valid_to"),
        )
    )


def _merge_extract(
    history: DataFrame, extract: DataFrame, extract_date: date
) -> DataFrame:
    """Merge one extract into the history, closing outdated versions and opening new ones on `extract_date`."""
    incoming = stage_customers(extract).select(
        "customer_id", struct(*TRACKED_COLUMNS).alias("arrived")
    )
    joined = (
        history.withColumn("state", struct(*TRACKED_COLUMNS))
        .join(incoming, "customer_id", "full")
        .withColumn(
            "last_version", F.max("version").over(Window.partitionBy("customer_id"))
        )
    )
    is_still_current = expr("valid_to IS NULL AND state <=> arrived")
    needs_new_version = (
        expr("version <=> last_version AND arrived IS NOT NULL") & ~is_still_current
    )
    existing_version = struct(
        "version",
        "state",
        "valid_from",
        when(~is_still_current, coalesce("valid_to", lit(extract_date))).alias(
            "valid_to"
        ),
    )
    new_version = struct(
        expr("coalesce(version, 0) + 1 AS version"),
        col("arrived").alias("state"),
        lit(extract_date).alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
    )
    return (
        joined.select(
            "customer_id",
            inline(array(existing_version, when(needs_new_version, new_version))),
        )
        .filter("version IS NOT NULL")
        .select("customer_id", "version", "state.*", "valid_from", "valid_to")
    )
