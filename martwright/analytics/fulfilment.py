"""Order status transition metrics."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.functions.dates import MICROS_PER_HOUR, epoch_micros
from martwright.functions.text import trim_spaces
from martwright.operators.ordered import exact_quantiles, with_previous_row


def summarize_status_transitions(updates: DataFrame) -> DataFrame:
    """Compute the count and the mean and p90 duration in hours for each status transition.

    Updates are ordered by event time, not arrival time. Updates that repeat the previous status are ignored,
    which also removes duplicates.
    """
    window_args = {"by": ["order_id"], "order": ["changed", "update_id"]}
    events = updates.select(
        "order_id",
        epoch_micros("changed_at").alias("changed"),
        "update_id",
        trim_spaces("status").alias("status"),
    ).dropna()
    changes = (
        with_previous_row(events, **window_args)
        .filter("status IS DISTINCT FROM previous.status")
        .drop("previous")
    )
    transitions = with_previous_row(changes, **window_args).selectExpr(
        "previous.status AS from_status",
        "status AS to_status",
        "changed - previous.changed AS duration",
    )
    return exact_quantiles(
        transitions, ["from_status", "to_status"], "duration", {"p90": Fraction(9, 10)}
    ).select(
        "from_status",
        "to_status",
        col("value_count").alias("transitions"),
        (col("value_sum").cast("double") / col("value_count") / MICROS_PER_HOUR).alias(
            "mean_hours"
        ),
        (col("p90") / MICROS_PER_HOUR).alias("p90_hours"),
    )
