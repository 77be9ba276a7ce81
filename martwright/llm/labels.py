"""Split and sample labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

FOLDS = 5
MAX_LABELLED_ROWS = 100_000


def held_out() -> Column:
    """Return whether a document is in the 20% held out for evaluation. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(0)


def bottom_k_prefilter(
    sample_hash: Column, population_size: Column | int, k: int
) -> Column:
    """Return a predicate that keeps the `k` smallest 64-bit hashes in a population, plus about `k` more.

    Applying it before the bottom-k selection stops every task from sending its own `k` rows to the final task.
    """
    return (sample_hash / 2.0**63 + 1) / 2 * population_size <= 2 * k + 40


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = MAX_LABELLED_ROWS,
) -> DataFrame:
    """Sample at most `max_rows` labels by id hash and return the `text` and `label` of their documents.

    Labels with a null id or value are dropped, and the rest are deduplicated. The row limit allows the labels
    to be broadcast, which avoids shuffling the text.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).alias("label")).dropna().distinct()
    )
    id_hash = xxhash64("doc_id")
    sampled_df = (
        valid_labels.filter(bottom_k_prefilter(id_hash, valid_labels.count(), max_rows))
        .orderBy(id_hash, "doc_id", "label")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_df), "doc_id")
        .select("text", "label")
    )
