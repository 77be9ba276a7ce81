"""Union the results for several tables into one report."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union `dfs` by column name, prepending `label_col` with the name of each row's source DataFrame."""
    return reduce(
        DataFrame.unionByName,
        [df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()],
    )
