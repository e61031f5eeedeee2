"""Consecutive global ranks without shuffling a table into a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerrisk.session import SINGLE_TASK_ROWS
from ledgerrisk.sources.scratch import reliable_checkpoint

# monotonically_increasing_id is the partition ID times this stride, plus the row offset within the partition.
_PARTITION_STRIDE = 2**33

SortOrder = list[Column | str]


def with_rank(df: DataFrame, order: SortOrder, rank_col: str) -> DataFrame:
    """Sort by ``order``, which must have no ties, and prepend a 1-based rank column.

    The range-partitioned rows are checkpointed, so executor loss cannot shift a partition boundary. Only
    one count per partition is collected. When the result is written, file name order matches rank order.
    Sorting samples its input first, so pass a materialized table.
    """
    sorted_df = reliable_checkpoint(
        df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = f"int(_place DIV {_PARTITION_STRIDE})"
    sizes = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    first_ranks = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    first_rank = (
        f"array({', '.join(f'{rank}L' for rank in first_ranks)})[{partition_id}]"
    )
    return sorted_df.selectExpr(
        f"{first_rank} + _place % {_PARTITION_STRIDE} AS {rank_col}", "*"
    ).drop("_place")


def top_ranked(df: DataFrame, order: SortOrder, k: int, rank_col: str) -> DataFrame:
    """Return the top ``k`` rows of ``with_rank``, avoiding a full sort when ``k`` is small."""
    if k > SINGLE_TASK_ROWS.get(df.sparkSession):
        return with_rank(df, order, rank_col).filter(f"{rank_col} <= {k}")
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(k).select(rank.alias(rank_col), "*")
