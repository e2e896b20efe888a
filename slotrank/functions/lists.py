"""Window expressions over the slots of one impression list.

Each list comes from a single source row, so window partitions stay small even if the log is skewed. ``key`` names
the columns that identify a list.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import coalesce, count, lit, nanvl, rank, when

from slotrank.functions.columns import ColumnOrName, as_column
from slotrank.schema import LIST_KEY


def display_order_window(
    *partition_cols: str, key: Sequence[str] = LIST_KEY
) -> WindowSpec:
    return Window.partitionBy(*key, *partition_cols).orderBy("position")


def full_list_window(*partition_cols: str, key: Sequence[str] = LIST_KEY) -> WindowSpec:
    """Return an unbounded window per list and ``partition_cols``. Ordering keeps float sums deterministic."""
    return display_order_window(*partition_cols, key=key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def average_rank(
    value: ColumnOrName, ascending: bool = False, key: Sequence[str] = LIST_KEY
) -> Column:
    """Return the 1-based rank in the list, descending by default. Ties get their average rank; nulls stay null."""
    value = as_column(value)
    rank_window = Window.partitionBy(*key).orderBy(
        value.asc_nulls_last() if ascending else value.desc_nulls_last()
    )
    min_rank = rank().over(rank_window)
    max_rank = count("*").over(rank_window)
    return when(value.isNotNull(), (min_rank + max_rank) / 2)


def comparable_score(score: ColumnOrName) -> Column:
    """Cast a score to double, replacing null and NaN with -inf so that they rank lowest."""
    neg_inf = lit(float("-inf"))
    return coalesce(nanvl(as_column(score).cast("double"), neg_inf), neg_inf)
