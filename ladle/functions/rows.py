"""Row multiplicity helpers.

Several operators collapse identical rows into one row with a count before a
shuffle (so that a customer holding a large share of rows is reduced map-side)
and restore the rows at the end with ``repeat_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Copies of a row that are written together.
COPIES_TOGETHER = 1000
#: Rows that one task holds at once, about, where they are grouped or learned from.
ROWS_TOGETHER = 500_000


def in_portions(df: DataFrame, rows: int, *keys: str, together: int = ROWS_TOGETHER,
                fewest: int | None = None) -> DataFrame:
    """Deal ``df``, of about ``rows`` rows, out by ``keys`` so that no task gets many more than ``together``.

    Few rows stay where they are. Spark sizes tasks by compressed bytes, of which rows with regular
    keys need so few that one task may get many millions. There are at least ``fewest`` tasks, or else
    as many as a shuffle has.
    """
    tasks = -(-rows // together)
    fewest = fewest or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, fewest), *keys) if tasks > 1 else df


def repeat_rows(df: DataFrame, count_col: str, together: int = COPIES_TOGETHER) -> DataFrame:
    """Emit each row ``count_col`` times and drop the count column.

    The copies are dealt out over all tasks in portions before they are
    made, so that one customer's rows do not all come from one task.
    """
    others = [c for c in df.columns if c != count_col]
    # A stated number, since the portions look too small to be worth many tasks.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    portions = (df.where(F.col(count_col) > 0)
                .withColumn("_first", F.explode(F.sequence(
                    F.lit(0).cast("long"), F.col(count_col).cast("long") - 1, F.lit(together).cast("long"))))
                .repartition(tasks, "_first", *others))
    copies = F.least(F.col(count_col).cast("long") - F.col("_first"), F.lit(together).cast("long"))
    return (portions.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
            .select(*others))
