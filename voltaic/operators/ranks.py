"""The value at an exact rank, found without sorting all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
#: Rows that one task may sort.
SORTED_ROWS = 1_000_000


def nth_smallest(rows: DataFrame, column: str, n: int, sorted_rows: int = SORTED_ROWS):
    """The ``n``-th smallest value of a numeric column, from 1, repeats counted.

    A quantile sketch brackets the rank, and only rows inside the bracket are
    looked at again, about one in 1,500 at a time, until few enough are left to
    sort or all are equal.
    """
    # Sketches work on doubles, which keep the order of whole numbers but may make close ones equal.
    rough, below = F.col(column).cast("double"), 0
    while (count := rows.count()) > sorted_rows:
        share, margin = (n - below) / count, 3 / ACCURACY
        bracket = F.percentile_approx(rough, [max(0.0, share - margin), min(1.0, share + margin)], ACCURACY)
        low, high = rows.agg(bracket).first()[0]
        below += rows.where(rough < low).count()
        rows = rows.where(rough.between(low, high))
        least, most = rows.agg(F.min(column), F.max(column)).first()
        if least == most:
            return least
        if low == high:
            break
    return rows.select(column).orderBy(column).offset(n - below - 1).first()[0]
