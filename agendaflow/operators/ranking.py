"""Per-key positions: top-n with a partial limit, or an exact rank of every row.

With a row limit, ``row_number() <= n`` over a key's window lets Spark put a
partial group limit before the shuffle, so each map task sends at most ``n``
rows per key. Without a limit, a window over a whole key would pull the key
(possibly a third of all rows) into one task. Instead the rows are numbered
within buckets that follow the order, and each bucket starts after the rows
of the buckets before it. Buckets are values of the data itself, so both
halves of the computation always agree on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one bucket when identity values are dense; a bucket is sorted by one task.
BLOCK = 100_000


def top_n(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[Column],
          n: int | None, rank_col: str = "rank", limit_col: Column | None = None,
          max_limit: int | None = None, buckets: Sequence[Column] = ()) -> DataFrame:
    """Adds ``rank_col`` (1-based position per partition key) and keeps the first ``n``.

    ``n=None`` ranks every row through ``buckets``, see :func:`rank_all`.
    ``limit_col`` gives a per-row limit (for example a per-tenant setting);
    ``max_limit`` is its literal upper bound, which keeps the partial limit
    before the shuffle.
    """
    if n is None and limit_col is None:
        return rank_all(df, partition_cols, order_cols, buckets, rank_col).withColumn(
            rank_col, F.col(rank_col).cast("int"))
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    bound = n if n is not None else max_limit
    if bound is not None:
        ranked = ranked.filter(F.col(rank_col) <= F.lit(bound))
    if limit_col is not None:
        ranked = ranked.filter(F.col(rank_col) <= limit_col)
    return ranked


def id_block(name: str, size: int = BLOCK) -> Column:
    """Bucket of an identity column: ``size`` consecutive values."""
    return F.floor(F.col(name) / F.lit(size))


def rank_all(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[Column],
             buckets: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Exact 1-based position of every row within its partition key, without a per-key task.

    ``buckets`` must not decrease along ``order_cols`` (NULLs first): the day
    before the time, a block of ids before the id. Together they should hold
    no more rows than one task can sort; counts per bucket are all that is
    summed per key. The order should be total (ties only between identical
    rows), so positions do not depend on the order in which rows arrive.
    """
    names = [f"_bucket{i}" for i in range(len(buckets))]
    tagged = df.withColumns(dict(zip(names, buckets, strict=True)))
    keys = [*partition_cols, *names]
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    earlier = Window.partitionBy(*partition_cols).orderBy(
        *[F.col(c).asc_nulls_first() for c in names]).rowsBetween(Window.unboundedPreceding, -1)
    starts = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(keys)],
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    same = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(keys)]
    ranked = tagged.withColumn("_within", F.row_number().over(within)).join(starts, same)
    return ranked.withColumn(rank_col, F.col("_start") + F.col("_within")).drop(
        *names, *[f"_k{i}" for i in range(len(keys))], "_start", "_within")
