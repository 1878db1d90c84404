"""Exact row ranks, deciles and running totals within groups, at any scale.

A window ``partitionBy(group).orderBy(score)`` sorts a whole group in one
task; when one model and dataset hold a third of a 100 TB table that task
never finishes.  Instead:

1. sort all rows globally by ``(group, order keys, random tie)`` -- Spark
   range-partitions the sort, so a large group is spread over many tasks and
   even a huge block of identical copies is split by the random tie;
2. number rows with ``monotonically_increasing_id``, whose upper bits are the
   partition index and lower bits the position inside the partition;
3. checkpoint that, so the sampled range bounds and the random ties are fixed
   for every later use and survive lost executors;
4. count rows per (partition, group) -- a table of at most
   ``partitions + groups`` rows -- and prefix-sum it into offsets;
5. join the offsets back (broadcast after a size check) and add the position
   inside the partition.

Copies of a row are interchangeable, so the random tie never changes a
result; it only keeps tasks balanced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tabmodel.functions.columns import col, quote
from tabmodel.session import materialize

_POS = "__pos"
_PID = "__pid"
_TIE = "__tie"
_LOCAL_BITS = 33
# Largest offsets table that is broadcast; beyond it the join shuffles.
BROADCAST_ROWS = 200_000


def _pid() -> Column:
    return F.shiftrightunsigned(F.col(_POS), _LOCAL_BITS)


def _local() -> Column:
    return F.col(_POS).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it; the count is the size proof."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def small_or_distributed(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A broadcastable copy of a small table, or ``df`` itself if it is large.

    One job fetches at most ``max_rows + 1`` rows; when the table fits, the
    fetched rows become a broadcast local table, so the size is proved and
    the table is not computed again; otherwise the join stays distributed.
    """
    head = df.limit(max_rows + 1).collect()
    if len(head) <= max_rows:
        spark = df.sparkSession
        return F.broadcast(spark.createDataFrame(head, df.schema))
    return df


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` that matches nulls to nulls; keeps left's keys."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [col(k).eqNullSafe(F.col(f"`__r_{k}`")) for k in keys]
    joined = left.join(renamed, on=cond, how=how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def _sorted_positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                      split_ties: bool, seed: int) -> DataFrame:
    keys = [col(g).asc_nulls_first() for g in group_cols] + list(order)
    if split_ties:
        df = df.withColumn(_TIE, F.rand(seed))
        keys.append(F.col(_TIE))
    ordered = df.orderBy(*keys).withColumn(_POS, F.monotonically_increasing_id())
    return materialize(ordered)


def _offsets(ordered: DataFrame, group_cols: Sequence[str],
             sums: dict[str, Column] | None = None) -> DataFrame:
    """Per (partition, group): rows before it in the group and group totals."""
    sums = sums or {}
    aggs = [F.count(F.lit(1)).alias("__n"), F.min(_local()).alias("__first")]
    aggs += [expr.alias(f"__s_{name}") for name, expr in sums.items()]
    blocks = ordered.groupBy(_pid().alias(_PID), *[col(g) for g in group_cols]).agg(*aggs)
    in_group = Window.partitionBy(*[col(g) for g in group_cols])
    before = in_group.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.col(_PID), *[col(g) for g in group_cols], F.col("__first"),
            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
            F.sum("__n").over(in_group).alias("__group_rows")]
    for name in sums:
        s = F.col(f"__s_{name}")
        cols.append(F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"__before_{name}"))
        cols.append(F.sum(s).over(in_group).alias(f"__total_{name}"))
    return blocks.select(*cols)


def rank_rows(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
              rank_col: str = "rank", group_rows_col: str = "group_rows",
              split_ties: bool = True, seed: int = 17) -> DataFrame:
    """Number rows 1..n within each group in ``order``; add the group size n.

    ``order`` must make the order total up to interchangeable copies; equal
    keys are numbered in an arbitrary but fixed order.  Every column of
    ``df`` is sorted and checkpointed, so callers pass only what they need.
    """
    ordered = _sorted_positions(df, group_cols, order, split_ties, seed)
    offsets = small_or_distributed(_offsets(ordered, group_cols))
    joined = null_safe_join(ordered.withColumn(_PID, _pid()), offsets, [_PID, *group_cols])
    ranked = joined.withColumn(
        rank_col, F.col("__offset") + (_local() - F.col("__first")) + F.lit(1)
    ).withColumnRenamed("__group_rows", group_rows_col)
    return ranked.drop(_POS, _PID, _TIE, "__first", "__offset")


def running_totals(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                   values: dict[str, Column], split_ties: bool = False,
                   seed: int = 17) -> DataFrame:
    """Inclusive running sums of ``values`` within groups, in ``order``.

    Adds ``cum_<name>`` and ``total_<name>`` for each value and the group
    size ``group_rows``.  Inside a partition the running sum is a window over
    (partition, group), which holds a bounded slice of the sorted data.
    """
    staged = df
    for name, expr in values.items():
        staged = staged.withColumn(f"__v_{name}", expr)
    ordered = _sorted_positions(staged, group_cols, order, split_ties, seed)
    sums = {name: F.sum(F.col(f"__v_{name}")) for name in values}
    offsets = small_or_distributed(_offsets(ordered, group_cols, sums))
    joined = null_safe_join(ordered.withColumn(_PID, _pid()), offsets, [_PID, *group_cols])
    local = Window.partitionBy(F.col(_PID), *[col(g) for g in group_cols]).orderBy(_POS)
    local = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined
    for name in values:
        out = out.withColumn(
            f"cum_{name}", F.col(f"__before_{name}") + F.sum(F.col(f"__v_{name}")).over(local)
        ).withColumnRenamed(f"__total_{name}", f"total_{name}")
    out = out.withColumnRenamed("__group_rows", "group_rows")
    drop = [_POS, _PID, _TIE, "__first", "__offset"]
    drop += [f"__v_{n}" for n in values] + [f"__before_{n}" for n in values]
    return out.drop(*drop)


def equal_count_decile(rank_col: str = "rank", rows_col: str = "group_rows",
                       buckets: int = 10) -> Column:
    """Equal-count bucket of a 1-based rank, as ``ntile(buckets)`` numbers it.

    With q = n div k and m = n mod k, the first m buckets hold q + 1 rows and
    the rest q; a group smaller than k uses buckets 1..n.  Integer ``div``
    keeps the arithmetic exact at any row count.
    """
    r, n, k = quote(rank_col), quote(rows_col), int(buckets)
    q = f"({n} div {k})"
    m = f"({n} - {q} * {k})"
    big = f"({m} * ({q} + 1))"
    return F.expr(
        f"CAST(CASE WHEN {r} <= {big} THEN ({r} - 1) div ({q} + 1) + 1 "
        f"ELSE {m} + ({r} - 1 - {big}) div greatest({q}, 1) + 1 END AS INT)"
    )


def quantile_decile(rank_col: str = "rank", rows_col: str = "group_rows") -> Column:
    """Decile by quantile cut of an ascending rank, labelled 10 (low) to 1 (high).

    ``11 - max(1, ceil(10 (r - 1) / (n - 1)))`` in integer arithmetic; a
    group of one row gets decile 1.
    """
    r, n = quote(rank_col), quote(rows_col)
    den = f"greatest({n} - 1, 1)"
    ceil = f"((10 * ({r} - 1) + {den} - 1) div {den})"
    return F.expr(f"CAST(CASE WHEN {n} <= 1 THEN 1 ELSE 11 - greatest(1, {ceil}) END AS INT)")


def rank_by_score(scored: DataFrame, group_cols: Sequence[str] = ("model_type", "dataset"),
                  score_col: str = "score", key_col: str | None = "obs_id",
                  descending: bool = True) -> DataFrame:
    """Rank rows of each group by score, ties by ascending key.

    Adds ``rank`` (1..n, no gaps) and ``group_rows``.  Without a key, ties are
    broken by a hash of all columns, so the order does not follow the
    input's partitioning.
    """
    s = col(score_col)
    order = [s.desc_nulls_last() if descending else s.asc_nulls_first()]
    if key_col is not None:
        order.append(col(key_col).asc_nulls_first())
    else:
        order.append(F.xxhash64(*[col(c) for c in scored.columns]))
    return rank_rows(scored, list(group_cols), order)


def assign_deciles(scored: DataFrame, group_cols: Sequence[str] = ("model_type", "dataset"),
                   score_col: str = "score", key_col: str | None = "obs_id",
                   decile_col: str = "decile") -> DataFrame:
    """Ten equal-count deciles by descending score; decile 1 holds the top."""
    ranked = rank_by_score(scored, group_cols, score_col, key_col, descending=True)
    return ranked.withColumn(decile_col, equal_count_decile("rank", "group_rows"))


def quantile_deciles(scored: DataFrame, group_cols: Sequence[str] = ("model_type", "dataset"),
                     score_col: str = "score", key_col: str | None = "obs_id",
                     decile_col: str = "decile") -> DataFrame:
    """Quantile-cut deciles of the ascending rank, 1 = highest scores."""
    ranked = rank_by_score(scored, group_cols, score_col, key_col, descending=False)
    return ranked.withColumn(decile_col, quantile_decile("rank", "group_rows"))
