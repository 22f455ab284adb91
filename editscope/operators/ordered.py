"""Order-dependent state carried along a sequence, without one task per sequence.

Several rules depend on earlier rows of the same file: a revision's title is
the last title above it, a revision owns the lines up to its closing tag, a
comment may be carried to a later revision.  A plain window partitioned by
file would put a whole file - possibly a third of the dump - into a single
task.  :func:`carry_forward` instead cuts each sequence into fixed-size
blocks of the ordering key:

1. one window per ``(sequence, block)`` computes the running value inside
   the block;
2. a per-block summary (one row per block) is aggregated from the same
   shuffled rows, so the input is read and shuffled once;
3. each block's incoming value - from all earlier blocks - is carried over
   the summary table, which is the same problem one level up: it is solved
   by the same blocked algorithm (``levels`` deep, chosen from the input's
   size), and only the top level uses a window over a whole sequence, on at
   most ``rows / block_size ** levels`` rows;
4. a join on ``(sequence, block)`` combines running and incoming values.

Work per task is bounded by the block size whatever the skew of the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16
# Enough for 2**80 bytes at the default block size; a small block size goes no deeper.
MAX_LEVELS = 4

_MODES = ("last", "last_before", "count", "sum_before")


@dataclass(frozen=True)
class Carry:
    """One carried value.

    ``mode`` is one of

    * ``"last"`` - last non-NULL value of ``expr`` up to and including the row;
    * ``"last_before"`` - last non-NULL value on a strictly earlier row;
    * ``"count"`` - number of non-NULL values of ``expr`` up to and including the row;
    * ``"sum_before"`` - sum of ``expr`` over strictly earlier rows (0 if none).
    """

    name: str
    expr: Column
    mode: str = "last"


def _is_last(mode: str) -> bool:
    return mode in ("last", "last_before")


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (file sizes for a scan; no job is run)."""
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimate.toString()) if hasattr(estimate, "toString") else int(estimate)


def auto_levels(df: DataFrame, block_size: int) -> int:
    """Levels needed so that no window holds more than ``block_size`` rows per sequence.

    Assumes at least one byte per row of the size estimate: with ``n``
    levels the top window sees at most ``bytes / block_size ** n`` rows of
    one sequence.
    """
    size = estimated_bytes(df)
    levels, reach = 1, block_size * block_size
    while size > reach and levels < MAX_LEVELS:
        levels, reach = levels + 1, reach * block_size
    return levels


def carry_forward(
    df: DataFrame,
    sequence_cols: list[str],
    order_col: str,
    carries: list[Carry],
    block_size: int = DEFAULT_BLOCK,
    block_col: str | None = None,
    levels: int | None = None,
    _depth: int = 0,
) -> DataFrame:
    """Add one column per :class:`Carry`, computed in ``order_col`` order within each sequence.

    ``order_col`` must be an integral column whose values are unique within a
    sequence (a line number, a position).  Blocks are ``order_col`` divided
    by ``block_size``, or the values of ``block_col`` when given (for example
    the input split a row was read from); rows are then ordered by block
    first and ``order_col`` second.  Rows with a NULL sequence key or block
    belong to no sequence and are dropped.  ``levels`` (default: from the input's size
    estimate, see :func:`auto_levels`) sets how many times block summaries
    are themselves carried blockwise before one window spans a sequence.
    """
    if levels is None:
        levels = auto_levels(df, block_size)
    for c in carries:
        if c.mode not in _MODES:
            raise ValueError(f"unknown carry mode {c.mode!r}")
    blk = f"_blk{_depth}"
    keys = [*sequence_cols, blk]
    tag = f"{_depth}_"
    src = {c.name: f"_src{tag}{c.name}" for c in carries}
    block = F.col(block_col) if block_col else F.floor(F.col(order_col) / F.lit(block_size))
    staged = df.withColumn(blk, block)
    staged = staged.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in keys]))
    for c in carries:
        staged = staged.withColumn(src[c.name], c.expr)

    w = Window.partitionBy(*keys).orderBy(order_col)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    inner, outgoing = {}, {}
    for c in carries:
        s = F.col(src[c.name])
        if _is_last(c.mode):
            inner[c.name] = F.last(s, ignorenulls=True).over(upto if c.mode == "last" else before)
            outgoing[c.name] = F.max_by(s, F.when(s.isNotNull(), F.col(order_col)))
        elif c.mode == "count":
            inner[c.name] = F.count(s).over(upto)
            outgoing[c.name] = F.count(s)
        else:
            inner[c.name] = F.coalesce(F.sum(s).over(before), F.lit(0))
            outgoing[c.name] = F.coalesce(F.sum(s), F.lit(0))
    # Window and summary read the same shuffled rows.  Generating the columns above
    # the exchange keeps Catalyst from pruning it differently for each, so that
    # Spark reads the input once and reuses the exchange.
    rest = [c for c in staged.columns if c not in keys]
    dealt = staged.repartition(*keys).select(*keys, F.inline(F.array(F.struct(*rest))))
    windowed = dealt.select(
        *df.columns,
        blk,
        *[v.alias(f"_in{tag}{k}") for k, v in inner.items()],
    )

    # What a block hands on: its last non-NULL value, its count or its sum.
    summary = dealt.groupBy(*keys).agg(*[v.alias(f"_out{tag}{k}") for k, v in outgoing.items()])
    # Incoming value of a block: last non-NULL outgoing value of the earlier
    # blocks, or the sum of their counts.
    lifted = [
        Carry(f"_cin{tag}{c.name}", F.col(f"_out{tag}{c.name}"), "last_before" if _is_last(c.mode) else "sum_before")
        for c in carries
    ]
    if levels > 1:
        carried = carry_forward(summary, sequence_cols, blk, lifted, block_size, None, levels - 1, _depth + 1)
    else:
        earlier = Window.partitionBy(*sequence_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
        carried = summary.select(
            *keys,
            *[
                (F.last(F.col(f"_out{tag}{c.name}"), ignorenulls=True).over(earlier) if _is_last(c.mode)
                 else F.coalesce(F.sum(F.col(f"_out{tag}{c.name}")).over(earlier), F.lit(0))).alias(f"_cin{tag}{c.name}")
                for c in carries
            ],
        )
    carried = carried.select(*keys, *[f"_cin{tag}{c.name}" for c in carries])

    joined = windowed.join(carried, keys, "left")
    outputs = []
    for c in carries:
        i, o = F.col(f"_in{tag}{c.name}"), F.col(f"_cin{tag}{c.name}")
        outputs.append((F.coalesce(i, o) if _is_last(c.mode) else i + F.coalesce(o, F.lit(0))).alias(c.name))
    drop = [blk, *[f"_{p}{tag}{c.name}" for p in ("in", "cin") for c in carries]]
    return joined.select("*", *outputs).drop(*drop)


def ordered_ids(df: DataFrame, order_cols: list[Column], name: str = "position") -> DataFrame:
    """Add a unique number that increases in ``order_cols`` order over the whole DataFrame.

    A range-partitioned sort orders the rows across tasks, and each task
    numbers its own, so the input is evaluated once and no step puts all rows
    in one task.  The numbers have gaps between tasks.
    """
    return df.orderBy(*order_cols).withColumn(name, F.monotonically_increasing_id())
