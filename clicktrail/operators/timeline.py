"""Ordered scans over each user's timeline that survive a very heavy user.

A plain ``Window.partitionBy("userid")`` puts all clicks of one user in one
task.  A crawler that holds a large share of all clicks would then make one
task as large as that share.  Instead the timeline of such a busy user is cut
into time slices (``chunk``, ``chunk_seconds`` wide) and every scan of it runs
in two levels:

1. a window per (user, chunk) computes the local result of each row;
2. a per-chunk summary (one row per user and chunk, partially aggregated
   before the shuffle) is scanned per user in chunk order to give each chunk
   its carry-in: the running total before it, the last value before it, the
   first value after it;
3. the summary is joined back on (user, chunk).  The clicks keep their
   (user, chunk) partitioning; only the small summary moves.

All other users stay whole, in one slice named ``WHOLE``.  They need no
summary, so their clicks move once for any number of scans in a row.

Looking ahead is ``lead`` without nulls, which reads on from where it was for
the row before: Spark computes a frame that ends at the last row anew for every
row.  All columns of a scan share one order, so its rows are sorted once.

The slice count of a user is bounded by the time span of the log divided by
``chunk_seconds``, so the second level stays small however many clicks a
user has.  The result equals a plain window over the whole user, which the
tests check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "chunk"

#: The slice of a user who isn't cut into slices.
WHOLE = -(2**63) + 1


def with_chunk(df: DataFrame, time_col: str, chunk_seconds: int) -> DataFrame:
    """Add ``chunk``, the time slice that spreads one user over many tasks."""
    return df.withColumn(CHUNK, F.floor(F.col(time_col) / F.lit(chunk_seconds)).cast("bigint"))


def chunk_of(df: DataFrame) -> list[str]:
    """``chunk``, if ``df`` has it."""
    return [CHUNK] if CHUNK in df.columns else []


def with_busy_chunk(df: DataFrame, user: str, time_col: str, chunk_seconds: int, whole_rows: int) -> DataFrame:
    """Add ``chunk`` as ``with_chunk`` does, but only for users with more than
    ``whole_rows`` rows; all others stay ``WHOLE``.

    There is at most one such user for every ``whole_rows`` rows, so their
    names are sent to every task.  Rows that have their ``chunk`` keep it.
    """
    if CHUNK in df.columns:
        return df
    busy = df.groupBy(F.col(user).alias("_busy")).agg(F.count(F.lit(1)).alias("_rows"))
    busy = busy.where(F.col("_rows") > whole_rows).select("_busy")
    sliced = with_chunk(df, time_col, chunk_seconds).join(F.broadcast(busy), F.col(user) == F.col("_busy"), "left")
    return sliced.withColumn(CHUNK, F.when(F.col("_busy").isNull(), F.lit(WHOLE)).otherwise(F.col(CHUNK))).drop("_busy")


def timeline_scan(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, tuple[Column, bool]] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    last_seen: Mapping[str, tuple[Column, bool]] | None = None,
    next_seen: Mapping[str, tuple[Column, bool]] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ordered-scan columns per group ``keys`` in ``order``.

    ``df`` must carry ``chunk`` (see ``with_chunk``), non-null and
    non-decreasing along ``order`` within each group.

    running    name -> (numeric expr, inclusive): running sum up to the row,
               with or without the row itself.
    previous   name -> expr: its value at the previous row (null at the first).
    following  name -> expr: its value at the next row (null at the last).
    last_seen  name -> (expr, inclusive): last non-null value before the row
               (or at it, when inclusive).
    next_seen  name -> (expr, inclusive): first non-null value after the row
               (or at it, when inclusive).
    totals     name -> numeric expr: its sum over the whole group.
    """
    running = dict(running or {})
    previous = dict(previous or {})
    following = dict(following or {})
    last_seen = dict(last_seen or {})
    next_seen = dict(next_seen or {})
    totals = dict(totals or {})

    part = [*keys, CHUNK]
    okey = F.struct(*[F.col(c) for c in order])

    # Every input expression gets a private name. The clicks move without
    # these columns, which are often copies of long URLs.
    inputs: dict[str, Column] = {}
    for i, (expr, _) in enumerate(running.values()):
        inputs[f"_run{i}"] = expr.cast("bigint")
    for i, expr in enumerate(previous.values()):
        inputs[f"_prv{i}"] = expr
    for i, expr in enumerate(following.values()):
        inputs[f"_fol{i}"] = expr
    for i, (expr, _) in enumerate(last_seen.values()):
        inputs[f"_lst{i}"] = expr
    for i, (expr, _) in enumerate(next_seen.values()):
        inputs[f"_nxt{i}"] = expr
    for i, expr in enumerate(totals.values()):
        inputs[f"_tot{i}"] = expr.cast("bigint")
    base = df.withColumns(inputs)

    # Level 2: one summary row per (group, chunk), then a scan per group.
    # What stays whole has nothing before or after it.
    aggs = []
    for i in range(len(running)):
        aggs.append(F.sum(f"_run{i}").alias(f"_run{i}_c"))
    for i in range(len(previous)):
        aggs.append(F.max_by(f"_prv{i}", okey).alias(f"_prv{i}_c"))
    for i in range(len(following)):
        aggs.append(F.min_by(f"_fol{i}", okey).alias(f"_fol{i}_c"))
    for i in range(len(last_seen)):
        c = F.col(f"_lst{i}")
        aggs.append(F.max_by(c, F.when(c.isNotNull(), okey)).alias(f"_lst{i}_c"))
    for i in range(len(next_seen)):
        c = F.col(f"_nxt{i}")
        aggs.append(F.min_by(c, F.when(c.isNotNull(), okey)).alias(f"_nxt{i}_c"))
    for i in range(len(totals)):
        aggs.append(F.sum(f"_tot{i}").alias(f"_tot{i}_c"))
    summary = base.where(F.col(CHUNK) != WHOLE).groupBy(*part).agg(*aggs)

    wc = Window.partitionBy(*keys).orderBy(CHUNK)
    before_c = wc.rowsBetween(Window.unboundedPreceding, -1)
    after_c = Window.partitionBy(*keys).orderBy(F.desc(CHUNK)).rowsBetween(Window.unboundedPreceding, -1)
    carry = []
    for i in range(len(running)):
        carry.append(F.coalesce(F.sum(f"_run{i}_c").over(before_c), F.lit(0)).alias(f"_run{i}_in"))
    for i in range(len(previous)):
        carry.append(F.lag(f"_prv{i}_c").over(wc).alias(f"_prv{i}_in"))
    for i in range(len(following)):
        carry.append(F.lead(f"_fol{i}_c").over(wc).alias(f"_fol{i}_in"))
    for i in range(len(last_seen)):
        carry.append(F.last(f"_lst{i}_c", ignorenulls=True).over(before_c).alias(f"_lst{i}_in"))
    for i in range(len(next_seen)):
        carry.append(F.last(f"_nxt{i}_c", ignorenulls=True).over(after_c).alias(f"_nxt{i}_in"))
    for i in range(len(totals)):
        carry.append(F.sum(f"_tot{i}_c").over(Window.partitionBy(*keys)).alias(f"_tot{i}_in"))
    context = summary.select(*part, *carry)

    # Level 1: the local window per (group, chunk), completed by the carry-in.
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ahead = f"(partition by {', '.join(f'`{c}`' for c in part)} order by {', '.join(f'`{c}`' for c in order)})"
    ordered = running or previous or following or last_seen or next_seen
    every = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing) if ordered else Window.partitionBy(*part)

    out = df.join(context, part, "left").withColumns(inputs)
    results: dict[str, Column] = {}
    for i, (name, (_, inclusive)) in enumerate(running.items()):
        local = F.sum(f"_run{i}").over(upto if inclusive else before)
        results[name] = F.coalesce(f"_run{i}_in", F.lit(0)) + F.coalesce(local, F.lit(0))
    for i, name in enumerate(previous):
        prior = F.lag(F.struct(F.col(f"_prv{i}").alias("v"))).over(w)
        results[name] = F.when(prior.isNull(), F.col(f"_prv{i}_in")).otherwise(prior["v"])
    for i, name in enumerate(following):
        nxt = F.lead(F.struct(F.col(f"_fol{i}").alias("v"))).over(w)
        results[name] = F.when(nxt.isNull(), F.col(f"_fol{i}_in")).otherwise(nxt["v"])
    for i, (name, (_, inclusive)) in enumerate(last_seen.items()):
        local = F.last(f"_lst{i}", ignorenulls=True).over(upto if inclusive else before)
        results[name] = F.coalesce(local, F.col(f"_lst{i}_in"))
    for i, (name, (_, inclusive)) in enumerate(next_seen.items()):
        local = F.expr(f"lead(_nxt{i}) ignore nulls over {ahead}")
        here = [F.col(f"_nxt{i}")] if inclusive else []
        results[name] = F.coalesce(*here, local, F.col(f"_nxt{i}_in"))
    for i, name in enumerate(totals):
        local = F.sum(f"_tot{i}").over(every)
        results[name] = F.when(F.col(CHUNK) == WHOLE, local).otherwise(F.col(f"_tot{i}_in"))
    out = out.withColumns(results)
    helpers = set(inputs) | {c for c in context.columns if c not in part}
    return out.drop(*[c for c in helpers if c not in results])


def attach_per_key(df: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join one row of ``per_key`` to every row of ``df`` sharing ``keys``.

    A plain join on the user would send all clicks of a heavy user to one
    task.  Here the per-key values first meet the (key, chunk) table, which
    has at most one row per time slice, and then the clicks on
    (key, chunk), which spreads a heavy user over its slices.  With
    ``how="left"`` rows without a per-key row keep nulls.
    """
    slices = df.select(*keys, CHUNK).distinct()
    context = slices.join(per_key, list(keys), how)
    return df.join(context, [*keys, CHUNK])
