"""Exact ranks and running totals over a whole table, without a single-partition window.

``Window.orderBy`` with no ``partitionBy`` moves every row into one task. The operators here keep the
result exact while spreading the work:

1. Bucket the rows by range of the sort key. Boundaries come from ``approxQuantile`` and are frozen as
   literals (a ``Bucketizer``); they only affect balance, never the result, because a bucket is a
   contiguous range of the order and equal keys always share a bucket.
2. Aggregate totals per bucket (a table of at most a few thousand rows) and turn them into offsets.
3. Join the offsets back and finish with a window partitioned by bucket.

For a rank over ``(primary, tiebreak)`` a primary value may be hot (one second holding a large share of
rows). The rows are therefore grouped by ``(primary, sub_range)``, where ``sub_range`` is an
order-preserving range of the tiebreak cut by that hot value's own quantiles, so a hot primary value is
spread over many tasks even when all its tiebreaks are adjacent.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import write_once

MAX_BUCKETS = 4096
# Largest number of (primary, tiebreak) keys :func:`keys_at_ranks` brings to the driver per call.
BAND_LIMIT = 500_000
SKETCH_ERROR = 1e-4
# A primary value with more rows than this is numbered over sub-ranges of its own tiebreak values.
HOT_ROWS = 1_000_000
MAX_HOT_VALUES = 1024
HOT_SUB_RANGES = 1024


def bucket_count(df: DataFrame, per_partition: int = 4) -> int:
    """Number of range buckets: a few per shuffle partition, capped so split arrays stay small."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2, min(MAX_BUCKETS, parts * per_partition))


def range_splits(df: DataFrame, cols: list[str], buckets: list[int]) -> list[list[float]]:
    """Sorted, distinct bucket boundaries per column from approximate quantiles, padded with infinities.

    All columns are sketched in one pass over ``df``.
    """
    most = max(buckets)
    probs = [i / most for i in range(1, most)]
    staged = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    cuts = staged.approxQuantile(cols, probs, 1.0 / (4 * most)) if probs else [[] for _ in cols]
    result = []
    for col_cuts, b in zip(cuts, buckets):
        step = max(1, most // b)
        chosen = col_cuts[step - 1::step] if col_cuts else []
        inner = sorted({float(c) for c in chosen if c is not None})
        result.append([float("-inf")] + inner + [float("inf")])
    return result


def add_range_bucket(df: DataFrame, col: str, splits: list[float], out: str) -> DataFrame:
    """Order-preserving bucket index of ``col`` (JVM-side binary search over frozen splits)."""
    tmp = f"__{out}_src"
    staged = df.withColumn(tmp, F.col(col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(staged)
    return bucketed.drop(tmp).withColumn(out, F.col(out).cast("int"))


def positions(df: DataFrame, primary: str, tiebreak: str, out: str = "position",
              descending: bool = False, hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """0-based position of every row in the order ``(primary, tiebreak)``; the pair must be unique.

    ``descending`` orders both columns from the largest down. ``primary`` must be numeric and non-null;
    ``tiebreak`` must be a non-null long.

    A primary value holding more than ``hot_rows`` rows is hot. Each of the ``MAX_HOT_VALUES`` largest hot
    values is cut into ``HOT_SUB_RANGES`` ranges of its own tiebreak quantiles, so its rows are numbered
    by many tasks however its tiebreaks cluster. The cut table has a proven bound (at most
    ``MAX_HOT_VALUES`` rows of ``HOT_SUB_RANGES`` doubles) and is broadcast; any hot value beyond the
    largest ``MAX_HOT_VALUES`` holds at most 1/``MAX_HOT_VALUES`` of all rows. ``hot_rows=None`` states
    that primary values are unique (e.g. the tiebreak itself) and skips the search for hot values.
    """
    sign = -1 if descending else 1
    base = df.withColumn("__p", F.col(primary) * sign).withColumn("__t", F.col(tiebreak) * sign)
    (p_splits,) = range_splits(base, ["__p"], [bucket_count(df)])

    if hot_rows is None:
        with_sub = base.withColumn("__s", F.lit(0))
    else:
        counts = base.groupBy("__p").agg(F.count(F.lit(1)).alias("__c"))
        hot = (counts.where(F.col("__c") > F.lit(int(hot_rows))).orderBy(F.col("__c").desc(), "__p")
               .limit(MAX_HOT_VALUES))
        probs = [i / HOT_SUB_RANGES for i in range(1, HOT_SUB_RANGES)]
        cuts = (base.join(F.broadcast(hot.select("__p")), "__p", "left_semi").groupBy("__p")
                .agg(F.percentile_approx("__t", probs, 4 * HOT_SUB_RANGES).alias("__cuts")))
        # Order-preserving sub-range of the row within its primary value: the number of cuts at or below it.
        sub = F.coalesce(F.size(F.filter("__cuts", lambda c: c <= F.col("__t"))), F.lit(0))
        with_sub = base.join(F.broadcast(cuts), "__p", "left").withColumn("__s", sub).drop("__cuts")

    # One row per (primary value, sub-range): a hot value is spread over its sub-ranges.
    cells = with_sub.groupBy("__p", "__s").agg(F.count(F.lit(1)).alias("__n"))
    cells = running_sum(cells, ["__p", "__s"], "__n", "__before", inclusive=False, splits=p_splits)

    joined = with_sub.join(cells.select("__p", "__s", "__before"), ["__p", "__s"], "inner")
    w = Window.partitionBy("__p", "__s").orderBy("__t")
    return joined.withColumn(out, (F.col("__before") + F.row_number().over(w) - 1).cast("long")).drop(
        "__p", "__t", "__s", "__before")


def numbered(df: DataFrame, by: list[str], order: list[Column], out: str = "position") -> DataFrame:
    """0-based position of every row within its ``by`` group, ordered by columns of any type; ties in no fixed order.

    The rows are dealt by ranges of the whole order and written, which fixes the ranges. Each range is numbered on its own
    and starts where the ones before it end, so a group of any size is spread over many tasks.
    """
    ranged = write_once(df.repartitionByRange(*by, *order).withColumn("__range", F.spark_partition_id()), "numbered")
    before = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*by, "__range").agg(F.count(F.lit(1)).alias("__n")).select(
        *by, "__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy("__range", *by).orderBy(*order)
    return ranged.withColumn(out, F.row_number().over(inside) - 1).join(starts, [*by, "__range"]).withColumn(
        out, F.col("__start") + F.col(out)).select(*df.columns, out)


def running_sum(df: DataFrame, order: list[str], value, out, by: list[str] | None = None,
                inclusive: bool = True, splits: list[float] | None = None, tied: str | None = None,
                whole: str | None = None) -> DataFrame:
    """Running totals of ``value`` within each ``by`` group in ascending ``order``, exact and distributed.

    ``value`` and ``out`` may be one column name or equally long lists. Rows tied on ``order`` are summed
    in an unspecified order among themselves. The first order column is range-bucketed over the whole
    frame, so a hot ``by`` group is spread over many ``(group, bucket)`` tasks; bucket totals become offsets
    through a window over the small (group, bucket) table. ``splits`` may be given when boundaries for the
    first order column are already known.

    With ``tied``, rows tied on ``order`` all get the total up to and with the last of them, and this column the sum over them
    alone. ``whole`` names a column for the sum over the whole group. Both belong to the first ``value``.
    """
    return running_agg(df, order, value, out, by, inclusive, splits, "sum", tied, whole)


def running_max(df: DataFrame, order: list[str], value, out, by: list[str] | None = None,
                inclusive: bool = True, splits: list[float] | None = None) -> DataFrame:
    """Running maximum, with the same distribution as :func:`running_sum`; null before the first value."""
    return running_agg(df, order, value, out, by, inclusive, splits, "max")


def running_agg(df: DataFrame, order: list[str], value, out, by, inclusive, splits, fn: str, tied: str | None = None,
                whole: str | None = None) -> DataFrame:
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    agg = {"sum": F.sum, "max": F.max}[fn]
    by = list(by or [])
    lead = order[0]
    if splits is None:
        splits = range_splits(df, [lead], [bucket_count(df)])[0]
    staged = add_range_bucket(df, lead, splits, "__b")
    totals = staged.groupBy(*by, "__b").agg(*[agg(v).alias(f"__bt{i}") for i, v in enumerate(values)])
    w_tot = (Window.partitionBy(*by).orderBy("__b") if by else Window.orderBy("__b")).rowsBetween(
        Window.unboundedPreceding, -1)
    # The totals table has one row per (group, bucket); a group has at most the capped bucket count.
    in_all = [agg("__bt0").over(Window.partitionBy(*by)).alias(whole)] if whole else []
    offsets = totals.select(*by, "__b", *in_all, *[agg(f"__bt{i}").over(w_tot).alias(f"__off{i}")
                                                   for i in range(len(values))])
    inside = Window.partitionBy(*by, "__b").orderBy(*order)
    frame = (inside.rangeBetween(Window.unboundedPreceding, Window.currentRow) if tied else
             inside.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    running = {f"__run{i}": agg(v).over(frame) for i, v in enumerate(values)}
    if tied:
        running[tied] = F.coalesce(agg(values[0]).over(inside.rangeBetween(Window.currentRow, Window.currentRow)), F.lit(0))
    # The offsets are joined last, so that the rows are sorted once and without them.
    staged = staged.withColumns(running).join(offsets, [*by, "__b"], "inner")
    if fn == "sum":
        combined = {o: F.coalesce(f"__off{i}", F.lit(0)) + F.coalesce(f"__run{i}", F.lit(0)) for i, o in enumerate(outs)}
    else:
        combined = {o: F.greatest(f"__off{i}", f"__run{i}") for i, o in enumerate(outs)}
    return staged.withColumns(combined).drop("__b", *[f"__{x}{i}" for x in ("off", "run") for i in range(len(values))])


_FOUND_KEYS: dict = {}


def keys_at_ranks(keys: DataFrame, primary: str, tiebreak: str, fractions: list[float],
                  rank_fn=None) -> tuple[int, list]:
    """Exact selection: the ``(primary, tiebreak)`` key at 0-based rank ``floor(n * f)`` for each fraction.

    ``rank_fn(n)`` may give other target ranks (one per fraction, near ``n * f``), e.g. rounded ones.

    Returns ``(n, [key or None, ...])``; a key is None when its rank is ``n`` or more (every row lies before
    it). Three passes over the narrow key frame, none of which routes rows through one task:

    1. a quantile sketch of ``primary`` brackets each target rank by a value band ``[lo, hi]``;
    2. one aggregate counts the rows below and inside each band, which proves whether the band holds the
       target rank and how many keys it has;
    3. when every band is proven small (at most ``BAND_LIMIT`` keys), only the band keys are fetched and the
       target is picked from them. Otherwise the distributed :func:`positions` rank is used.

    Without ``rank_fn`` the keys are remembered for the session. A later call only counts the rows before each of them, in one
    pass: that proves that they are still right, whatever has happened to the input.
    """
    if rank_fn is not None:
        return _select(keys, primary, tiebreak, fractions, rank_fn)
    asked = (keys.sparkSession.sparkContext.applicationId, keys.semanticHash(), primary, tiebreak, tuple(fractions))
    if asked in _FOUND_KEYS:
        n = _rows_if_right(keys, primary, tiebreak, fractions, _FOUND_KEYS[asked])
        if n is not None:
            return n, _FOUND_KEYS[asked]
    n, _FOUND_KEYS[asked] = _select(keys, primary, tiebreak, fractions, None)
    return n, _FOUND_KEYS[asked]


def _rows_if_right(keys: DataFrame, primary: str, tiebreak: str, fractions: list[float], found: list) -> int | None:
    """The number of rows if each found key has its rank among them, else None."""
    p, t = F.col(primary), F.col(tiebreak)
    counts = [F.count(F.lit(1))]
    for key in found:
        at, after = key or (None, None)
        counts += [F.count_if((p < at) | ((p == at) & (t < after))), F.count_if((p == at) & (t == after))]
    n, *rest = keys.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)]).first()
    ranks = [math.floor(n * f) for f in fractions]
    right = [before == rank and here == 1 if key else rank >= n for key, rank, before, here in zip(found, ranks, rest[::2], rest[1::2])]
    return n if all(right) else None


def _select(keys: DataFrame, primary: str, tiebreak: str, fractions: list[float], rank_fn) -> tuple[int, list]:
    eps = SKETCH_ERROR
    probs = []
    for f in fractions:
        probs += [max(0.0, f - 3 * eps), min(1.0, f + 3 * eps)]
    staged = keys.select(F.col(primary).alias("__p"), F.col(tiebreak).alias("__t"))
    sketch = staged.select(F.col("__p").cast("double").alias("__pd")).approxQuantile("__pd", probs, eps)
    if not sketch:
        return 0, [None for _ in fractions]
    bands = [(sketch[2 * i], sketch[2 * i + 1]) for i in range(len(fractions))]
    pd_ = F.col("__p").cast("double")
    stats = staged.agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(pd_ < F.lit(lo)).alias(f"below{i}") for i, (lo, _) in enumerate(bands)], *[
        F.count_if(pd_ <= F.lit(hi)).alias(f"upto{i}") for i, (_, hi) in enumerate(bands)]).first()
    n = int(stats["n"])
    targets = rank_fn(n) if rank_fn else [int(math.floor(n * f)) for f in fractions]
    proven, band_total = True, 0
    for i, k in enumerate(targets):
        if k >= n:
            continue
        below, upto = int(stats[f"below{i}"]), int(stats[f"upto{i}"])
        proven &= below <= k < upto
        band_total += upto - below
    if not proven or band_total > BAND_LIMIT:
        return n, _keys_by_positions(keys, primary, tiebreak, targets, n)
    wanted = [i for i, k in enumerate(targets) if k < n]
    if not wanted:
        return n, [None for _ in fractions]
    in_band = None
    for i in wanted:
        lo, hi = bands[i]
        cond = (pd_ >= F.lit(lo)) & (pd_ <= F.lit(hi))
        in_band = cond if in_band is None else (in_band | cond)
    rows = staged.where(in_band).collect()
    result = []
    for i, k in enumerate(targets):
        if k >= n:
            result.append(None)
            continue
        lo, hi = bands[i]
        band = sorted((r["__p"], r["__t"]) for r in rows if lo <= float(r["__p"]) <= hi)
        result.append(band[k - int(stats[f"below{i}"])])
    return n, result


def _keys_by_positions(keys: DataFrame, primary: str, tiebreak: str, targets: list[int], n: int) -> list:
    wanted = sorted({k for k in targets if k < n})
    if not wanted:
        return [None for _ in targets]
    ranked = positions(keys.select(primary, tiebreak), primary, tiebreak, out="__pos")
    found = {r["__pos"]: (r[primary], r[tiebreak])
             for r in ranked.where(F.col("__pos").isin(*wanted)).collect()}
    return [found.get(k) if k < n else None for k in targets]
