"""Column profiles: null counts, label correlation, rates per level, histograms and exact quantiles.

Wide profiles are one aggregate with one expression per column, unpivoted afterwards, so a table with
hundreds of columns costs one scan. Every aggregate has a partial (map-side) step, so hot levels or classes
never gather rows in one task.

Exact quantiles (linear interpolation at 0-based position ``p * (n - 1)``, as NumPy and pandas compute them)
use selection rather than Spark's ``percentile``, which keeps every distinct value of a group in memory:

1. ``percentile_approx`` per group brackets each target rank by a value band;
2. one aggregate counts, per group and band, the values below and inside the band, proving that the band
   holds the target ranks and how many values it has;
3. only the band values, aggregated to (value, count), are fetched - after checking their number - and the
   two order statistics around ``p * (n - 1)`` are interpolated.

When a band cannot be proven or is too large to fetch (at scale every band holds a fixed share of the
rows), the order statistics come from :func:`select_ranks`, a few distributed passes that narrow each band
by value bins until it is one value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SKETCH_ACCURACY = 10_000
BAND_LIMIT = 500_000
MAX_QUANTILE_GROUPS = 100_000
# Band refinement: bins per open band and pass, and a bound on passes (doubles converge in far fewer).
REFINE_BINS = 1024
MAX_REFINE_PASSES = 64


def unpivot_struct(df: DataFrame, keep: list[str], items: dict[str, Column], name: str = "column",
                   value: str = "value") -> DataFrame:
    """Long rows ``keep..., name, value`` from one struct per item (all values must share a type)."""
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(k).alias(name), v.alias(value)) for k, v in items.items()])).alias("__kv")).select(
        *keep, f"__kv.{name}", f"__kv.{value}")


def null_counts(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Per group and column: ``null_count`` and ``rows``, from one wide aggregate."""
    by = list(by or [])
    wide = df.groupBy(*by).agg(F.count(F.lit(1)).alias("__rows"),
                               *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    long = unpivot_struct(wide, [*by, "__rows"], {c: F.col(f"__n{i}") for i, c in enumerate(cols)},
                          value="null_count")
    return long.withColumnRenamed("__rows", "rows")


def label_correlation(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """Pearson r of each column with the label over the column's non-null rows.

    Uses the co-moment aggregates ``regr_sxy``, ``regr_sxx`` and ``regr_syy`` (pairs with both values
    present); r is null when either side is constant or fewer than 2 rows remain. ``corr`` is avoided because
    it raises on a constant column under ANSI mode.
    """
    y = F.col(label).cast("double")
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.regr_count(y, x).alias(f"__c{i}"), F.regr_sxy(y, x).alias(f"__sxy{i}"),
                 F.regr_sxx(y, x).alias(f"__sxx{i}"), F.regr_syy(y, x).alias(f"__syy{i}")]
    wide = df.agg(*aggs)
    items = {c: F.struct(F.col(f"__c{i}").alias("n"), F.col(f"__sxy{i}").alias("sxy"),
                         F.col(f"__sxx{i}").alias("sxx"), F.col(f"__syy{i}").alias("syy"))
             for i, c in enumerate(cols)}
    long = unpivot_struct(wide, [], items, value="m")
    r = F.when((F.col("m.n") >= 2) & (F.col("m.sxx") > 0) & (F.col("m.syy") > 0),
               F.col("m.sxy") / F.sqrt(F.col("m.sxx") * F.col("m.syy")))
    return long.select("column", r.alias("r"), F.col("m.n").cast("long").alias("rows"))


def level_rates(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """Per (column, non-null level as stored): negatives, positives, rows and rate of the label."""
    long = unpivot_struct(df, [label], {c: F.col(c).cast("string") for c in cols}, value="level")
    return long.where(F.col("level").isNotNull()).groupBy("column", "level").agg(
        F.count_if(F.col(label) == 0).alias("negatives"), F.count_if(F.col(label) == 1).alias("positives"),
        F.count(F.lit(1)).alias("rows"), F.avg(F.col(label).cast("double")).alias("rate"))


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of ``x`` among ``bins`` equal bins on [lo, hi], edges ``lo + i * (hi - lo) / bins``;
    each bin closed on the left, the last also on the right. Null outside [lo, hi].

    The first guess ``floor((x - lo) / width)`` is corrected against the actual edges, so a value that
    floating point puts on the wrong side of an edge lands where the edge comparison says.
    """
    step = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.greatest(F.floor(F.try_divide(x - lo, step)), F.lit(0)), F.lit(bins - 1))
    lower_edge = lo + guess * step
    upper_edge = F.when(guess == bins - 1, hi).otherwise(lo + (guess + 1) * step)
    fixed = (F.when(x < lower_edge, guess - 1)
             .when((x >= upper_edge) & (guess != bins - 1), guess + 1)
             .otherwise(guess))
    inside = (x >= lo) & (x <= hi)
    return F.when(inside, (F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)) + 1).cast("long"))


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation in the form NumPy uses (stable near both ends)."""
    d = b - a
    return b - d * (1.0 - t) if t >= 0.5 else a + d * t


def _with_bands(base: DataFrame, by: list[str], rows: list[tuple], schema: T.StructType) -> DataFrame:
    """Each row of ``base`` paired with every band of its group (``rows`` hold the group columns first).

    With groups this is an equi-join on the group columns with the broadcast band table (bounded by the
    groups times the bands per group); without groups the few bands are exploded from literals.
    """
    if by:
        return base.join(F.broadcast(base.sparkSession.createDataFrame(rows, schema)), by, "inner")
    fields = schema.fields
    bands = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, fields)]) for r in rows]
    return base.withColumn("__band", F.explode(F.array(*bands))).select(
        *base.columns, *[F.col("__band").getField(f.name).alias(f.name) for f in fields])


def select_ranks(base: DataFrame, by: list[str], by_fields: list, targets: dict) -> dict:
    """Exact order statistics of ``__v`` per group by distributed band refinement.

    ``targets`` maps ``(group key, rank)`` to a starting band ``(lo, hi, below)``: ``below`` values of the
    group lie under ``lo`` and the 0-based ``rank`` falls in ``[lo, hi]``. Each pass splits every open band
    into equal-width value bins and counts rows, minimum and maximum per bin in one aggregate (a broadcast
    band table, a map-side partial step, at most ``BAND_LIMIT`` result rows). The bin holding the rank
    becomes the new band, tightened to its actual minimum and maximum, so the value range shrinks at least
    by the bin count per pass until the band is one value - which is the answer, however many rows hold it.
    Returns ``{(group key, rank): value}``.
    """
    band_schema = T.StructType(by_fields + [T.StructField("__tid", T.IntegerType()),
                                            T.StructField("__lo", T.DoubleType()),
                                            T.StructField("__hi", T.DoubleType())])
    keys = list(targets)
    state = {i: targets[t] for i, t in enumerate(keys)}
    done: dict = {}
    for _ in range(MAX_REFINE_PASSES):
        open_ids = []
        for i, (lo, hi, below) in state.items():
            if lo == hi:
                done[keys[i]] = lo
            else:
                open_ids.append(i)
        state = {i: state[i] for i in open_ids}
        if not state:
            return done
        bins = max(2, min(REFINE_BINS, BAND_LIMIT // len(state)))
        joined = _with_bands(base, by, [keys[i][0] + (i, lo, hi) for i, (lo, hi, _) in state.items()], band_schema)
        inside = joined.where((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi")))
        # Halves keep the width finite for any pair of doubles; the index is monotone in the value.
        frac = (F.col("__v") / 2 - F.col("__lo") / 2) / (F.col("__hi") / 2 - F.col("__lo") / 2)
        idx = F.least(F.floor(frac * bins), F.lit(bins - 1))
        counted = inside.groupBy("__tid", idx.alias("__bin")).agg(
            F.count(F.lit(1)).alias("__c"), F.min("__v").alias("__bmin"), F.max("__v").alias("__bmax")).collect()
        per: dict = {}
        for r in counted:
            per.setdefault(int(r["__tid"]), []).append((int(r["__bin"]), int(r["__c"]), r["__bmin"], r["__bmax"]))
        for i, (lo, hi, below) in list(state.items()):
            rank, seen = keys[i][1], below
            for _, c, bmin, bmax in sorted(per.get(i, [])):
                if rank < seen + c:
                    state[i] = (float(bmin), float(bmax), seen)
                    break
                seen += c
            else:
                raise AssertionError("rank outside its band")
    raise RuntimeError("band refinement did not converge")


def exact_quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None) -> DataFrame:
    """Per group and p: the linearly interpolated quantile of the non-null values at position p * (n - 1).

    Returns ``by..., p, quantile``. Groups with no non-null values are absent.
    """
    by = list(by or [])
    spark = df.sparkSession
    base = df.select(*by, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    eps = 3.0 / SKETCH_ACCURACY
    brackets = []
    for p in probs:
        brackets += [max(0.0, p - eps), min(1.0, p + eps)]
    sketch = base.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"), F.min("__v").alias("__min"),
                                   F.max("__v").alias("__max"),
                                   F.percentile_approx("__v", brackets, SKETCH_ACCURACY).alias("__q"))
    groups = sketch.limit(MAX_QUANTILE_GROUPS + 1).collect()
    if len(groups) > MAX_QUANTILE_GROUPS:
        raise ValueError(f"more than {MAX_QUANTILE_GROUPS} groups for exact quantiles")
    by_fields = [f for f in base.schema.fields if f.name in by]
    band_rows = []
    for g in groups:
        for j in range(len(probs)):
            band_rows.append(tuple(g[b] for b in by) + (j, float(g["__q"][2 * j]), float(g["__q"][2 * j + 1])))
    band_schema = T.StructType(by_fields + [T.StructField("__j", T.IntegerType()),
                                            T.StructField("__lo", T.DoubleType()),
                                            T.StructField("__hi", T.DoubleType())])
    if not band_rows:
        return spark.createDataFrame([], T.StructType(by_fields + [T.StructField("p", T.DoubleType()),
                                                                  T.StructField("quantile", T.DoubleType())]))
    # The band table has (groups x probabilities) rows, bounded above.
    joined = _with_bands(base, by, band_rows, band_schema)
    stats = joined.groupBy(*by, "__j").agg(F.count_if(F.col("__v") < F.col("__lo")).alias("__below"),
                                           F.count_if(F.col("__v") <= F.col("__hi")).alias("__upto")).collect()

    def key(r) -> tuple:
        return tuple(r[b] for b in by)

    n_of = {key(g): int(g["__n"]) for g in groups}
    info, proven, band_total = {}, True, 0
    for r in stats:
        k, j = key(r), int(r["__j"])
        n = n_of[k]
        pos = probs[j] * (n - 1)
        lo_rank, hi_rank = math.floor(pos), math.ceil(pos)
        below, upto = int(r["__below"]), int(r["__upto"])
        proven &= below <= lo_rank and hi_rank < upto
        band_total += upto - below
        info[(k, j)] = (below, pos, lo_rank, hi_rank)
    if not proven or band_total > BAND_LIMIT:
        targets = {}
        for g in groups:
            k, n = key(g), int(g["__n"])
            for j, p in enumerate(probs):
                pos = p * (n - 1)
                for rank in {math.floor(pos), math.ceil(pos)}:
                    targets[(k, rank)] = (float(g["__min"]), float(g["__max"]), 0)
        found = select_ranks(base, by, by_fields, targets)
        out = []
        for g in groups:
            k, n = key(g), int(g["__n"])
            for p in probs:
                pos = p * (n - 1)
                a, b = found[(k, math.floor(pos))], found[(k, math.ceil(pos))]
                out.append(k + (float(p), _lerp(a, b, pos - math.floor(pos))))
        schema = T.StructType(by_fields + [T.StructField("p", T.DoubleType()),
                                           T.StructField("quantile", T.DoubleType())])
        return spark.createDataFrame(out, schema)
    in_band = joined.where((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi")))
    counted = in_band.groupBy(*by, "__j", "__v").agg(F.count(F.lit(1)).alias("__c")).collect()
    values: dict = {}
    for r in counted:
        values.setdefault((key(r), int(r["__j"])), []).append((float(r["__v"]), int(r["__c"])))
    out = []
    for (k, j), (below, pos, lo_rank, hi_rank) in info.items():
        seq = sorted(values.get((k, j), []))

        def at(rank: int) -> float:
            seen = below
            for v, c in seq:
                seen += c
                if rank < seen:
                    return v
            raise AssertionError("rank outside the proven band")

        a, b = at(lo_rank), at(hi_rank)
        out.append(k + (float(probs[j]), _lerp(a, b, pos - lo_rank)))
    schema = T.StructType(by_fields + [T.StructField("p", T.DoubleType()), T.StructField("quantile", T.DoubleType())])
    return spark.createDataFrame(out, schema)
