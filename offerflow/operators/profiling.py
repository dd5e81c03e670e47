"""Profiles of the prospect base: integrity, missing tokens, balance, distributions, correlations.

Column-wise statistics are computed on an unpivoted (column, value) table so each column is
its own group and the work spreads over tasks instead of one wide single-row aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerflow.schemas import CATEGORICAL, PROCESSED_NUMERIC

MISSING_TOKEN_COLUMNS = CATEGORICAL + ["y"]


def _null_count(df: DataFrame):
    total = F.lit(0)
    for c in df.columns:
        total = total + F.col(c).isNull().cast("int")
    return total


def profile_integrity(raw: DataFrame, key: str = "prospect_id") -> DataFrame:
    """rows, raw columns, duplicate rows (all columns), duplicate content (without the key),
    NULL cells. Two grouped aggregates with map-side combine; NULLs group together."""
    others = [c for c in raw.columns if c != key]
    rows = raw.withColumn("_nulls", _null_count(raw))
    full = rows.groupBy(*raw.columns, "_nulls").agg(F.count(F.lit(1)).alias("_c"))
    content = full.groupBy(*others).agg(F.sum("_c").alias("_size"), F.sum(F.col("_c") - 1).alias("_dup"),
                                        F.sum(F.col("_c") * F.col("_nulls")).alias("_miss"))
    return content.agg(
        F.sum("_size").cast("long").alias("rows"),
        F.lit(len(raw.columns)).cast("int").alias("columns_raw"),
        F.coalesce(F.sum("_dup"), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.coalesce(F.sum(F.col("_size") - 1), F.lit(0)).cast("long").alias("duplicate_content"),
        F.coalesce(F.sum("_miss"), F.lit(0)).cast("long").alias("missing_cells"))


def _is_token(c: str):
    return F.col(c).isNull() | (F.lower(F.trim(F.col(c))) == "unknown")


def profile_missing(raw: DataFrame) -> DataFrame:
    """Count and share of the missing tokens per column; columns without any are omitted."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_is_token(c)).alias(c) for c in MISSING_TOKEN_COLUMNS]
    aggs += [F.count_if(F.col("pdays") == 999).alias("pdays")]
    wide = raw.agg(*aggs)
    names = MISSING_TOKEN_COLUMNS + ["pdays"]
    cells = F.array(*[F.struct(F.lit(n).alias("column"), F.col(n).cast("long").alias("count")) for n in names])
    long = wide.select("_rows", F.inline(cells))
    return long.filter(F.col("count") > 0).select("column", "count", (F.col("count") / F.col("_rows")).alias("share"))


def target_balance(valid: DataFrame) -> DataFrame:
    g = valid.groupBy("subscribed").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("subscribed", "rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy(F.lit(1))))
                    .alias("share"))


def unpivot_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                                        for c in columns])))


def profile_numeric(valid: DataFrame, columns: list[str] = PROCESSED_NUMERIC) -> DataFrame:
    long = unpivot_numeric(valid, columns)
    q = F.percentile(F.col("value"), [0.25, 0.5, 0.75])
    g = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), q.alias("_q"), F.max("value").alias("max"))
    return g.select("column", "count", "mean", "std", "min", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")


def leakage_profile(raw: DataFrame, column: str = "duration", bandwidth: float = 100.0,
                    grid_step: int = 50, grid_max: int = 5000) -> DataFrame:
    """Median and Gaussian kernel density of a leaking column per outcome class.

    One grouped aggregate with one kernel average per grid point; rows are never multiplied
    by the grid.
    """
    rows = raw.dropDuplicates().withColumn("y", F.lower(F.trim("y"))).filter(F.col("y").isin("yes", "no"))
    grid = list(range(0, grid_max + 1, grid_step))
    norm = 1.0 / (bandwidth * math.sqrt(2.0 * math.pi))
    x = F.col(column).cast("double")
    dens = [F.avg(F.exp(-F.pow((F.lit(float(g)) - x) / F.lit(bandwidth), 2) / F.lit(2.0)) * F.lit(norm))
            .alias(f"_d{g}") for g in grid]
    g = rows.groupBy("y").agg(F.percentile(x, 0.5).alias("median_duration"), *dens)
    cells = F.array(*[F.struct(F.lit(v).alias("grid"), F.col(f"_d{v}").alias("density")) for v in grid])
    return g.select("y", "median_duration", F.inline(cells)).select("y", "grid", "median_duration", "density")


def histograms(valid: DataFrame, columns: list[str] = PROCESSED_NUMERIC, bins: int = 30) -> DataFrame:
    """Equal-width histogram per column from its min to its max; the last bin holds the max."""
    long = unpivot_numeric(valid, columns).filter(F.col("value").isNotNull())
    rng = long.groupBy("column").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    binned = long.join(F.broadcast(rng), "column").select(
        "column", F.when(width == 0, F.lit(0)).otherwise(
            F.least(F.floor((F.col("value") - F.col("_lo")) * F.lit(float(bins)) / width), F.lit(bins - 1))
        ).cast("int").alias("bin"))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("column", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return grid.join(counts, ["column", "bin"], "left").select(
        "column", "bin", (F.col("_lo") + F.col("bin") * step).alias("lo"),
        (F.col("_lo") + (F.col("bin") + 1) * step).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def rate_by_category(valid: DataFrame, columns=("job", "contact", "poutcome", "month")) -> DataFrame:
    long = valid.select("subscribed", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])))
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"),
                                               F.avg(F.col("subscribed").cast("double")).alias("rate"))


def correlations(valid: DataFrame, columns: list[str] = PROCESSED_NUMERIC) -> DataFrame:
    """Pearson correlation of every ordered pair; NULL when either column is constant."""
    xs = {c: F.col(c).cast("double") for c in columns}
    aggs = [F.stddev_pop(xs[c]).alias(f"_sd_{c}") for c in columns]
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            aggs.append(F.covar_pop(xs[a], xs[b]).alias(f"_cv_{a}__{b}"))
    wide = valid.agg(*aggs)
    cells = []
    for a in columns:
        for b in columns:
            sa, sb = F.col(f"_sd_{a}"), F.col(f"_sd_{b}")
            if a == b:
                val = F.when(sa > 0, F.lit(1.0))
            else:
                lo, hi = (a, b) if columns.index(a) < columns.index(b) else (b, a)
                val = F.when((sa > 0) & (sb > 0), F.col(f"_cv_{lo}__{hi}") / (sa * sb))
            cells.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), val.cast("double").alias("corr")))
    return wide.select(F.inline(F.array(*cells)))


def data_quality_report(raw: DataFrame, processed_columns: int = 21) -> DataFrame:
    """One long (metric, value) table: size, duplicates, NULL cells, unknown tokens, balance."""
    integ = profile_integrity(raw)
    text = raw.select(*[(F.lower(F.trim(F.col(c))) if c in MISSING_TOKEN_COLUMNS else F.col(c)).alias(c)
                        for c in raw.columns])
    aggs = [F.count_if(F.col(c) == "unknown").alias(f"unknown_{c}") for c in CATEGORICAL]
    aggs += [F.count_if(F.col("pdays") == 999).alias("pdays_never"),
             F.count_if(F.col("y") == "yes").alias("positives"),
             F.count_if(F.col("y").isin("yes", "no")).alias("_labelled")]
    counts = text.agg(*aggs)
    metrics = [("rows", F.col("rows")), ("columns_raw", F.col("columns_raw")),
               ("columns_processed", F.lit(processed_columns)),
               ("duplicate_rows", F.col("duplicate_content")), ("missing_cells", F.col("missing_cells"))]
    metrics += [(f"unknown_{c}", F.col(f"unknown_{c}")) for c in CATEGORICAL]
    metrics += [("pdays_never", F.col("pdays_never")), ("positives", F.col("positives")),
                ("positive_rate", F.when(F.col("_labelled") > 0, F.col("positives") / F.col("_labelled")))]
    both = integ.withColumn("_k", F.lit(1)).join(counts.withColumn("_k", F.lit(1)), "_k")
    cells = F.array(*[F.struct(F.lit(n).alias("metric"), v.cast("double").alias("value")) for n, v in metrics])
    long = both.select(F.inline(cells))
    unknown = F.col("metric").startswith("unknown_")
    return long.filter(~unknown | (F.col("value") > 0))
