"""Scalar column helpers: keyed uniforms, UTC day numbers, scoring and arg-max over arms."""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day 0 of the logs: 2024-03-01 00:00 UTC, in microseconds since the epoch.
LOG_ORIGIN_MICROS = 1709251200000000
MICROS_PER_DAY = 86400000000

_TWO_53 = 1 << 53


def keyed_uniform(salt: str, *keys: Column | str) -> Column:
    """A uniform in (0, 1) that depends only on ``salt`` and the key columns.

    Unlike ``rand(seed)`` it does not change with partitioning or task retries.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(salt), *cols)
    return (F.pmod(h, F.lit(_TWO_53)).cast("double") + F.lit(0.5)) / F.lit(float(_TWO_53))


def epoch_day(ts: Column | str) -> Column:
    """Whole UTC days since the epoch of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(float(MICROS_PER_DAY))).cast("int")


def log_day(ts: Column | str) -> Column:
    """Whole UTC days since the log origin (2024-03-01)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor((F.unix_micros(c) - F.lit(LOG_ORIGIN_MICROS)) / F.lit(float(MICROS_PER_DAY))).cast("int")


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def clip(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def dot(weights: Sequence[float], xs: Sequence[Column]) -> Column:
    """Unrolled dot product of literal weights with columns (no higher-order functions)."""
    terms = [F.lit(float(w)) * x for w, x in zip(weights, xs)]
    return reduce(add, terms) if terms else F.lit(0.0)


def elements(array_col: str | Column, n: int) -> list[Column]:
    """The first ``n`` elements of an array column as separate columns."""
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    return [F.get(c, i) for i in range(n)]


def in_small_methods(c: Column) -> Column:
    """The same values, for an input of a projection that spells out sums for every offer.

    Whole-stage code generation turns such a projection into one method, which is too large for the JVM to
    compile and is then interpreted for every row. A higher-order function keeps a projection out of it; Spark
    then generates a small method for each part.
    """
    return F.get(F.transform(F.array(c), lambda value: value), 0)


def pick_best(candidates: Iterable[tuple[Column, Column, int, str]]) -> Column:
    """Arg-max over arms with ties to the lowest arm index.

    ``candidates`` yields ``(allowed, score, arm_index, offer_id)``; arms whose ``allowed`` is
    false or NULL are skipped. Returns struct(score, neg_arm, arm_index, offer_id), NULL when no
    arm is allowed.
    """
    structs = [
        F.when(allowed, F.struct(score.alias("score"), F.lit(-arm).alias("neg_arm"),
                                 F.lit(arm).alias("arm_index"), F.lit(oid).alias("offer_id")))
        for allowed, score, arm, oid in candidates
    ]
    if len(structs) == 1:
        return structs[0]
    return F.greatest(*structs)


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero, as the reports do."""
    return F.round(c, digits)
