"""Point-in-time state and replays of the logged days.

A decision on day d may only use feedback known before it. State is summed per
(offer, availability day) once, then turned into running totals over a small
(day x offer) grid, so each day's state costs one row per offer, not a rescan of the log.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow.operators import evaluation, features, policies
from offerflow.operators.catalog import Offer
from offerflow.operators.ingest import CENSOR_DAYS

N_DAYS = 90


def _day_offer_grid(spark, offers: list[Offer], days: int, extra: dict | None = None) -> DataFrame:
    rows = [(o.offer_id, o.arm_index) for o in offers]
    grid = spark.createDataFrame(rows, "offer_id string, arm_index int")
    return grid.select("offer_id", "arm_index", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day"))


def arm_stats_asof(labelled: DataFrame, offers: list[Offer], days: int = N_DAYS) -> DataFrame:
    """Per mode, day and offer: pulls and conversions known by that day.

    'available': counted once reward_available_day <= d; 'matured': once day + 14 <= d.
    """
    modes = {"available": F.col("reward_available_day"), "matured": F.col("day") + F.lit(CENSOR_DAYS)}
    parts = []
    for mode, known in modes.items():
        parts.append(labelled.select(F.lit(mode).alias("mode"), "offer_id", known.alias("known_day"), "conversion"))
    events = parts[0].unionByName(parts[1])
    daily = events.groupBy("mode", "offer_id", "known_day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("conversion").alias("_s"))
    spark = labelled.sparkSession
    grid = _day_offer_grid(spark, offers, days)
    grid = grid.select(F.explode(F.array(*[F.lit(m) for m in modes])).alias("mode"), "offer_id", "day")
    full = grid.join(daily.withColumnRenamed("known_day", "day"), ["mode", "offer_id", "day"], "left")
    # Rows known before day 0 are impossible (days start at 0), so the running sum is complete.
    w = Window.partitionBy("mode", "offer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum(F.coalesce("_n", F.lit(0))).over(w).cast("long")
    s = F.sum(F.coalesce("_s", F.lit(0))).over(w).cast("long")
    out = full.select("mode", "day", "offer_id", n.alias("n"), s.alias("successes"))
    return out.withColumn("mean", F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("successes") / F.col("n")))


def daily_state(joined: DataFrame, offers: list[Offer], days: int) -> DataFrame:
    """Per (day, offer): counts and ridge statistics of the feedback available before the day.

    Feedback with reward_available_day < d counts for day d.
    """
    spark = joined.sparkSession
    # The intercept entry of b (x ends with a constant 1) is the sum of rewards.
    sums = policies.linear_sums(joined, group=("offer_id", "reward_available_day")) \
        .withColumn("_s", F.col(f"b_{policies.DIM - 1}"))
    cols = [c for c in sums.columns if c not in ("offer_id", "reward_available_day")]
    grid = _day_offer_grid(spark, offers, days)
    # Day d sees rows available on d' < d: shift each row to the day after it becomes known.
    shifted = sums.withColumn("day", F.col("reward_available_day") + 1).drop("reward_available_day")
    shifted = shifted.withColumn("day", F.when(F.col("day") < 0, F.lit(0)).otherwise(F.col("day")))
    agg = shifted.groupBy("offer_id", "day").agg(*[F.sum(c).alias(c) for c in cols])
    full = grid.join(agg, ["offer_id", "day"], "left")
    w = Window.partitionBy("offer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = full.select("offer_id", "arm_index", "day",
                          *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(w).alias(c) for c in cols])
    stats = policies.stats_arrays(running, ("offer_id", "arm_index", "day", "_s"))
    return policies.solve_linear(stats)


def daily_counts(labelled: DataFrame, offers: list[Offer], days: int) -> DataFrame:
    """Per (day, offer): pulls and conversions of all labelled impressions, as known before the day."""
    known = F.greatest(F.col("reward_available_day") + 1, F.lit(0))
    sums = labelled.groupBy("offer_id", known.alias("day")).agg(F.count("*").alias("n"), F.sum("conversion").alias("_s"))
    w = Window.partitionBy("offer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = [F.sum(F.coalesce(F.col(c), F.lit(0))).over(w).cast("double").alias(c) for c in ("n", "_s")]
    return _day_offer_grid(labelled.sparkSession, offers, days).join(sums, ["offer_id", "day"], "left").select("offer_id", "day", *running)


def context_free_scores(n: Column, mean: Column, total: Column, kind: str, c: float) -> Column:
    """Greedy / UCB score of one arm from per-row state columns (+inf when unplayed)."""
    inf = F.lit(math.inf)
    if kind == "greedy":
        return F.when(n == 0, inf).otherwise(mean)
    bonus = F.lit(float(c)) * F.sqrt(F.ln(total + F.lit(1.0)) / n)
    return F.when(n == 0, inf).otherwise(mean + bonus)


def state_wide(state: DataFrame, offers: list[Offer], key: str | None = "day") -> DataFrame:
    """One row per day with the state of every offer as columns (a table of days x offers)."""
    aggs = [F.sum(F.col("n")).alias("_total")]
    for o in offers:
        sel = F.col("offer_id") == o.offer_id
        aggs += [F.max(F.when(sel, F.col("n"))).alias(f"n{o.arm_index}"),
                 F.max(F.when(sel, F.try_divide(F.col("_s"), F.col("n")))).alias(f"m{o.arm_index}"),
]
    return state.groupBy(key).agg(*aggs) if key else state.agg(*aggs)


POLICIES = ["greedy", "ucb1", "ucb", "linucb", "linear"]


def _matrices(rows, offers: list[Offer]):
    by_offer = {r.offer_id: r for r in rows}
    thetas = [list(by_offer[o.offer_id].theta) for o in offers]
    linv = [list(by_offer[o.offer_id].width) for o in offers]
    dim = policies.DIM
    return thetas, [np.asarray(w).reshape(dim, dim) for w in linv]


def _models_by_day(state: DataFrame, offers: list[Offer]) -> dict:
    """Per replayed day, the solved model of every offer: days x catalog rows, collected
    under the catalog and day bounds."""
    rows = state.select("day", "offer_id", "theta", "width").collect()
    by_day: dict[int, list] = {}
    for r in rows:
        by_day.setdefault(int(r.day), []).append(r)
    return {d: _matrices(rs, offers) for d, rs in by_day.items()}


def with_policy_targets(df: DataFrame, offers: list[Offer], grid: list[tuple[str, float]],
                        linear_models: dict | None = None, key: Column | None = None) -> DataFrame:
    """Add ``_targets``: an array of struct(policy, param, target), each policy's choice for the row.

    theta . x and the confidence width of every offer come from one Arrow-batched UDF call
    per row (``linear_models`` maps the ``key`` value to the model of that day) and are
    shared by every grid point.
    """
    kinds = {p for p, _ in grid}
    staged = df
    if kinds & {"linucb", "linear"}:
        staged = staged.withColumn("_terms", policies.linear_terms(F.col("features"), key, linear_models))
    out = []
    for policy, param in grid:
        scores = {}
        for i, o in enumerate(offers):
            k = o.arm_index
            n, m, tot = F.col(f"n{k}"), F.coalesce(F.col(f"m{k}"), F.lit(0.0)), F.col("_total")
            if policy == "greedy":
                scores[o.offer_id] = context_free_scores(n, m, tot, "greedy", 0.0)
            elif policy in ("ucb", "ucb1"):
                scores[o.offer_id] = context_free_scores(n, m, tot, "ucb", param)
            elif policy == "linucb":
                scores[o.offer_id] = F.get(F.col("_terms.lin"), i) + F.lit(float(param)) * F.get(F.col("_terms.wid"), i)
            else:
                scores[o.offer_id] = F.get(F.col("_terms.lin"), i)
        best = evaluation.best_value(scores, offers, F.col("eligible_offers"))
        out.append(F.struct(F.lit(policy).alias("policy"), F.lit(float(param)).alias("param"),
                            best.getField("offer_id").alias("target")))
    return staged.withColumn("_targets", F.array(*out))


def score_targets(df: DataFrame, offers: list[Offer], models, group: list[str]) -> DataFrame:
    """Off-policy and modelled metrics per policy (and param) over exploded targets."""
    staged = df.select("*", *[F.get(F.col("features"), i).alias(f"_x{i}") for i in range(features.N_FEATURES)])
    xs = [F.col(f"_x{i}") for i in range(features.N_FEATURES)]
    staged, values = features.with_offer_values(staged, xs, F.col("subscribed"), models, offers)
    best = evaluation.best_value(values, offers, F.col("eligible_offers")).getField("score")
    own = [c for c in group if c not in ("policy", "param")]
    rows = staged.select(*own, "offer_id", "propensity", "conversion", best.alias("_best"),
                         F.inline("_targets"), *[F.col(f"_v{o.arm_index}") for o in offers])
    chosen = evaluation.value_of({o.offer_id: F.col(f"_v{o.arm_index}") for o in offers}, F.col("target"))
    rows = rows.withColumn("_value", chosen).withColumn("_regret", F.col("_best") - F.col("_value"))
    ope = evaluation.ope_aggregates(F.col("target"), F.col("offer_id"), F.col("propensity"), F.col("conversion"))
    return rows.groupBy(*group).agg(ope[0], ope[3], ope[4], F.avg("_value").alias("mean_value"),
                                    F.avg("_regret").alias("mean_regret"))


def replay(joined: DataFrame, labelled: DataFrame, offers: list[Offer], models, group: list[str],
           c: float = 1.0, alpha: float = 0.5) -> DataFrame:
    """Each policy decides each day's impressions from feedback available before that day; metrics per ``group``.

    All days of the log are replayed. ``labelled`` holds all labelled impressions, also those of
    prospects without a context, which count for the offers' rates.
    """
    days = (joined.agg(F.max("day")).first()[0] or 0) + 1
    day_models = _models_by_day(daily_state(joined, offers, days), offers)
    wide = state_wide(daily_counts(labelled, offers, days), offers)
    grid = [("greedy", 0.0), ("ucb1", math.sqrt(2.0)), ("ucb", c), ("linucb", alpha), ("linear", 0.0)]
    # The per-day state has one row per replayed day: a few hundred rows, broadcast.
    day_state = joined.join(F.broadcast(wide), "day", "left")
    targeted = with_policy_targets(day_state, offers, grid, day_models, F.col("day"))
    return score_targets(targeted, offers, models, group)


def policy_backtest(joined: DataFrame, labelled: DataFrame, offers: list[Offer], models,
                    c: float = 1.0, alpha: float = 0.5) -> DataFrame:
    """The replay's metrics per policy, ranked by mean regret; equal policies share a rank."""
    scored = replay(joined, labelled, offers, models, ["policy"], c, alpha)
    w = Window.orderBy(F.round("mean_regret", 9).asc())
    return scored.select("policy", "n", "snips", "match_rate", "mean_value", "mean_regret",
                         F.rank().over(w).cast("int").alias("rank"))


def policy_backtest_daily(joined: DataFrame, labelled: DataFrame, offers: list[Offer], models,
                          c: float = 1.0, alpha: float = 0.5) -> DataFrame:
    """The replay's learning curves: value and regret per policy and day, and their running sums."""
    daily = replay(joined, labelled, offers, models, ["policy", "day"], c, alpha)
    so_far = Window.partitionBy("policy").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("policy", "day", F.col("n").alias("decisions"), "mean_value", "mean_regret",
                        F.sum(F.col("mean_value") * F.col("n")).over(so_far).alias("cum_value"),
                        F.sum(F.col("mean_regret") * F.col("n")).over(so_far).alias("cum_regret"))


UCB_GRID = [0.1, 0.5, 1.0, 2.0, 4.0]
LINUCB_GRID = [0.1, 0.5, 1.0, 2.0]


def parameter_sweep(joined: DataFrame, offers: list[Offer], models, stats_table: DataFrame,
                    linear_model_table: DataFrame) -> DataFrame:
    """UCB over c and LinUCB over alpha, with state from the whole labelled log."""
    cf = stats_table.select("offer_id", "n", F.col("successes").alias("_s"))
    lin = linear_model_table.select("offer_id", "theta", "width")
    found = cf.join(lin, "offer_id")
    rows = found.collect()  # one row per catalog offer, fitted once
    state = joined.sparkSession.createDataFrame(rows, found.schema)
    fixed_model = {0: _matrices(rows, offers)}
    wide = state_wide(state.drop("theta", "width"), offers, key=None).collect()[0].asDict()
    grid = [("ucb", c) for c in UCB_GRID] + [("linucb", a) for a in LINUCB_GRID]
    # The state is one value set per catalog offer: inline it as literals.
    def lit(v):
        if isinstance(v, (list, tuple)):
            return F.array(*[F.lit(float(x)) for x in v])
        return F.lit(v)
    with_state = joined.select("*", *[lit(v).alias(k) for k, v in wide.items()])
    targeted = with_policy_targets(with_state, offers, grid, fixed_model, F.lit(0))
    scored = score_targets(targeted, offers, models, ["policy", "param"])
    return scored.select("policy", "param", "snips", "match_rate", "mean_value", "mean_regret")

