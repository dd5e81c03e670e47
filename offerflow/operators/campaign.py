"""Campaign plans: at most one offer per prospect, no offer beyond its budget, the highest total modelled value.

Each offer gets a price for a place in its budget, and each prospect takes the offer that is worth most above its
price, if any. The right prices minimise a sum over prospects, which every pass adds up in partial sums, so no task
sees more than its share of the prospects. A bounded sample gives the starting point. Prospects that are alike are
told apart by a tiny keyed random bonus; without it all of them would take the same offer. The closest calls are then
settled exactly, by moving prospects along chains of offers until no chain adds value and every budget holds.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerflow.functions.columns import keyed_uniform

#: Prospects that the starting prices are found on (as expected by the sampling rate).
SAMPLE = 50_000
#: Prospects settled at once for each pair of a choice and the next best one.
CLOSE_CALLS = 500
#: Size of the random bonus, as a share of the mean value of the prospects' best offers.
BONUS = 1e-4
MAX_PASSES = 15

Sums = tuple[float, np.ndarray, np.ndarray]


def choice_sums(values: np.ndarray, prices: np.ndarray, bonus: float) -> Sums:
    """Sums over prospects: expected value above the prices, expected takers per offer, and how prices change the takers.

    ``values`` has a row per prospect and a column per offer, minus infinity where the prospect may not get it.
    """
    above = (values - prices) / bonus
    top = np.maximum(above.max(axis=1), 0.0)
    weight = np.exp(above - top[:, None])
    total = weight.sum(axis=1) + np.exp(-top)
    share = weight / total[:, None]
    takers = share.sum(axis=0)
    return bonus * float((top + np.log(total)).sum()), takers, (np.diag(takers) - share.T @ share) / bonus


def table_sums(values: DataFrame, prices: np.ndarray, bonus: float) -> Sums:
    """``choice_sums`` of a table with an array column ``values``."""
    k = len(prices)

    def partial(batches):
        sums = np.zeros(1 + k + k * k)
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, k)
            if len(rows):
                value, takers, change = choice_sums(rows, prices, bonus)
                sums += np.concatenate([[value], takers, change.ravel()])
        yield pa.RecordBatch.from_pydict({"item": np.arange(len(sums), dtype="int32"), "part": sums})

    parts = values.select("values").mapInArrow(partial, "item int, part double")
    sums = np.array([r.total for r in parts.groupBy("item").agg(F.sum("part").alias("total")).orderBy("item").collect()])
    return float(sums[0]), sums[1:k + 1], sums[k + 1:].reshape(k, k)


def balance_prices(sums: Callable[[np.ndarray], Sums], prices: np.ndarray, budget: int, stiffness: float,
                   tolerance: float, passes: int) -> np.ndarray:
    """Prices at which offers with a price use up their budgets and the others stay within, by damped Newton steps.

    ``stiffness`` is the scale of the change in takers per unit of price; each pass calls ``sums`` once.
    """
    damping = 1e-3
    value, takers, change = sums(prices)
    for _ in range(passes):
        spare = budget - takers
        free = (prices > 0) | (spare < 0)
        if np.abs(spare[free]).max(initial=0.0) <= tolerance:
            break
        step = np.zeros(len(prices))
        step[free] = np.linalg.solve(change[np.ix_(free, free)] + damping * stiffness * np.eye(free.sum()), spare[free])
        tried = np.maximum(prices - step, 0.0)
        outcome = sums(tried)
        if outcome[0] + budget * tried.sum() <= value + budget * prices.sum():
            prices, (value, takers, change), damping = tried, outcome, damping / 10
        else:
            damping *= 10
    return prices


def gaining_cycle(gain: np.ndarray) -> list[tuple[int, int]] | None:
    """The steps of a cycle whose gains sum to more than nothing, or None (Bellman-Ford)."""
    k = len(gain)
    best, source = np.zeros(k), np.full(k, -1)
    for _ in range(k):
        reached = best[:, None] + gain
        start = reached.argmax(axis=0)
        better = reached[start, np.arange(k)] > best + 1e-9
        if not better.any():
            return None
        best, source = np.where(better, reached[start, np.arange(k)], best), np.where(better, start, source)
    node = int(np.flatnonzero(better)[0])
    for _ in range(k):
        node = int(source[node])
    steps, at = [], node
    while not steps or at != node:
        steps.append((int(source[at]), at))
        at = int(source[at])
    return steps


def settle(values: np.ndarray, choice: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The best choices of a few prospects, given the room left in each option's budget.

    The last option is to get no offer. Negative ``room`` means that an option is over its budget; leaving it then
    comes before any value. Chains of moves that add value are carried out until there is none.
    """
    choice, room = choice.copy(), room.astype(float)
    k = values.shape[1]
    urgent = 1.0 + 2 * k * np.abs(values[np.isfinite(values)]).max(initial=0.0)
    gain, mover = np.full((k, k), -np.inf), np.zeros((k, k), dtype=int)
    stale = set(range(k))
    while True:
        for a in stale:
            own = np.flatnonzero(choice == a)
            gain[a] = -np.inf
            if len(own):
                moves = values[own] - values[own, a][:, None]
                first = moves.argmax(axis=0)
                gain[a], mover[a] = moves[first, np.arange(k)], own[first]
                gain[a, a] = -np.inf
        # A free place may be used up in one option while another option gets one back.
        place = np.where((room > 0)[:, None], np.where(room < 0, urgent, 0.0), -np.inf)
        np.fill_diagonal(place, -np.inf)
        steps = gaining_cycle(np.maximum(gain, place))
        if steps is None:
            return choice
        for a, b in steps:
            if place[a, b] > gain[a, b]:
                room[a] -= 1
                room[b] += 1
            else:
                choice[mover[a, b]] = b
        stale = {a for step in steps for a in step}


def with_choices(values: DataFrame, prices: np.ndarray, bonus: float) -> DataFrame:
    """Each prospect's choice at the prices (the number of offers stands for none), the next best one and how close it came."""
    def score(option: int, worth):
        luck = -F.ln(-F.ln(keyed_uniform("campaign", "prospect_id", F.lit(option))))
        return F.struct((worth + F.lit(bonus) * luck).alias("score"), F.lit(option).alias("option"))

    options = [score(i, F.get("values", i) - F.lit(float(price))) for i, price in enumerate(prices)]
    ranked = values.withColumn("_r", F.sort_array(F.array(*options, score(len(prices), F.lit(0.0))), asc=False))
    return ranked.select("prospect_id", "values", F.get("_r", 0)["option"].alias("choice"), F.get("_r", 1)["option"].alias("next"),
                         (F.get("_r", 0)["score"] - F.get("_r", 1)["score"]).alias("margin"))


def plan_campaign(values: DataFrame, offer_ids: list[str], budget_share: float,
                  save: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """One row per prospect: the offer it gets and that offer's value for it, both NULL for none.

    ``values`` holds ``prospect_id`` (each once) and the array ``values``, one number per offer of ``offer_ids``, minus
    infinity where the prospect may not get the offer. Each offer goes to at most ``budget_share`` of the prospects,
    rounded down. ``save`` writes a table under a name and reads it back. Eligibility and budgets hold exactly; the total
    value is within 0.1 % of the highest possible one.
    """
    k = len(offer_ids)
    values = save("values", values)
    best = F.greatest(F.array_max("values"), F.lit(0.0))
    n, mean = values.agg(F.count(F.lit(1)), F.avg(best)).first()
    budget = int(np.floor(budget_share * n + 1e-9))
    bonus = BONUS * (mean or 1.0)
    prices = np.zeros(k)
    if n:
        rows = values.where(keyed_uniform("campaign sample", "prospect_id") < F.lit(SAMPLE / n)).select("values").toArrow()
        sample = rows.column(0).combine_chunks().flatten().to_numpy().reshape(-1, k)
        share = len(sample) / n
        for softness in np.geomspace((mean or 1.0) / 2, bonus, 12):
            prices = balance_prices(lambda tried: choice_sums(sample, tried, softness), prices, budget * share,
                                    len(sample) / (mean or 1.0), 1e-4 * len(sample), 40)
        prices = balance_prices(lambda tried: table_sums(values, tried, bonus), prices, budget, n / (mean or 1.0),
                                1e-5 * n + CLOSE_CALLS / 4, MAX_PASSES)
    chosen = save("choices_0", with_choices(values, prices, bonus))
    closest = Window.partitionBy("choice", "next").orderBy("margin", "prospect_id")
    over, number = n > 0, 0
    while over:
        counts = dict(chosen.groupBy("choice").count().collect())
        room = np.array([budget - counts.get(i, 0) for i in range(k)] + [np.inf])
        close = chosen.withColumn("_n", F.row_number().over(closest)).where(F.col("_n") <= CLOSE_CALLS).drop("_n").collect()
        was = np.array([r.choice for r in close])
        now = settle(np.array([[*r["values"], 0.0] for r in close]), was, room)
        moved = [(r.prospect_id, int(b)) for r, a, b in zip(close, was, now) if a != b]
        over = bool((room + np.bincount(was, minlength=k + 1) - np.bincount(now, minlength=k + 1) < 0).any())
        changes = chosen.sparkSession.createDataFrame(moved, "prospect_id long, moved int")
        number += 1
        chosen = save(f"choices_{number}", chosen.join(F.broadcast(changes), "prospect_id", "left").select(
            "prospect_id", "values", F.coalesce("moved", "choice").alias("choice"), "next", "margin"))
    return chosen.select("prospect_id", F.get(F.array(*[F.lit(o) for o in offer_ids]), F.col("choice")).alias("offer_id"),
                         F.get("values", F.col("choice")).alias("value"))
