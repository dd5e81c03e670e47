"""Document quality by weak supervision, with Spark SQL functions only.

Rules look at counts of a text and vote good (1), bad (-1) or abstain (0). No rule decides alone:
expectation-maximisation estimates how often each is right from how the rules agree over the whole
corpus, and a document is kept when the probability that it is good, given all votes, is high enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.llm.tables import written

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
#: Words of the windows in which repeats are looked for.
REPEAT_WORDS = 8

#: name, measure (SQL), good from and to, bad below and above; between them the rule abstains.
RULES = (
    ("length", "n_words", 50, math.inf, 20, math.inf),
    ("word length", "word_chars / n_words", 3.0, 9.0, 2.0, 15.0),
    ("symbols", "n_symbols / n_words", 0.0, 0.05, 0.0, 0.15),
    ("repeated lines", "n_dup_lines / n_lines", 0.0, 0.1, 0.0, 0.3),
    ("repeated words", "n_repeat_words / n_words", 0.0, 0.1, 0.0, 0.3),
    ("distinct words", "n_distinct_words / sqrt(n_words)", 3.0, math.inf, 1.5, math.inf),
    ("letters", "n_letters / word_chars", 0.92, 1.0, 0.88, 1.0),
)
#: What is assumed before any votes are seen, and the number of votes that the assumption weighs:
#: the share of good documents, and how often a rule's vote is right on good and on bad ones.
PRIOR_GOOD, RIGHT_ON_GOOD, RIGHT_ON_BAD, PRIOR_VOTES = 0.9, 0.98, 0.4, 10.0
ROUNDS = 12


def bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the text."""

    def doubled(gap: int):
        """Hashes of windows twice as long, from each window and the one ``gap`` words later."""
        def pairs(hashes: Column) -> Column:
            n = F.greatest(F.size(hashes) - gap, F.lit(0))
            return F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(gap + 1), n), lambda a, b: F.xxhash64(a, b))
        return pairs

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            same = F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        def step(state: Column, i: Column) -> Column:
            return F.struct((state["n"] + F.least(F.lit(REPEAT_WORDS), i + REPEAT_WORDS - state["end"])).alias("n"),
                            (i + REPEAT_WORDS).alias("end"))

        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(bind(ordered, repeats), start, step, lambda state: state["n"])

    windows = F.transform(words, lambda w: F.xxhash64(w))
    for gap in (1, 2, 4):
        windows = bind(windows, doubled(gap))
    return bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id and the counts that the rules use, for every whole text (null: as if empty)."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, SPACE), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    counts = bind(F.struct(words.alias("w"), lines.alias("l")), lambda x: F.struct(
        F.size(x["w"]).cast("long").alias("n_words"),
        F.length(F.array_join(x["w"], "")).cast("long").alias("word_chars"),
        F.size(F.array_distinct(x["w"])).cast("long").alias("n_distinct_words"),
        F.size(x["l"]).cast("long").alias("n_lines"),
        (F.size(x["l"]) - F.size(F.array_distinct(x["l"]))).cast("long").alias("n_dup_lines"),
        repeated_words(x["w"]).cast("long").alias("n_repeat_words")))
    return docs.select("doc_id", counts.alias("c"), F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                       F.length(F.regexp_replace(whole, r"\P{L}+", "")).cast("long").alias("n_letters")).select(
        "doc_id", "c.*", "n_symbols", "n_letters")


def votes(rules: tuple = RULES) -> Column:
    """One vote per rule; all abstain on a text without words."""

    def vote(value: Column, good_from: float, good_to: float, bad_below: float, bad_above: float) -> Column:
        return (F.when((value >= good_from) & (value <= good_to), F.lit(1))
                .when((value < bad_below) | (value > bad_above), F.lit(-1)).otherwise(F.lit(0)))

    return F.array(*[F.when(F.col("n_words") > 0, vote(F.expr(value), *limits)).otherwise(F.lit(0)) for _, value, *limits in rules])


def probability(ballot: Column, good: float, on_good: list[float], on_bad: list[float]) -> Column:
    """The probability that a document is good, given its votes and how often each rule is right."""
    for_ = F.array(*[F.lit(math.log(g / (1 - b))) for g, b in zip(on_good, on_bad)])
    against = F.array(*[F.lit(math.log((1 - g) / b)) for g, b in zip(on_good, on_bad)])
    evidence = F.transform(ballot, lambda v, i: F.when(v > 0, F.get(for_, i)).when(v < 0, F.get(against, i)).otherwise(F.lit(0.0)))
    return 1 / (1 + F.exp(-F.aggregate(evidence, F.lit(math.log(good / (1 - good))), lambda a, b: a + b)))


def fit_rules(ballots: DataFrame, n_rules: int, rounds: int = ROUNDS) -> tuple[float, list[float], list[float]]:
    """The share of good documents and each rule's accuracy on good and on bad ones, by expectation-maximisation.

    ``ballots`` has ``votes`` of every document. Equal ballots count once with their number, so a
    round reads at most 3 to the power of the number of rules, whatever the corpus holds. A vote
    never counts for its opposite: at worst it counts for nothing.
    """
    patterns = written(ballots.groupBy("votes").agg(F.count("*").cast("double").alias("n")), "ballots")
    model = PRIOR_GOOD, [RIGHT_ON_GOOD] * n_rules, [RIGHT_ON_BAD] * n_rules
    for _ in range(rounds):
        rated = patterns.select("votes", "n", probability(F.col("votes"), *model).alias("good"))
        sums = [F.sum(F.expr(f"case when votes[{i}] {vote} then n * {weight} else 0 end"))
                for weight, right in (("good", "= 1"), ("(1 - good)", "= -1")) for vote in (right, "!= 0") for i in range(n_rules)]
        total, good, *rest = rated.agg(F.sum("n"), F.sum(F.expr("n * good")), *sums).first()
        if not total:
            break
        right_good, cast_good, right_bad, cast_bad = (rest[i * n_rules:(i + 1) * n_rules] for i in range(4))
        share = lambda right, cast, assumed: (right + assumed * PRIOR_VOTES) / (cast + PRIOR_VOTES)
        on_good = [min(0.999, max(0.5, share(r, c, RIGHT_ON_GOOD))) for r, c in zip(right_good, cast_good)]
        on_bad = [min(0.999, max(1 - g, share(r, c, RIGHT_ON_BAD))) for g, r, c in zip(on_good, right_bad, cast_bad)]
        model = min(0.999, max(0.001, share(good, total, PRIOR_GOOD))), on_good, on_bad
    return model


def rate_documents(docs: DataFrame, least: float = 0.5, rules: tuple = RULES, text: str = "text") -> DataFrame:
    """doc_id, all counts, base_failed, ``quality`` (the probability of being good) and ``kept``.

    A document fails outright with fewer than 20 words, or when over 30 percent of its words lie in
    repeated windows; otherwise it is kept if its quality is ``least`` or more. A null, empty or blank
    text has no words and fails. Repeated rows are rated alike; an empty table gives no rows.
    """
    measured = written(measure(docs, text).withColumn("votes", votes(rules)), "quality-counts")
    model = fit_rules(measured.select("votes"), len(rules))
    return (measured.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
            .withColumn("quality", probability(F.col("votes"), *model))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)))
