"""Jobs: one function per report or table, each taking (spark, base_dir) and returning a DataFrame.

``base_dir`` is a folder holding the raw tables as ``<name>.parquet``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.operators import audit as audit_ops
from offerflow.operators import backtest as bt_ops
from offerflow.operators import cases as case_ops
from offerflow.operators import drift as drift_ops
from offerflow.operators import profiling as prof_ops
from offerflow.operators import reports as rep_ops
from offerflow.operators import requests as req_ops
from offerflow.operators import retrieval as retr_ops
from offerflow.operators import campaign, catalog, evaluation, experiments, features, ingest, neural, nowcast, policies, retraining, sampling, summaries
from offerflow.plans.pipeline import Pipeline
from offerflow.session import lasting_dir
from offerflow.sources import cases as case_io
from offerflow.sources import store
from offerflow.sources.rewards import RewardTables


def segment_policy_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment: what conversion the frozen linear policy would have earned on the log.

    The model is fitted on the labelled log, every logged impression is re-decided by it, and
    inverse-propensity estimates (IPS, SNIPS) are formed where it agrees with the logged offer.
    """
    p = Pipeline(spark, base_dir, "segment_policy_value")
    scored = policies.decide_linear(p.joined_log, p.offers, p.linear_model, prefix="target_")
    out = evaluation.off_policy_value(scored.withColumnRenamed("ctx_segment", "segment"), ["segment"])
    return out.select("segment", "n", "logged_value", "ips", "snips", "match_rate")


# ============================================================== ingest and labelling



def ingest_prospects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated, leakage-free processed base; rejected ids go to a quarantine table."""
    p = Pipeline(spark, base_dir, "ingest_prospects")
    raw = p.tables.prospects
    valid_path, bad_path = f"{p.run_dir}/prospects_clean", f"{p.run_dir}/prospects_quarantine"
    ingest.clean_prospects(raw).write.mode("overwrite").parquet(valid_path)
    ingest.prospect_quarantine(raw).write.mode("overwrite").parquet(bad_path)
    return spark.read.parquet(valid_path)


def ingest_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean impression table partitioned by day; re-running the ingest adds nothing."""
    p = Pipeline(spark, base_dir, "ingest_impressions")
    raw = p.tables.impressions
    path, bad_path = f"{p.run_dir}/impressions_clean", f"{p.run_dir}/impressions_quarantine"
    store.append_new(ingest.clean_impressions(raw, p.offers), path, ["event_id"], "day")
    store.append_new(ingest.impression_quarantine(raw, p.offers), bad_path, ["event_id"], "day")
    return spark.read.parquet(path).select(*ingest.CLEAN_IMPRESSION_COLUMNS)


def ingest_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    """First valid conversion per clicked impression; orphans and unclicked go to quarantine."""
    p = Pipeline(spark, base_dir, "ingest_conversions")
    raw = p.tables.conversions
    imps = p.stage("impressions_clean", p.clean_impressions)
    path, bad_path = f"{p.run_dir}/conversions_first", f"{p.run_dir}/conversions_quarantine"
    ingest.first_conversions(raw, imps).write.mode("overwrite").parquet(path)
    ingest.conversion_quarantine(raw, imps).write.mode("overwrite").parquet(bad_path)
    return spark.read.parquet(path).select("event_id", "conversion_id", "converted_at", "n_reports")


def label_rewards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reward table: every clean impression labelled with its delayed conversion, by day."""
    p = Pipeline(spark, base_dir, "label_rewards")
    path = f"{p.run_dir}/rewards"
    store.write_partitioned(p.labelled.select(*ingest.LABEL_COLUMNS), path, "day")
    return spark.read.parquet(path).select(*ingest.LABEL_COLUMNS)


def refresh_rewards(spark: SparkSession, base_dir: str, location: str | None = None, until: date | None = None) -> DataFrame:
    """Bring the lasting impression and reward tables up to date; per delivery, what it added and corrected.

    The tables lie below ``location``, or else where the last run over ``base_dir`` left them, and
    ``sources.rewards.RewardTables`` reads them. ``until`` stops after the deliveries of a date.
    """
    p = Pipeline(spark, base_dir)
    tables = RewardTables(spark, location or lasting_dir(spark, base_dir, "rewards"))
    tables.load(p.tables.impressions, p.tables.conversions, p.offers, until)
    return tables.deliveries()


def cases_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The evaluation cases written as JSON Lines and read back with their declared schema."""
    p = Pipeline(spark, base_dir, "cases_roundtrip")
    path = f"{p.run_dir}/cases"
    case_io.write_cases(p.tables.golden_cases, path)
    return case_io.read_cases(spark, path)


def table_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reward table written partitioned by day and read back with its declared schema."""
    p = Pipeline(spark, base_dir, "table_roundtrip")
    labelled = p.labelled.select(*ingest.LABEL_COLUMNS)
    path = f"{p.run_dir}/rewards"
    store.write_partitioned(labelled, path, "day")
    return store.read_typed(spark, path, labelled.schema)


# ============================================================== prospects and contexts

def fit_standardizer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population std of the five numeric context features over the valid base."""
    return Pipeline(spark, base_dir).standardizer_table


def context_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eleven-value context per prospect: five z-scores then six flags."""
    p = Pipeline(spark, base_dir)
    return features.context_features(p.valid_prospects, p.standardizer)


def segment_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age band by white-collar segment of each valid prospect."""
    return features.segment_clients(Pipeline(spark, base_dir).valid_prospects)


def eligible_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers each valid prospect may receive under the catalog's rules, in arm order."""
    p = Pipeline(spark, base_dir)
    return features.eligible_offers(p.valid_prospects, p.offers)


def build_contexts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision contexts (segment, features, eligible offers) with the standardizer beside them."""
    p = Pipeline(spark, base_dir, "build_contexts")
    p.standardizer_table.write.mode("overwrite").parquet(f"{p.run_dir}/standardizer")
    path = f"{p.run_dir}/contexts"
    p.contexts.select("prospect_id", "segment", "features", "eligible_offers", "n_eligible") \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def funnel_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelled click, conversion and reward probability of every offer for every prospect."""
    p = Pipeline(spark, base_dir)
    return features.funnel_scores(p.valid_prospects, p.standardizer, p.response_models, p.offers)


def offer_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (prospect, eligible offer) pair with the offer's catalog attributes."""
    p = Pipeline(spark, base_dir)
    elig = features.eligible_offers(p.valid_prospects, p.offers)
    pairs = elig.select("prospect_id", F.explode("eligible").alias("offer_id"))
    attrs = catalog.offers_frame(spark, p.offers).select("offer_id", "arm_index", "product", "channel")
    return pairs.join(F.broadcast(attrs), "offer_id").select(
        "prospect_id", "offer_id", "arm_index", "product", "channel")


def plan_campaign(spark: SparkSession, base_dir: str, budget: float = 0.2) -> DataFrame:
    """Who gets which offer in a campaign that shows each offer to at most a share ``budget`` of the valid prospects.

    One row per valid prospect: an offer it is eligible for and its modelled value, or NULL for none.
    """
    p = Pipeline(spark, base_dir, "plan_campaign")
    # The rules are read off the base columns, before the value columns join them.
    flagged = p.valid_prospects.select("*", *[f.alias(f"_e{o.arm_index}") for o, f in zip(p.offers, catalog.eligibility_flags(p.offers))])
    rows, xs = features.with_features(flagged, p.standardizer)
    rows, values = features.with_offer_values(rows, xs, F.col("subscribed"), p.response_models, p.offers)
    allowed = [F.when(F.col(f"_e{o.arm_index}"), values[o.offer_id]).otherwise(F.lit(float("-inf"))) for o in p.offers]
    return campaign.plan_campaign(rows.select("prospect_id", F.array(*allowed).alias("values")),
                                  catalog.offer_ids(p.offers), budget, p.stage)


def sample_clients(spark: SparkSession, base_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Seeded draw with replacement of n valid prospects (n defaults to the base size)."""
    p = Pipeline(spark, base_dir)
    return sampling.sample_with_replacement(p.valid_prospects.select("prospect_id"), n, seed)


def assign_uniform(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Uniform logging policy: one random eligible offer per prospect and its propensity."""
    p = Pipeline(spark, base_dir)
    elig = features.eligible_offers(p.valid_prospects, p.offers)
    return sampling.assign_uniform(elig, seed)


# ============================================================== context-free policies

def arm_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pulls, successes and mean reward per offer over the labelled log."""
    return Pipeline(spark, base_dir).arm_stats_table


def thompson_posterior(spark: SparkSession, base_dir: str, alpha0: float = 1.0,
                       beta0: float = 1.0) -> DataFrame:
    """Beta posterior of each offer's conversion rate."""
    return policies.thompson_posterior(Pipeline(spark, base_dir).arm_stats_table, alpha0, beta0) \
        .select("offer_id", "alpha", "beta", "posterior_mean")


def decide_greedy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greedy choice per prospect: unplayed eligible offers first, else the best mean."""
    p = Pipeline(spark, base_dir)
    return policies.decide_greedy(p.contexts, p.offers, p.arm_state).select("prospect_id", "offer_id")


def decide_ucb1(spark: SparkSession, base_dir: str) -> DataFrame:
    """UCB1 choice per prospect; unplayed offers score infinity."""
    p = Pipeline(spark, base_dir)
    return policies.decide_ucb1(p.contexts, p.offers, p.arm_state).select("prospect_id", "offer_id", "score")


def decide_ucb(spark: SparkSession, base_dir: str, c: float = 1.0) -> DataFrame:
    """Tunable UCB choice per prospect with exploration weight c."""
    p = Pipeline(spark, base_dir)
    return policies.decide_ucb(p.contexts, p.offers, p.arm_state, c).select("prospect_id", "offer_id", "score")


def decide_thompson(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    """Thompson sampling choice per prospect from the Beta posteriors."""
    p = Pipeline(spark, base_dir)
    post = {r.offer_id: (r.alpha, r.beta) for r in
            policies.thompson_posterior(p.arm_stats_table).collect()}
    return policies.decide_thompson(p.contexts, p.offers, post, seed).select("prospect_id", "offer_id")


def _neural_model(p: Pipeline, seed: int):
    rows = neural.training_rows(p.joined_log, p.offers)
    train, _ = neural.holdout_split(rows, seed)
    return neural.fit_perceptron(train, neural.n_inputs(p.offers), seed=seed)


def fit_neural(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Perceptron reward model fitted on a seeded 80% of the labelled log; p per prospect and offer."""
    p = Pipeline(spark, base_dir, "fit_neural")
    return neural.score_offers(_neural_model(p, seed), p.contexts, p.offers)


def decide_epsilon_greedy(spark: SparkSession, base_dir: str, seed: int = 11,
                          updates: int | None = None) -> DataFrame:
    """Epsilon-greedy over the perceptron's scores; epsilon decays with the labelled impressions."""
    p = Pipeline(spark, base_dir, "decide_epsilon_greedy")
    scores = neural.score_offers(_neural_model(p, 42), p.contexts, p.offers)
    u = p.labelled.count() if updates is None else updates
    return policies.decide_epsilon_greedy(p.contexts, scores, p.offers, policies.epsilon(u), seed)


# ============================================================== linear policies

def linear_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-offer ridge statistics: n, a = I + sum x x^T (row-major) and b = sum r x."""
    return Pipeline(spark, base_dir).linear_stats.select("offer_id", "n", "a", "b")


def fit_linear_policy(spark: SparkSession, base_dir: str,
                      policy_version: str = "linear-frozen") -> DataFrame:
    """Ridge model per offer, written as a model table keyed by policy_version with its standardizer."""
    p = Pipeline(spark, base_dir, "fit_linear_policy")
    model = p.linear_model_table(policy_version).select("policy_version", "offer_id", "arm_index", "n", "theta")
    path = f"{p.run_dir}/models"
    model.write.mode("overwrite").partitionBy("policy_version").parquet(path)
    p.standardizer_table.withColumn("policy_version", F.lit(policy_version)) \
        .write.mode("overwrite").partitionBy("policy_version").parquet(f"{p.run_dir}/standardizers")
    return spark.read.schema(model.schema).parquet(path).filter(F.col("policy_version") == policy_version) \
        .select("policy_version", "offer_id", "arm_index", "n", "theta")


def model_roundtrip(spark: SparkSession, base_dir: str,
                    policy_version: str = "linear-frozen") -> DataFrame:
    """Save the fitted model and standardizer keyed by version, load them back by version."""
    p = Pipeline(spark, base_dir, "model_roundtrip")
    model = p.linear_model_table(policy_version).select("policy_version", "offer_id", "theta") \
        .withColumn("feature_order", F.array(*[F.lit(n) for n in features.MODEL_FEATURE_ORDER]))
    mpath, spath = f"{p.run_dir}/models", f"{p.run_dir}/standardizers"
    model.write.mode("overwrite").partitionBy("policy_version").parquet(mpath)
    standardizer = p.standardizer_table.withColumn("policy_version", F.lit(policy_version))
    standardizer.write.mode("overwrite").partitionBy("policy_version").parquet(spath)
    kept = spark.read.schema(standardizer.schema).parquet(spath).filter(F.col("policy_version") == policy_version)
    if sorted(map(str, kept.select(standardizer.columns).collect())) != sorted(map(str, standardizer.collect())):
        raise ValueError(f"the standardizer of {policy_version} was not read back as written")
    back = spark.read.schema(model.schema).parquet(mpath).filter(F.col("policy_version") == policy_version)
    return back.select("policy_version", "offer_id", "theta", "feature_order")


def decide_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frozen linear policy: the eligible offer with the highest ridge estimate."""
    p = Pipeline(spark, base_dir)
    return policies.decide_linear(p.contexts, p.offers, p.linear_model).select(
        "prospect_id", "offer_id", "arm_index", "score")


def decide_linucb(spark: SparkSession, base_dir: str, alpha: float = 0.5) -> DataFrame:
    """LinUCB choice per prospect: ridge estimate plus alpha times the confidence width."""
    p = Pipeline(spark, base_dir)
    return policies.decide_linucb(p.contexts, p.offers, p.linear_model, alpha).select(
        "prospect_id", "offer_id", "score")


def decision_records(spark: SparkSession, base_dir: str,
                     policy_version: str = "linear-frozen") -> DataFrame:
    """Full decision record per prospect with the scores of all offers and reason codes."""
    p = Pipeline(spark, base_dir)
    rec = policies.decision_records(p.contexts, p.offers, p.linear_model, policy_version)
    return rec.select("prospect_id", "policy_version", "offer_id", "arm_index", "score",
                      "eligible_offers", "scores", "reason_codes")


def off_policy_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """IPS and SNIPS of the frozen linear policy per logging policy version."""
    p = Pipeline(spark, base_dir, "off_policy_value")
    scored = policies.decide_linear(p.joined_log, p.offers, p.linear_model, prefix="target_")
    return evaluation.off_policy_value(scored, ["policy_version"]).select(
        "policy_version", "n", "logged_value", "ips", "snips", "match_rate")


def doubly_robust_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the linear policy beats the logging policy on later traffic than it was fitted on, per segment.

    Fitted before the log's median day and judged from it on.
    """
    p = Pipeline(spark, base_dir, "doubly_robust_value")
    later = F.col("day") >= drift_ops.median_day(p.saved_impressions)
    model = policies.load_linear_model(policies.solve_linear(policies.linear_stats(p.joined_log.where(~later), p.offers)))
    scored = policies.decide_linear(p.joined_log.where(later), p.offers, model, prefix="target_")
    return evaluation.doubly_robust_value(scored, "ctx_segment", policies.linear_scores(model, policies.model_inputs()))


def experiment_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether one logging policy earned more clicks or conversions than another, with an error margin over prospects."""
    return experiments.experiment_readout(Pipeline(spark, base_dir, "experiment_readout").labelled)


def check_propensities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the logged propensities are right, per logging policy and offer: coverage is then 1 apart from chance."""
    p = Pipeline(spark, base_dir, "check_propensities")
    log = p.join_contexts(p.saved_impressions.select("prospect_id", "policy_version", "offer_id", "propensity"))
    return experiments.check_propensities(log, p.offers)


def conversion_nowcast(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Conversions that each offer and day will end up with, estimated on day ``as_of`` (default: the log's last day)."""
    p = Pipeline(spark, base_dir, "conversion_nowcast")
    if as_of is None:
        as_of = p.saved_impressions.agg(F.max("day")).first()[0] or 0
    return nowcast.conversion_nowcast(p.labelled, as_of)


def weekly_retraining(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retrain every week on outcomes known by then, test on the week's traffic, and report drift.

    Each week's model is written under a version of its own.
    """
    p = Pipeline(spark, base_dir, "weekly_retraining")
    log = p.joined_log
    weeks = sorted(w for (w,) in log.select(F.floor(F.col("day") / retraining.WEEK).cast("int")).distinct().collect())
    first = log.agg(retraining.first_week(F.min("day") + ingest.CENSOR_DAYS)).first()[0]
    weeks = [w for w in weeks if w >= first]  # the others have nothing to learn from
    if not weeks:
        return spark.createDataFrame([], retraining.REPORT)
    table = p.stage("models", retraining.weekly_models(log, p.offers, weeks).withColumn(
        "policy_version", F.format_string("linear-week-%03d", "week")), partition_by="policy_version")
    models: dict[int, dict[str, policies.LinearArm]] = {w: {} for w in weeks}
    for r in table.collect():  # one row per week and catalog offer
        models[r.week][r.offer_id] = policies.LinearArm(int(r.n), tuple(r.theta), tuple(r.width))
    trained = table.groupBy("week").agg(F.sum("n").alias("n_train"))
    return retraining.weekly_report(retraining.weekly_values(log, p.offers, models), retraining.weekly_values(log, p.offers, models, weeks[0]),
                                    trained, retraining.weekly_drift(log, weeks))


def refresh_model(spark: SparkSession, base_dir: str, location: str | None = None, until: date | None = None) -> DataFrame:
    """Publish the linear policy anew after every delivery, with late outcomes counted: one row per delivery and offer.

    Deliveries are loaded as by ``refresh_rewards``, into the same tables. The training sums that each delivery adds are
    kept beside them, so a later run reads the log only for what is new; the models equal full refits on the
    labels of their day. Each delivery's model is written under its date as ``policy_version``.
    """
    p = Pipeline(spark, base_dir)
    root = location or lasting_dir(spark, base_dir, "rewards")
    tables = RewardTables(spark, root)
    tables.load(p.tables.impressions, p.tables.conversions, p.offers, until)
    dates = [d for (d,) in tables.deliveries().select("delivery_date").orderBy("delivery_date").collect()]
    if not dates:
        return spark.createDataFrame([], "delivery_date date, offer_id string, n bigint, successes bigint, theta array<double>")
    sums = store.read_if_exists(spark, f"{root}/training_sums")
    done = sums.agg(F.max("through")).first()[0] if sums is not None else None
    if done is None or done < dates[-1]:
        log = p.join_contexts(tables.outcomes())
        # One file holds all that a run adds, so a stopped run adds nothing. Its first row says how far it came.
        new = retraining.delivery_sums(log, done, dates[-1]).withColumn("through", F.lit(dates[-1]))
        mark = spark.createDataFrame([(dates[-1],)], "through date")
        store.append_file(new.unionByName(mark, allowMissingColumns=True), f"{root}/training_sums")
        sums = spark.read.parquet(f"{root}/training_sums")
    model = retraining.running_models(sums.drop("through").where("offer_id is not null"), p.offers, "delivery_date", dates)
    model = model.select(F.col("delivery_date").cast("string").alias("policy_version"), "delivery_date", "offer_id", "arm_index", "n", "successes",
                         F.when(F.col("n") > 0, F.col("theta")).otherwise(F.array_repeat(F.lit(0.0), policies.DIM)).alias("theta"))
    store.append_new(model, f"{root}/models", ["policy_version", "offer_id"], "policy_version")
    return spark.read.schema(model.schema).parquet(f"{root}/models").where(F.col("delivery_date") <= F.lit(dates[-1])).select(
        "delivery_date", "offer_id", "n", "successes", "theta")


def model_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelled value of the linear policy and of the best eligible offer, with lift over logging."""
    p = Pipeline(spark, base_dir, "model_value")
    log = p.joined_log.select("*", *[c.alias(f"_x{i}") for i, c in
                                     enumerate(policies.model_inputs()[: features.N_FEATURES])])
    xs = [F.col(f"_x{i}") for i in range(features.N_FEATURES)]
    log, values = features.with_offer_values(log, xs, F.col("subscribed"), p.response_models, p.offers)
    scored = policies.decide_linear(log, p.offers, p.linear_model, prefix="target_")
    best = evaluation.best_value(values, p.offers, F.col("eligible_offers"))
    out = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("conversion").cast("double")).alias("logged_value"),
        F.avg(evaluation.value_of(values, F.col("target_offer_id"))).alias("policy_value"),
        F.avg(best.getField("score")).alias("optimal_value"))
    lift = F.when(F.col("logged_value") == 0, F.lit(0.0)).otherwise(
        F.col("policy_value") / F.col("logged_value") - F.lit(1.0))
    return out.select("n", "logged_value", "policy_value", "optimal_value", lift.alias("lift"))


# ============================================================== audit trail reports


def _regret(p: Pipeline) -> DataFrame:
    return audit_ops.decision_regret(p.tables.decision_audit, p.valid_prospects, p.standardizer,
                                     p.response_models, p.offers)


def decision_regret(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelled regret of every audited decision against the best eligible offer."""
    return _regret(Pipeline(spark, base_dir)).select(
        "audit_id", "policy_version", "offer_id", "chosen_value", "best_offer", "best_value", "regret")


def policy_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per served policy: decisions, modelled reward and regret totals, share of optimal choices."""
    return audit_ops.policy_summary(_regret(Pipeline(spark, base_dir)))


def policy_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served policies ranked by total modelled regret."""
    return audit_ops.policy_leaderboard(audit_ops.policy_summary(_regret(Pipeline(spark, base_dir))))


def exploration_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised entropy of each served policy's offer choices over the catalog."""
    p = Pipeline(spark, base_dir)
    return audit_ops.exploration_entropy(p.tables.decision_audit, p.offers)


def exposure_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each offer within each segment for every served policy, zero-filled."""
    p = Pipeline(spark, base_dir)
    return audit_ops.exposure_by_segment(p.tables.decision_audit, p.valid_prospects, p.offers)


def value_disparity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean modelled reward per segment, min-over-max disparity and top offer share per policy."""
    return audit_ops.value_disparity(_regret(Pipeline(spark, base_dir)))


def learning_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running modelled reward and regret of each served policy by day."""
    return audit_ops.learning_curves(_regret(Pipeline(spark, base_dir)))


def audit_guardrail_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audited decisions that served an unknown offer or one the prospect was not eligible for."""
    p = Pipeline(spark, base_dir)
    return audit_ops.guardrail_breaches(p.tables.decision_audit, p.offers)


def attach_offer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog attributes and modelled value of the served offer for each audited decision."""
    p = Pipeline(spark, base_dir)
    return audit_ops.attach_offer(p.tables.decision_audit, p.valid_prospects, p.standardizer,
                                  p.response_models, p.offers, catalog.offers_frame(spark, p.offers))


def recent_decisions(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The last n audit records, oldest first."""
    return audit_ops.recent_decisions(Pipeline(spark, base_dir).tables.decision_audit, n)


def best_offer_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent modelled-best eligible offer per segment over the logged traffic."""
    p = Pipeline(spark, base_dir)
    imps = p.saved_impressions.select("event_id", "prospect_id")
    log = p.join_contexts(imps)
    log = log.select("*", *[c.alias(f"_x{i}") for i, c in
                            enumerate(policies.model_inputs()[: features.N_FEATURES])])
    xs = [F.col(f"_x{i}") for i in range(features.N_FEATURES)]
    log, values = features.with_offer_values(log, xs, F.col("subscribed"), p.response_models, p.offers)
    best = evaluation.best_value(values, p.offers, F.col("eligible_offers"))
    rows = log.select(F.col("ctx_segment").alias("segment"), best.getField("offer_id").alias("best"),
                      best.getField("arm_index").alias("arm"))
    counts = rows.groupBy("segment", "best", "arm").agg(F.count(F.lit(1)).alias("_c"))
    per_seg = counts.groupBy("segment").agg(
        F.sum("_c").alias("n"), F.max(F.struct("_c", (-F.col("arm")).alias("_neg"), "best")).alias("_top"))
    return per_seg.select("segment", F.col("_top.best").alias("offer_id"), F.col("n").cast("long").alias("n"),
                          (F.col("_top._c") / F.col("n")).alias("share"))


# ============================================================== requests and serving

def complete_contexts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request payloads parsed, with every absent context field filled from the defaults."""
    return req_ops.complete_contexts(Pipeline(spark, base_dir).tables.decision_requests)


def validate_contexts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every violated field constraint per request, in rule order."""
    return req_ops.validate_contexts(Pipeline(spark, base_dir).tables.decision_requests)


def undeclared_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category values of decision requests that the data dictionary does not declare."""
    return req_ops.undeclared_categories(complete_contexts(spark, base_dir))


def _serve(p: Pipeline, policy_version: str) -> tuple[DataFrame, DataFrame]:
    checked = req_ops.checked_requests(p.tables.decision_requests)
    decided = req_ops.decide_requests(checked, p.standardizer, p.offers, p.linear_model, policy_version)
    return decided, req_ops.rejections(checked)


def serve_decisions(spark: SparkSession, base_dir: str, policy_version: str = "linear-frozen") -> DataFrame:
    """Decide each valid request with the frozen linear model; reject the rest with reasons.

    Decisions are appended to the audit table; the audit id is stable across retries.
    """
    p = Pipeline(spark, base_dir, "serve_decisions")
    decided, rejected = _serve(p, policy_version)
    decided = p.stage("decisions", decided)
    rejected.write.mode("overwrite").parquet(f"{p.run_dir}/rejected")
    store.append_new(req_ops.audit_records(decided), f"{p.run_dir}/audit", ["audit_id"])
    return decided.select(*req_ops.SERVE_COLUMNS)


def audit_log(spark: SparkSession, base_dir: str, policy_version: str = "linear-frozen") -> DataFrame:
    """The append-only audit table after appending the same decision batch twice."""
    p = Pipeline(spark, base_dir, "audit_log")
    decided, _ = _serve(p, policy_version)
    records = p.stage("records", req_ops.audit_records(decided))
    path = f"{p.run_dir}/audit"
    store.append_new(records, path, ["audit_id"])
    store.append_new(records, path, ["audit_id"])
    return spark.read.parquet(path).select("audit_id", "logged_at", "request_id", "policy_version",
                                           "offer_id", "arm_index", "score", "eligible_offers",
                                           "reason_codes")


# ============================================================== evaluation cases and promotion

def _built_cases(p: Pipeline) -> DataFrame:
    return case_ops.build_cases(p.tables.golden_cases, p.standardizer, p.response_models, p.offers)


def build_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected action and reward of each evaluation case, default criteria filled."""
    return _built_cases(Pipeline(spark, base_dir)).select(
        "case_id", "category", "expected_action", "expected_reward", "criteria")


def _checked_cases(p: Pipeline) -> DataFrame:
    return case_ops.check_cases(_built_cases(p), p.offers, p.linear_model)


def check_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The frozen linear policy's choice on each case checked against all its criteria."""
    return _checked_cases(Pipeline(spark, base_dir, "check_cases"))


def case_pass_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case pass rate overall and per category."""
    return case_ops.case_pass_rates(_checked_cases(Pipeline(spark, base_dir, "case_pass_rates")))


def case_alpha_sensitivity(spark: SparkSession, base_dir: str,
                           alphas: tuple[float, ...] = (0.1, 0.5, 1.0, 2.0)) -> DataFrame:
    """How LinUCB's exploration weight changes which evaluation cases it passes."""
    p = Pipeline(spark, base_dir, "case_alpha_sensitivity")
    return case_ops.alpha_sensitivity(_built_cases(p), p.offers, p.linear_model, list(alphas))


def policy_scorecard(spark: SparkSession, base_dir: str, policy_version: str = "linear-frozen") -> DataFrame:
    """Scorecard of a fitted policy: modelled conversion, SNIPS, case pass rates, value disparity."""
    p = Pipeline(spark, base_dir, "policy_scorecard")
    log = p.joined_log.select("*", *[c.alias(f"_x{i}") for i, c in
                                     enumerate(policies.model_inputs()[: features.N_FEATURES])])
    xs = [F.col(f"_x{i}") for i in range(features.N_FEATURES)]
    log, values = features.with_offer_values(log, xs, F.col("subscribed"), p.response_models, p.offers)
    scored = policies.decide_linear(log, p.offers, p.linear_model, prefix="target_")
    scored = scored.withColumn("_tv", evaluation.value_of(values, F.col("target_offer_id")))
    ope = evaluation.ope_aggregates(F.col("target_offer_id"), F.col("offer_id"), F.col("propensity"),
                                    F.col("conversion"))
    overall = scored.agg(F.avg("_tv").alias("conversion"), ope[3])
    seg = scored.groupBy("ctx_segment").agg(F.avg("_tv").alias("_m")) \
        .agg((F.when(F.max("_m") == 0, F.lit(0.0)).otherwise(F.min("_m") / F.max("_m"))).alias("_disp"))
    rates = case_ops.case_pass_rates(_checked_cases(p))
    r = rates.agg(F.max(F.when(F.col("category") == "all", F.col("pass_rate"))).alias("_all"),
                  F.max(F.when(F.col("category") == "adversarial", F.col("pass_rate"))).alias("_adv"))
    # Three one-row aggregates side by side.
    one = overall.withColumn("_k", F.lit(1)).join(seg.withColumn("_k", F.lit(1)), "_k") \
        .join(r.withColumn("_k", F.lit(1)), "_k")
    return one.select(F.lit(policy_version).alias("policy_version"),
                      F.round("conversion", 5).alias("conversion"), F.round("snips", 5).alias("snips"),
                      F.round(F.coalesce("_all", F.lit(0.0)), 4).alias("golden_pass_rate"),
                      F.round(F.coalesce("_adv", F.lit(0.0)), 4).alias("adversarial_pass"),
                      F.round("_disp", 4).alias("fairness_disparity"))


def promotion_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each gate check of each candidate against the production incumbent."""
    return case_ops.gate_checks(Pipeline(spark, base_dir).tables.policy_versions)


def policy_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion decision per candidate: checks run, failed, hard failures, promote."""
    return case_ops.policy_review(case_ops.gate_checks(Pipeline(spark, base_dir).tables.policy_versions))


# ============================================================== profiling

def profile_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, duplicate rows and NULL cells of the raw prospect base."""
    return prof_ops.profile_integrity(Pipeline(spark, base_dir).tables.prospects)


def profile_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of missing-value tokens per column of the raw base."""
    return prof_ops.profile_missing(Pipeline(spark, base_dir).tables.prospects)


def target_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share per outcome class of the valid base."""
    return prof_ops.target_balance(Pipeline(spark, base_dir).valid_prospects)


def profile_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column."""
    return prof_ops.profile_numeric(Pipeline(spark, base_dir).valid_prospects)


def leakage_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the leaking call duration separates the outcome classes."""
    return prof_ops.leakage_profile(Pipeline(spark, base_dir).tables.prospects)


def histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-bin equal-width histogram of each numeric column of the valid base."""
    return prof_ops.histograms(Pipeline(spark, base_dir).valid_prospects)


def rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscription rate by job, contact, previous outcome and month."""
    return prof_ops.rate_by_category(Pipeline(spark, base_dir).valid_prospects)


def correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation matrix of the leakage-free numeric columns."""
    return prof_ops.correlations(Pipeline(spark, base_dir).valid_prospects)


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long report of the raw base: size, duplicates, missing tokens, target balance."""
    return prof_ops.data_quality_report(Pipeline(spark, base_dir).tables.prospects)


# ============================================================== drift

def split_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reference window before the median day of the clean log, current window from it."""
    return drift_ops.split_windows(Pipeline(spark, base_dir, "split_windows").saved_impressions)


def _windowed(p: Pipeline, labelled: bool) -> DataFrame:
    m = drift_ops.median_day(p.saved_impressions)
    if labelled:
        log = p.join_contexts(p.labelled.select("event_id", "prospect_id", "day", "conversion"))
    else:
        log = p.join_contexts(p.saved_impressions.select("event_id", "prospect_id", "day"))
    return log.withColumn("window", drift_ops.window_column(m))


def feature_psi(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """PSI of each context feature, current against reference window."""
    return drift_ops.feature_psi(_windowed(Pipeline(spark, base_dir), False), bins)


def flag_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-value drift of the six binary flags."""
    return drift_ops.flag_drift(_windowed(Pipeline(spark, base_dir), False))


def drift_monitoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature PSI, reward change and alerts between the two halves of the labelled log."""
    return drift_ops.drift_monitoring(_windowed(Pipeline(spark, base_dir), True))


def add_daily_summaries(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Summarise the features of the days that have no summary yet; all stored summaries, one row per day and feature.

    They lie below ``location``, or else where the last run over ``base_dir`` left them. A day whose number of clean
    impressions has changed since, by late arrivals, is summarised again, and its newest summary counts. Features are
    standardised on the prospect base: start a new location when that changes.
    """
    p = Pipeline(spark, base_dir, "add_daily_summaries")
    path = f"{location or lasting_dir(spark, base_dir, 'feature_summaries')}/days"
    schema = "day int, feature string, n bigint, cells array<struct<lo:double,hi:double,n:bigint>>, logged bigint, version int"
    stored = store.read_if_exists(spark, path)
    logged = {r.day: r.n for r in p.saved_impressions.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    done = {} if stored is None else {r.day: r for r in stored.groupBy("day").agg(
        F.max_by("logged", "version").alias("logged"), F.max("version").alias("version")).collect()}
    new = [(d, n, done[d].version + 1 if d in done else 0) for d, n in logged.items() if d not in done or done[d].logged != n]
    if new:
        log = p.join_contexts(p.saved_impressions.where(F.col("day").isin([d for d, _, _ in new])).select("day", "prospect_id"))
        made = summaries.summarise_days(p.stage("daily_values", summaries.daily_values(log)))
        days = spark.createDataFrame(new, "day int, logged bigint, version int")
        # Days without a known prospect have no summary, only a row that says so.
        days.join(made, "day", "left").select("day", "feature", "n", "cells", "logged", "version").write.mode("append").parquet(path)
    if not new and stored is None:
        return spark.createDataFrame([], schema).drop("logged", "version")
    rows = spark.read.schema(schema).parquet(path).where("feature is not null")
    newest = rows.groupBy("day", "feature").agg(F.max_by(F.struct("n", "cells"), "version").alias("s"))
    return newest.select("day", "feature", "s.n", "s.cells")


def drift_between_weeks(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """PSI of each feature between any two weeks of the log, from stored daily summaries alone."""
    return summaries.compare_weeks(add_daily_summaries(spark, base_dir, location))


# ============================================================== retrieval

def tfidf_index(spark: SparkSession, base_dir: str, stop_words: list[str] | None = None) -> DataFrame:
    """TF-IDF postings of the policy documents with L2-normalised weights."""
    postings, _ = retr_ops.tfidf_index(Pipeline(spark, base_dir).tables.policy_docs, stop_words)
    return postings


def _saved_index(p: Pipeline, stop_words: list[str] | None) -> tuple[DataFrame, DataFrame]:
    postings, idf = retr_ops.tfidf_index(p.tables.policy_docs, stop_words)
    return p.stage("postings", postings), p.stage("idf", idf)


def retrieve_top_k(spark: SparkSession, base_dir: str, k: int = 3,
                   stop_words: list[str] | None = None) -> DataFrame:
    """Top-k policy documents for each evaluation case's justification."""
    p = Pipeline(spark, base_dir, "retrieve_top_k")
    queries = p.tables.golden_cases.select(F.col("case_id").alias("query_id"), F.col("justification").alias("text"))
    return retr_ops.retrieve_top_k(queries, *_saved_index(p, stop_words), k, stop_words)


def ground_decisions(spark: SparkSession, base_dir: str, k: int = 3,
                     stop_words: list[str] | None = None) -> DataFrame:
    """Three cited policy documents and a brief of decision facts for each audited decision."""
    p = Pipeline(spark, base_dir, "ground_decisions")
    return retr_ops.ground_decisions(p.tables.decision_audit, *_saved_index(p, stop_words), k, stop_words)


# ============================================================== replay, sweep and funnel

def arm_stats_asof(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    """Pulls and conversions per offer known by each day, as available and as matured."""
    p = Pipeline(spark, base_dir)
    return bt_ops.arm_stats_asof(p.labelled, p.offers, days)


def policy_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay of the logged days for five policies, scored and ranked by mean regret."""
    p = Pipeline(spark, base_dir, "policy_backtest")
    return bt_ops.policy_backtest(p.joined_log, p.labelled, p.offers, p.response_models)


def policy_backtest_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learning curves of the replay: value and regret per policy and day, with running sums."""
    p = Pipeline(spark, base_dir, "policy_backtest_daily")
    return bt_ops.policy_backtest_daily(p.joined_log, p.labelled, p.offers, p.response_models)


def parameter_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensitivity of UCB to c and LinUCB to alpha on the logged traffic."""
    p = Pipeline(spark, base_dir, "parameter_sweep")
    return bt_ops.parameter_sweep(p.joined_log, p.offers, p.response_models, p.arm_stats_table,
                                  p.linear_model_table())


def funnel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exposure, click and conversion rates overall, per offer and per segment; converter delays."""
    p = Pipeline(spark, base_dir)
    return rep_ops.funnel_report(p.labelled, p.offers)


def segment_offer_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exposures, click and conversion rates per segment and offer, never-shown pairs included."""
    p = Pipeline(spark, base_dir)
    return rep_ops.segment_offer_rates(p.labelled, p.offers)


def conversion_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Converters per offer by delay in days and the share a 14-day labelling window keeps."""
    p = Pipeline(spark, base_dir)
    return rep_ops.conversion_delay_profile(p.labelled, ingest.CENSOR_DAYS)
