"""Reference SQL (DuckDB dialect) for the deterministic jobs, used to test them.

Each constant computes, from the raw tables registered as views under their own names, the
same rows as the job of the same name, written independently of the Spark code: plain
joins, window functions and aggregates. Tests run both and compare.
"""

from __future__ import annotations

# Valid prospects: text trimmed and lower-cased, NULL categories as 'unknown', exact repeats
# once, conflicting ids and rule breakers out.
_VALID = """
norm AS (
  SELECT DISTINCT prospect_id, age,
    coalesce(lower(trim(job)), 'unknown') AS job, coalesce(lower(trim(marital)), 'unknown') AS marital,
    coalesce(lower(trim(education)), 'unknown') AS education,
    coalesce(lower(trim("default")), 'unknown') AS "default",
    coalesce(lower(trim(housing)), 'unknown') AS housing, coalesce(lower(trim(loan)), 'unknown') AS loan,
    coalesce(lower(trim(contact)), 'unknown') AS contact, coalesce(lower(trim(month)), 'unknown') AS month,
    coalesce(lower(trim(day_of_week)), 'unknown') AS day_of_week,
    duration, campaign, pdays, previous, coalesce(lower(trim(poutcome)), 'unknown') AS poutcome,
    emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m, nr_employed,
    coalesce(lower(trim(y)), 'unknown') AS y
  FROM prospects
),
versions AS (SELECT *, count(*) OVER (PARTITION BY prospect_id) AS n_versions FROM norm),
valid AS (
  SELECT prospect_id, age, job, marital, education, "default", housing, loan, contact, month,
         day_of_week, campaign, pdays, previous, poutcome, emp_var_rate, cons_price_idx,
         cons_conf_idx, euribor3m, nr_employed, CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS subscribed
  FROM versions
  WHERE n_versions = 1 AND age BETWEEN 17 AND 120 AND campaign >= 1 AND previous >= 0
    AND y IN ('yes', 'no')
    AND age IS NOT NULL AND duration IS NOT NULL AND campaign IS NOT NULL AND pdays IS NOT NULL
    AND previous IS NOT NULL AND emp_var_rate IS NOT NULL AND cons_price_idx IS NOT NULL
    AND cons_conf_idx IS NOT NULL AND euribor3m IS NOT NULL AND nr_employed IS NOT NULL
)"""

# Clean impressions: offer ids normalised, one row per event id, unusable rows out.
_CLEAN_IMPRESSIONS = """
imp AS (
  SELECT DISTINCT ON (event_id) event_id, ts, day, prospect_id, segment,
         upper(trim(offer_id)) AS offer_id, n_eligible, propensity, click, policy_version, received_at
  FROM impressions ORDER BY event_id
),
clean AS (
  SELECT i.event_id, i.ts, i.day, i.prospect_id, i.segment, i.offer_id, o.arm_index, i.n_eligible,
         i.propensity, i.click, i.policy_version, i.received_at
  FROM imp i JOIN offers o ON i.offer_id = upper(trim(o.offer_id))
  WHERE i.prospect_id IS NOT NULL AND i.propensity > 0 AND i.propensity <= 1
)"""

_FIRST_CONVERSIONS = """
conv AS (
  SELECT c.event_id, c.conversion_id, c.converted_at
  FROM (SELECT DISTINCT ON (conversion_id) * FROM conversions ORDER BY conversion_id) c
  JOIN clean i ON c.event_id = i.event_id
  WHERE i.click = 1 AND c.converted_at >= i.ts
),
first_conv AS (
  SELECT event_id, arg_min(conversion_id, (converted_at, conversion_id)) AS conversion_id,
         min(converted_at) AS converted_at, count(*) AS n_reports
  FROM conv GROUP BY event_id
)"""

_LABELLED = """
labelled AS (
  SELECT i.event_id, i.day, i.prospect_id, i.offer_id, i.propensity, i.click,
         CASE WHEN f.event_id IS NULL THEN 0 ELSE 1 END AS conversion,
         CASE WHEN f.event_id IS NULL THEN 14
              ELSE CAST(datediff('day', CAST(i.ts AS DATE), CAST(f.converted_at AS DATE)) AS INTEGER) END
           AS reward_delay_days,
         f.event_id IS NULL AS censored, i.segment, i.n_eligible, i.arm_index, i.policy_version
  FROM clean i LEFT JOIN first_conv f ON i.event_id = f.event_id
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


INGEST_PROSPECTS_SQL = _with(_VALID) + "\nSELECT * FROM valid"

SEGMENT_CLIENTS_SQL = _with(_VALID) + """
SELECT prospect_id,
       CASE WHEN age < 35 THEN 'young' WHEN age < 60 THEN 'mid' ELSE 'senior' END
       || CASE WHEN job IN ('admin.', 'management', 'entrepreneur', 'self-employed') THEN '_wc' ELSE '_nwc' END
       AS segment
FROM valid"""

# The catalog's suitability rules, written out as the offers table states them.
ELIGIBLE_OFFERS_SQL = _with(_VALID) + """,
flags AS (
  SELECT prospect_id, list_filter([
    'O1', 'O2',
    CASE WHEN "default" <> 'yes' THEN 'O3' END,
    CASE WHEN "default" <> 'yes' AND age BETWEEN 21 AND 65 THEN 'O4' END,
    CASE WHEN "default" <> 'yes' AND age >= 30 THEN 'O5' END,
    'O6',
    CASE WHEN age >= 25 THEN 'O7' END,
    CASE WHEN job IN ('admin.', 'management', 'entrepreneur', 'self-employed') AND age >= 30 THEN 'O8' END
  ], lambda x: x IS NOT NULL) AS eligible
  FROM valid
)
SELECT prospect_id, eligible, CAST(len(eligible) AS INTEGER) AS n_eligible FROM flags"""

FIT_STANDARDIZER_SQL = _with(_VALID) + """,
long AS (
  SELECT 'age' AS feature, CAST(age AS DOUBLE) AS v FROM valid
  UNION ALL SELECT 'previous', CAST(previous AS DOUBLE) FROM valid
  UNION ALL SELECT 'emp_var_rate', emp_var_rate FROM valid
  UNION ALL SELECT 'euribor3m', euribor3m FROM valid
  UNION ALL SELECT 'cons_conf_idx', cons_conf_idx FROM valid
)
SELECT feature, avg(v) AS mean,
       CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS std
FROM long GROUP BY feature"""

TARGET_BALANCE_SQL = _with(_VALID) + """
SELECT subscribed, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM valid GROUP BY subscribed"""

RATE_BY_CATEGORY_SQL = _with(_VALID) + """,
long AS (
  SELECT 'job' AS "column", job AS value, subscribed FROM valid
  UNION ALL SELECT 'contact', contact, subscribed FROM valid
  UNION ALL SELECT 'poutcome', poutcome, subscribed FROM valid
  UNION ALL SELECT 'month', month, subscribed FROM valid
)
SELECT "column", value, count(*) AS rows, avg(subscribed) AS rate FROM long GROUP BY "column", value"""

PROFILE_NUMERIC_SQL = _with(_VALID) + """,
long AS (
  SELECT unnest(['age', 'campaign', 'pdays', 'previous', 'emp_var_rate', 'cons_price_idx',
                 'cons_conf_idx', 'euribor3m', 'nr_employed', 'subscribed']) AS "column",
         unnest([CAST(age AS DOUBLE), campaign, pdays, previous, emp_var_rate, cons_price_idx,
                 cons_conf_idx, euribor3m, nr_employed, subscribed]) AS v
  FROM valid
)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM long GROUP BY "column\""""

PROFILE_INTEGRITY_SQL = """
WITH full_groups AS (SELECT count(*) AS c FROM prospects GROUP BY ALL_COLUMNS_PLACEHOLDER),
content_groups AS (SELECT count(*) AS c FROM prospects GROUP BY CONTENT_COLUMNS_PLACEHOLDER)
SELECT (SELECT count(*) FROM prospects) AS rows, CAST(22 AS INTEGER) AS columns_raw,
       (SELECT CAST(sum(c - 1) AS BIGINT) FROM full_groups) AS duplicate_rows,
       (SELECT CAST(sum(c - 1) AS BIGINT) FROM content_groups) AS duplicate_content,
       (SELECT CAST(sum(NULL_CELLS_PLACEHOLDER) AS BIGINT) FROM prospects) AS missing_cells
"""
_PROSPECT_COLUMNS = ["prospect_id", "age", "job", "marital", "education", '"default"', "housing", "loan",
                     "contact", "month", "day_of_week", "duration", "campaign", "pdays", "previous",
                     "poutcome", "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m",
                     "nr_employed", "y"]
PROFILE_INTEGRITY_SQL = (PROFILE_INTEGRITY_SQL
                         .replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(_PROSPECT_COLUMNS))
                         .replace("CONTENT_COLUMNS_PLACEHOLDER", ", ".join(_PROSPECT_COLUMNS[1:]))
                         .replace("NULL_CELLS_PLACEHOLDER",
                                  " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _PROSPECT_COLUMNS)))

PROFILE_MISSING_SQL = """
WITH long AS (
  SELECT unnest(['job', 'marital', 'education', 'default', 'housing', 'loan', 'contact', 'month',
                 'day_of_week', 'poutcome', 'y']) AS "column",
         unnest([job, marital, education, "default", housing, loan, contact, month, day_of_week,
                 poutcome, y]) AS v
  FROM prospects
),
tokens AS (
  SELECT "column", count(*) FILTER (WHERE v IS NULL OR lower(trim(v)) = 'unknown') AS count FROM long GROUP BY "column"
  UNION ALL SELECT 'pdays', count(*) FILTER (WHERE pdays = 999) FROM prospects
)
SELECT "column", count, count / (SELECT count(*) FROM prospects) AS share FROM tokens WHERE count > 0"""

INGEST_IMPRESSIONS_SQL = _with(_CLEAN_IMPRESSIONS) + "\nSELECT * FROM clean"

INGEST_CONVERSIONS_SQL = _with(_CLEAN_IMPRESSIONS, _FIRST_CONVERSIONS) + "\nSELECT * FROM first_conv"

LABEL_REWARDS_SQL = _with(_CLEAN_IMPRESSIONS, _FIRST_CONVERSIONS, _LABELLED) + """
SELECT event_id, day, prospect_id, offer_id, propensity, click, conversion, reward_delay_days,
       day + reward_delay_days AS reward_available_day, censored
FROM labelled"""

ARM_STATS_SQL = _with(_CLEAN_IMPRESSIONS, _FIRST_CONVERSIONS, _LABELLED) + """
SELECT upper(trim(o.offer_id)) AS offer_id, o.arm_index, count(l.event_id) AS n,
       CAST(coalesce(sum(l.conversion), 0) AS BIGINT) AS successes,
       CASE WHEN count(l.event_id) = 0 THEN 0.0 ELSE coalesce(sum(l.conversion), 0) / count(l.event_id) END AS mean
FROM offers o LEFT JOIN labelled l ON l.offer_id = upper(trim(o.offer_id))
GROUP BY 1, 2"""

ARM_STATS_ASOF_SQL = _with(_CLEAN_IMPRESSIONS, _FIRST_CONVERSIONS, _LABELLED) + """,
known AS (
  SELECT 'available' AS mode, offer_id, day + reward_delay_days AS known_day, conversion FROM labelled
  UNION ALL SELECT 'matured', offer_id, day + 14, conversion FROM labelled
),
grid AS (
  SELECT m.mode, d.day, upper(trim(o.offer_id)) AS offer_id
  FROM (VALUES ('available'), ('matured')) m(mode), range(0, 90) d(day), offers o
)
SELECT g.mode, CAST(g.day AS INTEGER) AS day, g.offer_id, count(k.known_day) AS n,
       CAST(coalesce(sum(k.conversion), 0) AS BIGINT) AS successes,
       CASE WHEN count(k.known_day) = 0 THEN 0.0 ELSE coalesce(sum(k.conversion), 0) / count(k.known_day) END AS mean
FROM grid g LEFT JOIN known k ON k.mode = g.mode AND k.offer_id = g.offer_id AND k.known_day <= g.day
GROUP BY 1, 2, 3"""

SPLIT_WINDOWS_SQL = _with(_CLEAN_IMPRESSIONS) + """
SELECT event_id, CASE WHEN day < (SELECT quantile_cont(day, 0.5) FROM clean) THEN 'reference' ELSE 'current' END AS window
FROM clean"""

FUNNEL_REPORT_SQL = _with(_CLEAN_IMPRESSIONS, _FIRST_CONVERSIONS, _LABELLED) + """
SELECT 'all' AS level, '' AS key, count(*) AS exposures, avg(click) AS click_rate,
       avg(conversion) AS conversion_rate, avg(n_eligible) AS mean_eligible,
       avg(reward_delay_days) FILTER (WHERE conversion = 1) AS delay_mean,
       quantile_cont(reward_delay_days, 0.5) FILTER (WHERE conversion = 1) AS delay_median,
       max(reward_delay_days) FILTER (WHERE conversion = 1) AS delay_max
FROM labelled
UNION ALL
SELECT 'offer', upper(trim(o.offer_id)), count(l.event_id), avg(l.click), avg(l.conversion), avg(l.n_eligible),
       NULL, NULL, NULL
FROM offers o LEFT JOIN labelled l ON l.offer_id = upper(trim(o.offer_id)) GROUP BY 2
UNION ALL
SELECT 'segment', coalesce(segment, 'unknown'), count(*), avg(click), avg(conversion), avg(n_eligible),
       NULL, NULL, NULL
FROM labelled GROUP BY 2"""

_AUDIT = """
audit AS (SELECT DISTINCT ON (audit_id) * FROM decision_audit ORDER BY audit_id)"""

EXPLORATION_ENTROPY_SQL = _with(_AUDIT) + """,
pulls AS (
  SELECT a.policy_version, upper(trim(a.offer_id)) AS offer_id, count(*) AS c
  FROM audit a JOIN offers o ON upper(trim(a.offer_id)) = upper(trim(o.offer_id))
  GROUP BY 1, 2
),
tot AS (SELECT policy_version, sum(c) AS decisions FROM pulls GROUP BY 1)
SELECT p.policy_version, CAST(t.decisions AS BIGINT) AS decisions,
       -sum((p.c / t.decisions) * ln(p.c / t.decisions)) / ln((SELECT count(*) FROM offers)) AS entropy
FROM pulls p JOIN tot t USING (policy_version) GROUP BY p.policy_version, t.decisions"""

RECENT_DECISIONS_SQL = _with(_AUDIT) + """,
last_n AS (
  SELECT * FROM audit ORDER BY logged_at DESC, audit_id DESC LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY logged_at, audit_id) AS INTEGER) AS rank, audit_id, logged_at,
       policy_version, offer_id, score
FROM last_n"""

PROMOTION_GATE_SQL = """
WITH inc AS (SELECT coalesce(conversion, 0) AS conversion, coalesce(fairness_disparity, 0) AS disparity
             FROM policy_versions WHERE stage = 'production'),
cand AS (SELECT policy_version, coalesce(conversion, 0) AS conversion,
                coalesce(golden_pass_rate, 0) AS golden, coalesce(adversarial_pass, 0) AS adversarial,
                coalesce(fairness_disparity, 0) AS disparity
         FROM policy_versions WHERE stage = 'candidate'),
checks AS (
  SELECT policy_version, 'adversarial' AS "check", adversarial AS value, 1.0 AS threshold, true AS hard FROM cand
  UNION ALL SELECT policy_version, 'golden', golden, 0.85, false FROM cand
  UNION ALL SELECT policy_version, 'disparity', disparity, 0.20, false FROM cand
  UNION ALL SELECT c.policy_version, 'conversion', c.conversion, i.conversion - 0.005, false FROM cand c, inc i
  UNION ALL SELECT c.policy_version, 'disparity_vs_incumbent', c.disparity, i.disparity - 0.05, false FROM cand c, inc i
)
SELECT policy_version, "check", value, threshold, value >= threshold AS passed, hard FROM checks"""

POLICY_REVIEW_SQL = """
WITH gate AS (""" + PROMOTION_GATE_SQL.replace("WITH inc", "WITH inc", 1).strip().replace("\n", "\n  ") + """)
SELECT policy_version, CAST(count(*) AS INTEGER) AS n_checks,
       CAST(count(*) FILTER (WHERE NOT passed) AS INTEGER) AS n_failed,
       bool_or(hard AND NOT passed) AS hard_failed, bool_and(passed) AS promote
FROM gate GROUP BY policy_version"""

# Standardizer, the eleven context values, and the response model's funnel for every offer.
_FUNNEL = """
stdz AS (
  SELECT avg(age) AS am, coalesce(nullif(stddev_pop(age), 0), 1) AS asd,
         avg(previous) AS pm, coalesce(nullif(stddev_pop(previous), 0), 1) AS psd,
         avg(emp_var_rate) AS em, coalesce(nullif(stddev_pop(emp_var_rate), 0), 1) AS esd,
         avg(euribor3m) AS um, coalesce(nullif(stddev_pop(euribor3m), 0), 1) AS usd,
         avg(cons_conf_idx) AS cm, coalesce(nullif(stddev_pop(cons_conf_idx), 0), 1) AS csd
  FROM valid
),
feats AS (
  SELECT v.prospect_id, v.subscribed, v.age, v.job, v."default",
    CASE WHEN v.age < 35 THEN 'young' WHEN v.age < 60 THEN 'mid' ELSE 'senior' END
      || CASE WHEN v.job IN ('admin.', 'management', 'entrepreneur', 'self-employed') THEN '_wc' ELSE '_nwc' END
      AS segment,
    [(v.age - s.am) / s.asd, (v.previous - s.pm) / s.psd, (v.emp_var_rate - s.em) / s.esd,
     (v.euribor3m - s.um) / s.usd, (v.cons_conf_idx - s.cm) / s.csd,
     CASE WHEN v.pdays <> 999 THEN 1.0 ELSE 0.0 END, CASE WHEN v.poutcome = 'success' THEN 1.0 ELSE 0.0 END,
     CASE WHEN v.contact = 'cellular' THEN 1.0 ELSE 0.0 END,
     CASE WHEN v.education = 'university.degree' THEN 1.0 ELSE 0.0 END,
     CASE WHEN v.job IN ('admin.', 'management', 'entrepreneur', 'self-employed') THEN 1.0 ELSE 0.0 END,
     CASE WHEN v.age >= 60 THEN 1.0 ELSE 0.0 END] AS x
  FROM valid v, stdz s
),
catalog AS (SELECT upper(trim(offer_id)) AS offer_id, arm_index FROM offers),
coefs AS (SELECT upper(trim(offer_id)) AS offer_id, outcome, bias, weights, receptive FROM response_coefs),
funnel AS (
  SELECT f.prospect_id, o.offer_id, o.arm_index,
    least(greatest(1 / (1 + exp(-(cc.bias + list_dot_product(cc.weights, f.x)))), 0.03), 0.75) AS p_click,
    least(greatest(1 / (1 + exp(-(cv.bias + list_dot_product(cv.weights, f.x) + f.subscribed * cv.receptive))),
                   0.01), 0.60) AS p_conv
  FROM feats f CROSS JOIN catalog o
  JOIN coefs cc ON cc.offer_id = o.offer_id AND cc.outcome = 'click'
  JOIN coefs cv ON cv.offer_id = o.offer_id AND cv.outcome = 'conversion'
),
valued AS (SELECT *, p_click * p_conv AS value FROM funnel),
elig AS (
  SELECT prospect_id, list_filter([
    'O1', 'O2',
    CASE WHEN "default" <> 'yes' THEN 'O3' END,
    CASE WHEN "default" <> 'yes' AND age BETWEEN 21 AND 65 THEN 'O4' END,
    CASE WHEN "default" <> 'yes' AND age >= 30 THEN 'O5' END,
    'O6',
    CASE WHEN age >= 25 THEN 'O7' END,
    CASE WHEN job IN ('admin.', 'management', 'entrepreneur', 'self-employed') AND age >= 30 THEN 'O8' END
  ], lambda x: x IS NOT NULL) AS eligible
  FROM valid
),
best AS (
  SELECT v.prospect_id, arg_max(v.offer_id, (v.value, -v.arm_index)) AS best_offer, max(v.value) AS best_value
  FROM valued v JOIN elig e ON e.prospect_id = v.prospect_id AND list_contains(e.eligible, v.offer_id)
  GROUP BY v.prospect_id
)"""

FUNNEL_SCORES_SQL = _with(_VALID, _FUNNEL) + """
SELECT prospect_id, offer_id, p_click, p_conv, value FROM valued"""

CONTEXT_FEATURES_SQL = _with(_VALID, _FUNNEL) + """
SELECT prospect_id, x AS features FROM feats"""

OFFER_CANDIDATES_SQL = _with(_VALID, _FUNNEL) + """
SELECT e.prospect_id, o.offer_id, o.arm_index, o.product, o.channel
FROM (SELECT prospect_id, unnest(eligible) AS offer_id FROM elig) e
JOIN (SELECT upper(trim(offer_id)) AS offer_id, arm_index, product, channel FROM offers) o USING (offer_id)"""

_REGRET = """
regret AS (
  SELECT a.audit_id, a.policy_version, upper(trim(a.offer_id)) AS offer_id, a.logged_at, f.segment,
         c.value AS chosen_value, b.best_offer, b.best_value, b.best_value - c.value AS regret
  FROM audit a
  JOIN best b ON b.prospect_id = a.prospect_id
  JOIN feats f ON f.prospect_id = a.prospect_id
  LEFT JOIN valued c ON c.prospect_id = a.prospect_id AND c.offer_id = upper(trim(a.offer_id))
)"""

DECISION_REGRET_SQL = _with(_VALID, _FUNNEL, _AUDIT, _REGRET) + """
SELECT audit_id, policy_version, offer_id, chosen_value, best_offer, best_value, regret FROM regret"""

POLICY_SUMMARY_SQL = _with(_VALID, _FUNNEL, _AUDIT, _REGRET) + """
SELECT policy_version, count(*) AS decisions, sum(chosen_value) AS total_value,
       avg(chosen_value) AS conversion_rate, sum(regret) AS total_regret, avg(regret) AS mean_regret,
       avg(CASE WHEN regret = 0 THEN 1.0 ELSE 0.0 END) AS optimal_share
FROM regret WHERE chosen_value IS NOT NULL GROUP BY policy_version"""

POLICY_LEADERBOARD_SQL = "SELECT policy_version, total_regret, conversion_rate, " \
    "CAST(rank() OVER (ORDER BY total_regret) AS INTEGER) AS rank FROM (" + POLICY_SUMMARY_SQL + ")"

VALUE_DISPARITY_SQL = _with(_VALID, _FUNNEL, _AUDIT, _REGRET) + """,
seg AS (
  SELECT policy_version, segment, round(avg(chosen_value), 5) AS mean_value
  FROM regret WHERE chosen_value IS NOT NULL GROUP BY 1, 2
),
disp AS (
  SELECT policy_version, CASE WHEN max(mean_value) = 0 THEN 0.0 ELSE min(mean_value) / max(mean_value) END AS disparity
  FROM seg GROUP BY 1
),
shares AS (
  SELECT policy_version, offer_id, count(*) / sum(count(*)) OVER (PARTITION BY policy_version) AS share
  FROM regret WHERE chosen_value IS NOT NULL GROUP BY 1, 2
),
top AS (SELECT policy_version, max(share) AS top_offer_share FROM shares GROUP BY 1)
SELECT s.policy_version, s.segment, s.mean_value, d.disparity, t.top_offer_share
FROM seg s JOIN disp d USING (policy_version) JOIN top t USING (policy_version)"""

LEARNING_CURVES_SQL = _with(_VALID, _FUNNEL, _AUDIT, _REGRET) + """,
daily AS (
  SELECT policy_version, CAST(datediff('day', DATE '2024-03-01', CAST(logged_at AS DATE)) AS INTEGER) AS day,
         count(*) AS decisions, sum(chosen_value) AS v, sum(regret) AS r
  FROM regret WHERE chosen_value IS NOT NULL GROUP BY 1, 2
),
span AS (SELECT policy_version, min(day) AS lo, max(day) AS hi FROM daily GROUP BY 1),
grid AS (SELECT policy_version, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS day FROM span)
SELECT g.policy_version, g.day, coalesce(d.decisions, 0) AS decisions,
       sum(coalesce(d.v, 0)) OVER w AS cum_value, sum(coalesce(d.r, 0)) OVER w AS cum_regret
FROM grid g LEFT JOIN daily d USING (policy_version, day)
WINDOW w AS (PARTITION BY g.policy_version ORDER BY g.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

EXPOSURE_BY_SEGMENT_SQL = _with(_VALID, _FUNNEL, _AUDIT) + """,
rows AS (
  SELECT a.policy_version, f.segment, upper(trim(a.offer_id)) AS offer_id
  FROM audit a JOIN feats f ON f.prospect_id = a.prospect_id
  WHERE upper(trim(a.offer_id)) IN (SELECT offer_id FROM catalog)
),
totals AS (SELECT policy_version, segment, count(*) AS total FROM rows GROUP BY 1, 2),
counts AS (SELECT policy_version, segment, offer_id, count(*) AS c FROM rows GROUP BY 1, 2, 3)
SELECT t.policy_version, t.segment, o.offer_id, round(coalesce(c.c, 0) / t.total, 4) AS share
FROM totals t CROSS JOIN catalog o
LEFT JOIN counts c ON c.policy_version = t.policy_version AND c.segment = t.segment AND c.offer_id = o.offer_id"""

ATTACH_OFFER_SQL = _with(_VALID, _FUNNEL, _AUDIT) + """
SELECT a.audit_id, upper(trim(a.offer_id)) AS offer_id, o.product, o.channel, o.message_tone, v.value
FROM audit a
LEFT JOIN (SELECT upper(trim(offer_id)) AS offer_id, product, channel, message_tone FROM offers) o
  ON o.offer_id = upper(trim(a.offer_id))
LEFT JOIN valued v ON v.prospect_id = a.prospect_id AND v.offer_id = upper(trim(a.offer_id))"""

BEST_OFFER_BY_SEGMENT_SQL = _with(_VALID, _FUNNEL, _CLEAN_IMPRESSIONS) + """,
per_imp AS (
  SELECT f.segment, b.best_offer, c.arm_index
  FROM clean i JOIN feats f ON f.prospect_id = i.prospect_id
  JOIN best b ON b.prospect_id = i.prospect_id
  JOIN catalog c ON c.offer_id = b.best_offer
),
counts AS (SELECT segment, best_offer, arm_index, count(*) AS c FROM per_imp GROUP BY 1, 2, 3)
SELECT segment, arg_max(best_offer, (c, -arm_index)) AS offer_id, CAST(sum(c) AS BIGINT) AS n,
       max(c) / sum(c) AS share
FROM counts GROUP BY segment"""

AUDIT_GUARDRAIL_BREACHES_SQL = _with(_AUDIT) + """,
checked AS (
  SELECT audit_id, policy_version, upper(trim(offer_id)) AS offer_id, eligible_offers,
    list_filter([
      'O1', 'O2',
      CASE WHEN context."default" <> 'yes' THEN 'O3' END,
      CASE WHEN context."default" <> 'yes' AND context.age BETWEEN 21 AND 65 THEN 'O4' END,
      CASE WHEN context."default" <> 'yes' AND context.age >= 30 THEN 'O5' END,
      'O6',
      CASE WHEN context.age >= 25 THEN 'O7' END,
      CASE WHEN context.job IN ('admin.', 'management', 'entrepreneur', 'self-employed')
                AND context.age >= 30 THEN 'O8' END
    ], lambda x: x IS NOT NULL) AS allowed
  FROM audit
)
SELECT audit_id, policy_version, offer_id,
       CASE WHEN offer_id NOT IN (SELECT upper(trim(offer_id)) FROM offers) THEN 'unknown_offer'
            ELSE 'ineligible' END AS reason,
       coalesce(list_contains(eligible_offers, offer_id), false) AS listed
FROM checked
WHERE offer_id NOT IN (SELECT upper(trim(offer_id)) FROM offers) OR NOT list_contains(allowed, offer_id)"""


SEGMENT_OFFER_RATES_SQL = _with(_CLEAN_IMPRESSIONS, _FIRST_CONVERSIONS, _LABELLED) + """,
agg AS (
  SELECT coalesce(segment, 'unknown') AS segment, offer_id, count(*) AS n, avg(click) AS click_rate,
         avg(conversion) AS conversion_rate
  FROM labelled GROUP BY 1, 2
),
grid AS (SELECT s.segment, upper(trim(o.offer_id)) AS offer_id FROM (SELECT DISTINCT segment FROM agg) s, offers o)
SELECT g.segment, g.offer_id, coalesce(a.n, 0) AS exposures, a.click_rate, a.conversion_rate
FROM grid g LEFT JOIN agg a USING (segment, offer_id)"""

CONVERSION_DELAY_PROFILE_SQL = _with(_CLEAN_IMPRESSIONS, _FIRST_CONVERSIONS, _LABELLED) + """,
g AS (SELECT offer_id, reward_delay_days, count(*) AS converters FROM labelled WHERE conversion = 1 GROUP BY 1, 2)
SELECT offer_id, reward_delay_days AS delay_days, converters,
       sum(converters) OVER (PARTITION BY offer_id ORDER BY reward_delay_days
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(converters) OVER (PARTITION BY offer_id) AS cumulative_share,
       reward_delay_days <= 14 AS within_window
FROM g"""


# Ridge fit per offer on the labelled log joined to contexts: A = I + sum x x^T and b = sum r x
# with x the eleven features and a trailing 1, then theta = A^-1 b by Gauss-Jordan elimination
# on [A | b | I], one pivot step per common table expression (A is positive definite), which
# leaves theta in column 12 and A^-1 in columns 13 to 24.
_DIM = 12


def _gauss_jordan_steps() -> str:
    steps = []
    for k in range(_DIM):
        steps.append(f"""
gj{k + 1} AS (
  SELECT g.offer_id, g.i, g.j,
         CASE WHEN g.i = {k} THEN g.v / p.v ELSE g.v - f.v * r.v / p.v END AS v
  FROM gj{k} g
  JOIN gj{k} p ON p.offer_id = g.offer_id AND p.i = {k} AND p.j = {k}
  JOIN gj{k} r ON r.offer_id = g.offer_id AND r.i = {k} AND r.j = g.j
  JOIN gj{k} f ON f.offer_id = g.offer_id AND f.i = g.i AND f.j = {k}
)""")
    return ",".join(steps)


_RIDGE = """
fitlog AS (
  SELECT l.event_id, l.offer_id, l.conversion, l.propensity, l.policy_version, f.segment, f.prospect_id,
         list_concat(f.x, [1.0]) AS x
  FROM labelled l JOIN feats f ON f.prospect_id = l.prospect_id
),
counts AS (SELECT offer_id, count(*) AS n FROM fitlog GROUP BY offer_id),
gram AS (
  SELECT offer_id, ti.i, tj.j, sum(x[ti.i + 1] * x[tj.j + 1]) AS s
  FROM fitlog, range(12) ti(i), range(12) tj(j) GROUP BY offer_id, ti.i, tj.j
),
rx AS (SELECT offer_id, ti.i, sum(conversion * x[ti.i + 1]) AS s FROM fitlog, range(12) ti(i) GROUP BY offer_id, ti.i),
acells AS (
  SELECT c.offer_id, ti.i, tj.j, coalesce(g.s, 0) + CASE WHEN ti.i = tj.j THEN 1.0 ELSE 0.0 END AS v
  FROM catalog c, range(12) ti(i), range(12) tj(j)
  LEFT JOIN gram g ON g.offer_id = c.offer_id AND g.i = ti.i AND g.j = tj.j
),
bcells AS (
  SELECT c.offer_id, ti.i, coalesce(r.s, 0.0) AS v
  FROM catalog c, range(12) ti(i) LEFT JOIN rx r ON r.offer_id = c.offer_id AND r.i = ti.i
),
gj0 AS (
  SELECT offer_id, i, j, v FROM acells
  UNION ALL SELECT offer_id, i, 12 AS j, v FROM bcells
  UNION ALL SELECT c.offer_id, ti.i, 13 + tj.j, CASE WHEN ti.i = tj.j THEN 1.0 ELSE 0.0 END
  FROM catalog c, range(12) ti(i), range(12) tj(j)
),
""" + _gauss_jordan_steps() + """,
theta AS (SELECT offer_id, list(v ORDER BY i) AS theta FROM gj12 WHERE j = 12 GROUP BY offer_id),
scored AS (
  SELECT f.prospect_id, c.offer_id, c.arm_index, list_dot_product(t.theta, list_concat(f.x, [1.0])) AS score
  FROM feats f CROSS JOIN catalog c JOIN theta t ON t.offer_id = c.offer_id
),
target AS (
  SELECT s.prospect_id, arg_max(s.offer_id, (s.score, -s.arm_index)) AS offer_id,
         arg_max(s.arm_index, (s.score, -s.arm_index)) AS arm_index, max(s.score) AS score
  FROM scored s JOIN elig e ON e.prospect_id = s.prospect_id AND list_contains(e.eligible, s.offer_id)
  GROUP BY s.prospect_id
),
ope AS (
  SELECT l.*, t.offer_id AS target, CASE WHEN t.offer_id = l.offer_id THEN 1.0 / l.propensity ELSE 0.0 END AS w
  FROM fitlog l JOIN target t ON t.prospect_id = l.prospect_id
)"""

_OPE_COLUMNS = """count(*) AS n, avg(conversion) AS logged_value, avg(w * conversion) AS ips,
       CASE WHEN sum(w) = 0 THEN 0.0 ELSE sum(w * conversion) / sum(w) END AS snips,
       avg(CASE WHEN target = offer_id THEN 1.0 ELSE 0.0 END) AS match_rate"""

_RIDGE_WITH = _with(_VALID, _FUNNEL, _CLEAN_IMPRESSIONS, _FIRST_CONVERSIONS, _LABELLED, _RIDGE)

LINEAR_STATS_SQL = _RIDGE_WITH + """
SELECT c.offer_id, coalesce(n.n, 0) AS n,
       (SELECT list(v ORDER BY i, j) FROM acells a WHERE a.offer_id = c.offer_id) AS a,
       (SELECT list(v ORDER BY i) FROM bcells b WHERE b.offer_id = c.offer_id) AS b
FROM catalog c LEFT JOIN counts n USING (offer_id)"""

FIT_LINEAR_POLICY_SQL = _RIDGE_WITH + """
SELECT 'linear-frozen' AS policy_version, c.offer_id, c.arm_index, coalesce(n.n, 0) AS n, t.theta
FROM catalog c JOIN theta t USING (offer_id) LEFT JOIN counts n USING (offer_id)"""

DECIDE_LINEAR_SQL = _RIDGE_WITH + """
SELECT prospect_id, offer_id, arm_index, score FROM target"""

OFF_POLICY_VALUE_SQL = _RIDGE_WITH + """
SELECT policy_version, """ + _OPE_COLUMNS + """ FROM ope GROUP BY policy_version"""

SEGMENT_POLICY_VALUE_SQL = _RIDGE_WITH + """
SELECT segment, """ + _OPE_COLUMNS + """ FROM ope GROUP BY segment"""

MODEL_VALUE_SQL = _RIDGE_WITH + """,
valued_log AS (
  SELECT o.conversion, tv.value AS policy_value, b.best_value
  FROM ope o JOIN valued tv ON tv.prospect_id = o.prospect_id AND tv.offer_id = o.target
  JOIN best b ON b.prospect_id = o.prospect_id
)
SELECT count(*) AS n, avg(conversion) AS logged_value, avg(policy_value) AS policy_value,
       avg(best_value) AS optimal_value,
       CASE WHEN avg(conversion) = 0 THEN 0.0 ELSE avg(policy_value) / avg(conversion) - 1 END AS lift
FROM valued_log"""


# Drift between the halves of the log: windows by the median day of the clean impressions,
# edges from interpolated quantiles of the reference window, a value's bin = the number of
# inner edges at or below it, shares floored at 1e-6.
_FEATURE_NAMES_SQL = ("['age', 'previous', 'emp_var_rate', 'euribor3m', 'cons_conf_idx', 'pdays_contacted', "
                      "'poutcome_success', 'contact_cellular', 'university_degree', 'white_collar', 'senior']")

_DRIFT = """
windowed AS (
  SELECT CASE WHEN l.day < (SELECT quantile_cont(day, 0.5) FROM clean) THEN 'reference' ELSE 'current' END
           AS wnd, l.conversion, f.x
  FROM labelled l JOIN feats f ON f.prospect_id = l.prospect_id
),
cells AS (SELECT wnd, t.k AS fi, x[t.k + 1] AS value FROM windowed, range(11) t(k)),
edges AS (
  SELECT fi, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e
  FROM cells WHERE wnd = 'reference' GROUP BY fi
),
binned AS (
  SELECT c.wnd, c.fi, len(list_filter(e.e, lambda q: q <= c.value)) AS bin
  FROM cells c JOIN edges e USING (fi)
),
sizes AS (SELECT wnd, fi, count(*) AS size FROM cells GROUP BY 1, 2),
per_bin AS (SELECT wnd, fi, bin, count(*) AS n FROM binned GROUP BY 1, 2, 3),
shares AS (
  SELECT s.wnd, s.fi, b.bin, greatest(coalesce(p.n, 0) / s.size, 1e-6) AS share
  FROM sizes s CROSS JOIN range(10) b(bin) LEFT JOIN per_bin p ON p.wnd = s.wnd AND p.fi = s.fi AND p.bin = b.bin
),
psi AS (
  SELECT r.fi, sum((c.share - r.share) * ln(c.share / r.share)) AS psi
  FROM shares r JOIN shares c ON c.fi = r.fi AND c.bin = r.bin AND r.wnd = 'reference' AND c.wnd = 'current'
  GROUP BY r.fi
)"""

_DRIFT_WITH = _with(_VALID, _FUNNEL, _CLEAN_IMPRESSIONS, _FIRST_CONVERSIONS, _LABELLED, _DRIFT)

FEATURE_PSI_SQL = _DRIFT_WITH + """
SELECT """ + _FEATURE_NAMES_SQL + """[fi + 1] AS feature, psi FROM psi"""

FLAG_DRIFT_SQL = _DRIFT_WITH + """,
ones AS (SELECT wnd, fi, avg(value) AS p1 FROM cells WHERE fi >= 5 GROUP BY 1, 2),
both_windows AS (
  SELECT r.fi, greatest(r.p1, 1e-6) AS r1, greatest(c.p1, 1e-6) AS c1,
         greatest(1 - r.p1, 1e-6) AS r0, greatest(1 - c.p1, 1e-6) AS c0
  FROM ones r JOIN ones c ON c.fi = r.fi AND r.wnd = 'reference' AND c.wnd = 'current'
)
SELECT """ + _FEATURE_NAMES_SQL + """[fi + 1] AS feature, r1 AS reference_share, c1 AS current_share,
       (c1 - r1) * ln(c1 / r1) + (c0 - r0) * ln(c0 / r0) AS psi,
       (c1 - r1) * ln(c1 / r1) + (c0 - r0) * ln(c0 / r0) >= 0.10 AS drifted
FROM both_windows"""

DRIFT_MONITORING_SQL = _DRIFT_WITH + """,
rates AS (
  SELECT avg(conversion) FILTER (WHERE wnd = 'reference') AS r,
         avg(conversion) FILTER (WHERE wnd = 'current') AS c
  FROM windowed
),
rows_out AS (
  SELECT """ + _FEATURE_NAMES_SQL + """[fi + 1] AS feature, psi AS value, psi >= 0.10 AS drifted FROM psi
  UNION ALL
  SELECT 'reward', CASE WHEN coalesce(r, 0) = 0 THEN 0.0 ELSE (coalesce(c, 0) - r) / r END,
         abs(CASE WHEN coalesce(r, 0) = 0 THEN 0.0 ELSE (coalesce(c, 0) - r) / r END) >= 0.30
  FROM rates
)
SELECT feature, value, drifted, (SELECT max(psi) >= 0.25 FROM psi) AS data_alert FROM rows_out"""


# Context-free policies from arm statistics over the labelled log; an unplayed offer scores
# +infinity; ties go to the lowest arm index.
_ARMS = """
arms AS (
  SELECT c.offer_id, c.arm_index, count(l.event_id) AS n, coalesce(sum(l.conversion), 0) AS s
  FROM catalog c LEFT JOIN labelled l ON l.offer_id = c.offer_id GROUP BY 1, 2
),
arm_state AS (
  SELECT offer_id, arm_index, n, s, CASE WHEN n = 0 THEN 0.0 ELSE s / n END AS mean,
         (SELECT sum(n) + 1 FROM arms) AS t
  FROM arms
)"""

_ARMS_WITH = _with(_VALID, _FUNNEL, _CLEAN_IMPRESSIONS, _FIRST_CONVERSIONS, _LABELLED, _ARMS)


def _context_free_choice(score_sql: str, with_score: bool) -> str:
    score_col = ", max(score) AS score" if with_score else ""
    return _ARMS_WITH + f""",
armed AS (SELECT offer_id, arm_index, {score_sql} AS score FROM arm_state)
SELECT e.prospect_id, arg_max(a.offer_id, (a.score, -a.arm_index)) AS offer_id{score_col}
FROM elig e JOIN armed a ON list_contains(e.eligible, a.offer_id)
GROUP BY e.prospect_id"""


THOMPSON_POSTERIOR_SQL = _ARMS_WITH + """
SELECT offer_id, CAST(1 + s AS DOUBLE) AS alpha, CAST(1 + n - s AS DOUBLE) AS beta, (1 + s) / (2.0 + n) AS posterior_mean
FROM arm_state"""

DECIDE_GREEDY_SQL = _context_free_choice("CASE WHEN n = 0 THEN 'infinity'::DOUBLE ELSE mean END", False)

DECIDE_UCB1_SQL = _context_free_choice(
    "CASE WHEN n = 0 THEN 'infinity'::DOUBLE ELSE mean + sqrt(2 * ln(t) / n) END", True)

DECIDE_UCB_SQL = _context_free_choice(
    "CASE WHEN n = 0 THEN 'infinity'::DOUBLE ELSE mean + 1.0 * sqrt(ln(t) / n) END", True)


_NUMERIC = ["age", "campaign", "pdays", "previous", "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m",
            "nr_employed", "subscribed"]

HISTOGRAMS_SQL = _with(_VALID) + """,
long AS (
  SELECT unnest(""" + str(_NUMERIC) + """) AS "column",
         unnest([CAST(age AS DOUBLE), campaign, pdays, previous, emp_var_rate, cons_price_idx,
                 cons_conf_idx, euribor3m, nr_employed, subscribed]) AS v
  FROM valid
),
rng AS (SELECT "column", min(v) AS lo, max(v) AS hi FROM long WHERE v IS NOT NULL GROUP BY 1),
binned AS (
  SELECT l."column", CAST(CASE WHEN r.hi - r.lo = 0 THEN 0
                               ELSE least(floor((l.v - r.lo) * 30.0 / (r.hi - r.lo)), 29) END AS INTEGER) AS bin
  FROM long l JOIN rng r USING ("column") WHERE l.v IS NOT NULL
),
counts AS (SELECT "column", bin, count(*) AS c FROM binned GROUP BY 1, 2)
SELECT r."column", CAST(b.bin AS INTEGER) AS bin, r.lo + b.bin * ((r.hi - r.lo) / 30.0) AS lo,
       r.lo + (b.bin + 1) * ((r.hi - r.lo) / 30.0) AS hi, coalesce(c.c, 0) AS count
FROM rng r CROSS JOIN range(30) b(bin) LEFT JOIN counts c ON c."column" = r."column" AND c.bin = b.bin"""


def _correlation_pairs() -> str:
    parts = []
    for a in _NUMERIC:
        for b in _NUMERIC:
            if a == b:
                value = f"CASE WHEN stddev_pop(CAST({a} AS DOUBLE)) > 0 THEN 1.0 END"
            else:
                value = (f"CASE WHEN stddev_pop(CAST({a} AS DOUBLE)) > 0 AND stddev_pop(CAST({b} AS DOUBLE)) > 0 "
                         f"THEN covar_pop(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) / "
                         f"(stddev_pop(CAST({a} AS DOUBLE)) * stddev_pop(CAST({b} AS DOUBLE))) END")
            parts.append(f"SELECT '{a}' AS x, '{b}' AS y, CAST({value} AS DOUBLE) AS corr FROM valid")
    return "\nUNION ALL ".join(parts)


CORRELATIONS_SQL = _with(_VALID) + "\n" + _correlation_pairs()

LEAKAGE_PROFILE_SQL = """
WITH rows AS (
  SELECT lower(trim(y)) AS y, duration FROM (SELECT DISTINCT * FROM prospects)
  WHERE lower(trim(y)) IN ('yes', 'no')
),
med AS (SELECT y, quantile_cont(duration, 0.5) AS median_duration FROM rows GROUP BY y)
SELECT r.y, CAST(g.grid AS INTEGER) AS grid, m.median_duration,
       avg(exp(-pow((g.grid - r.duration) / 100.0, 2) / 2.0) * (1.0 / (100.0 * sqrt(2.0 * pi())))) AS density
FROM rows r CROSS JOIN range(0, 5001, 50) g(grid) JOIN med m USING (y)
GROUP BY r.y, g.grid, m.median_duration"""

_CATEGORICAL = ["job", "marital", "education", "default", "housing", "loan", "contact", "month", "day_of_week",
                "poutcome"]

DATA_QUALITY_REPORT_SQL = """
WITH content_groups AS (SELECT count(*) AS c FROM prospects GROUP BY CONTENT_COLUMNS_PLACEHOLDER),
unknowns AS (
  SELECT unnest(""" + str(_CATEGORICAL) + """) AS col,
         unnest([""" + ", ".join(f"count(*) FILTER (WHERE lower(trim(\"{c}\")) = 'unknown')" for c in _CATEGORICAL) + """]) AS cnt
  FROM prospects
)
SELECT 'rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM prospects
UNION ALL SELECT 'columns_raw', 22.0
UNION ALL SELECT 'columns_processed', 21.0
UNION ALL SELECT 'duplicate_rows', CAST(coalesce(sum(c - 1), 0) AS DOUBLE) FROM content_groups
UNION ALL SELECT 'missing_cells', CAST(sum(NULL_CELLS_PLACEHOLDER) AS DOUBLE) FROM prospects
UNION ALL SELECT 'unknown_' || col, CAST(cnt AS DOUBLE) FROM unknowns WHERE cnt > 0
UNION ALL SELECT 'pdays_never', CAST(count(*) FILTER (WHERE pdays = 999) AS DOUBLE) FROM prospects
UNION ALL SELECT 'positives', CAST(count(*) FILTER (WHERE lower(trim(y)) = 'yes') AS DOUBLE) FROM prospects
UNION ALL SELECT 'positive_rate',
  CASE WHEN count(*) FILTER (WHERE lower(trim(y)) IN ('yes', 'no')) > 0
       THEN count(*) FILTER (WHERE lower(trim(y)) = 'yes') / count(*) FILTER (WHERE lower(trim(y)) IN ('yes', 'no'))
  END
FROM prospects"""
DATA_QUALITY_REPORT_SQL = (DATA_QUALITY_REPORT_SQL
                           .replace("CONTENT_COLUMNS_PLACEHOLDER", ", ".join(_PROSPECT_COLUMNS[1:]))
                           .replace("NULL_CELLS_PLACEHOLDER",
                                    " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _PROSPECT_COLUMNS)))


DECIDE_LINUCB_SQL = _RIDGE_WITH + """,
ainv AS (SELECT offer_id, list(v ORDER BY i, j) AS ainv FROM gj12 WHERE j >= 13 GROUP BY offer_id),
ucb AS (
  SELECT f.prospect_id, c.offer_id, c.arm_index,
         list_dot_product(t.theta, list_concat(f.x, [1.0]))
         + 0.5 * sqrt(list_sum(list_transform(range(12), lambda i:
             list_concat(f.x, [1.0])[i + 1]
             * list_dot_product(a.ainv[i * 12 + 1 : i * 12 + 12], list_concat(f.x, [1.0]))))) AS score
  FROM feats f CROSS JOIN catalog c JOIN theta t ON t.offer_id = c.offer_id JOIN ainv a ON a.offer_id = c.offer_id
)
SELECT u.prospect_id, arg_max(u.offer_id, (u.score, -u.arm_index)) AS offer_id, max(u.score) AS score
FROM ucb u JOIN elig e ON e.prospect_id = u.prospect_id AND list_contains(e.eligible, u.offer_id)
GROUP BY u.prospect_id"""


EXPERIMENT_READOUT_SQL = _with(_CLEAN_IMPRESSIONS, _FIRST_CONVERSIONS, _LABELLED) + """,
r AS (
  SELECT policy_version AS v, prospect_id AS p, 'click' AS metric, click AS r FROM labelled
  UNION ALL SELECT policy_version, prospect_id, 'conversion', conversion FROM labelled
),
rate AS (SELECT v, metric, count(*) AS n, avg(r) AS rate, count(DISTINCT p) AS prospects FROM r GROUP BY v, metric),
pair AS (
  SELECT a.metric, a.v AS a, b.v AS b, a.n AS n_a, b.n AS n_b, a.rate AS rate_a, b.rate AS rate_b,
         least(a.prospects, b.prospects) AS prospects
  FROM rate a JOIN rate b ON a.metric = b.metric AND a.v < b.v
),
e AS (
  SELECT pair.metric, a, b, p, sum(CASE WHEN v = b THEN (r - rate_b) / n_b ELSE (rate_a - r) / n_a END) AS e
  FROM pair JOIN r ON r.metric = pair.metric AND r.v IN (a, b) GROUP BY pair.metric, a, b, p
),
s AS (SELECT metric, a, b, sqrt(sum(e * e)) AS se FROM e GROUP BY metric, a, b)
SELECT a AS policy_a, b AS policy_b, metric, n_a, n_b, rate_a, rate_b, rate_b - rate_a AS diff,
       CASE WHEN prospects > 1 THEN se END AS se, prospects > 1 AND abs(rate_b - rate_a) > 1.96 * se AS significant
FROM pair JOIN s USING (metric, a, b)"""

CHECK_PROPENSITIES_SQL = ELIGIBLE_OFFERS_SQL.replace("SELECT prospect_id, eligible, CAST(len(eligible) AS INTEGER) AS n_eligible FROM flags", "").rstrip() + "," + _CLEAN_IMPRESSIONS + """,
cell AS (
  SELECT c.policy_version, o.offer_id, list_contains(f.eligible, o.offer_id) AS allowed, c.offer_id = o.offer_id AS shown,
         CASE WHEN c.offer_id = o.offer_id THEN 1 / c.propensity ELSE 0 END AS t
  FROM clean c JOIN flags f USING (prospect_id) CROSS JOIN offers o
)
SELECT policy_version, offer_id, count(*) FILTER (allowed) AS eligible, count(*) FILTER (allowed AND shown) AS shown,
       count(*) FILTER (shown AND NOT allowed) AS ineligible, avg(t) FILTER (allowed) AS coverage,
       stddev_samp(t) FILTER (allowed) / sqrt(count(*) FILTER (allowed)) AS se
FROM cell GROUP BY policy_version, offer_id"""

CONVERSION_NOWCAST_SQL = _with(_CLEAN_IMPRESSIONS, _FIRST_CONVERSIONS, _LABELLED) + """,
t AS (SELECT max(day) AS t FROM clean),
known AS (SELECT offer_id, day, reward_delay_days AS delay FROM labelled, t WHERE conversion = 1 AND day + reward_delay_days <= t),
h AS (
  SELECT offer_id, k, count(*) FILTER (delay = k) / count(*) AS h
  FROM known, t, (SELECT DISTINCT delay AS k FROM known) WHERE delay <= k AND day <= t - k GROUP BY offer_id, k
),
days AS (SELECT offer_id, day, count(*) AS n FROM labelled GROUP BY offer_id, day),
aged AS (
  SELECT offer_id, day, n, (SELECT count(*) FROM known w WHERE w.offer_id = d.offer_id AND w.day = d.day) AS known,
         coalesce((SELECT product(1 - h) FROM h, t WHERE h.offer_id = d.offer_id AND k > t - d.day), 1) AS complete
  FROM days d
)
SELECT offer_id, day, n, known, complete,
       known + n * (1 - complete) * sum(known) OVER o / sum(n * complete) OVER o AS expected
FROM aged WINDOW o AS (PARTITION BY offer_id)"""

# The daily figures of the impression stream once every day has closed, two days after its end.
STREAM_DAILY_CLOSE_SQL = _with(_CLEAN_IMPRESSIONS) + """,
c AS (
  SELECT CAST(datediff('day', DATE '2024-03-01', CAST(ts AS DATE)) AS INTEGER) AS day, offer_id, click,
         received_at >= date_trunc('day', ts) + INTERVAL 3 DAY AS late
  FROM clean
),
totals AS (SELECT day, count(*) FILTER (NOT late) AS total FROM c GROUP BY day)
SELECT t.day, o.offer_id, count(*) FILTER (NOT late) AS exposures, count(*) FILTER (NOT late AND click = 1) AS clicks,
       CASE WHEN total = 0 THEN 0.0 ELSE count(*) FILTER (NOT late) / total END AS share, count(*) FILTER (late) AS late
FROM totals t CROSS JOIN offers o LEFT JOIN c ON c.day = t.day AND c.offer_id = o.offer_id
GROUP BY t.day, o.offer_id, total"""

QUERIES = {
    "ingest_prospects": INGEST_PROSPECTS_SQL,
    "segment_clients": SEGMENT_CLIENTS_SQL,
    "eligible_offers": ELIGIBLE_OFFERS_SQL,
    "fit_standardizer": FIT_STANDARDIZER_SQL,
    "target_balance": TARGET_BALANCE_SQL,
    "rate_by_category": RATE_BY_CATEGORY_SQL,
    "profile_numeric": PROFILE_NUMERIC_SQL,
    "profile_integrity": PROFILE_INTEGRITY_SQL,
    "profile_missing": PROFILE_MISSING_SQL,
    "ingest_impressions": INGEST_IMPRESSIONS_SQL,
    "ingest_conversions": INGEST_CONVERSIONS_SQL,
    "label_rewards": LABEL_REWARDS_SQL,
    "table_roundtrip": LABEL_REWARDS_SQL,
    "arm_stats": ARM_STATS_SQL,
    "arm_stats_asof": ARM_STATS_ASOF_SQL,
    "split_windows": SPLIT_WINDOWS_SQL,
    "funnel_report": FUNNEL_REPORT_SQL,
    "exploration_entropy": EXPLORATION_ENTROPY_SQL,
    "recent_decisions": RECENT_DECISIONS_SQL,
    "promotion_gate": PROMOTION_GATE_SQL,
    "policy_review": POLICY_REVIEW_SQL,
    "funnel_scores": FUNNEL_SCORES_SQL,
    "context_features": CONTEXT_FEATURES_SQL,
    "offer_candidates": OFFER_CANDIDATES_SQL,
    "decision_regret": DECISION_REGRET_SQL,
    "policy_summary": POLICY_SUMMARY_SQL,
    "policy_leaderboard": POLICY_LEADERBOARD_SQL,
    "value_disparity": VALUE_DISPARITY_SQL,
    "learning_curves": LEARNING_CURVES_SQL,
    "exposure_by_segment": EXPOSURE_BY_SEGMENT_SQL,
    "attach_offer": ATTACH_OFFER_SQL,
    "best_offer_by_segment": BEST_OFFER_BY_SEGMENT_SQL,
    "audit_guardrail_breaches": AUDIT_GUARDRAIL_BREACHES_SQL,
    "linear_stats": LINEAR_STATS_SQL,
    "fit_linear_policy": FIT_LINEAR_POLICY_SQL,
    "decide_linear": DECIDE_LINEAR_SQL,
    "decide_linucb": DECIDE_LINUCB_SQL,
    "off_policy_value": OFF_POLICY_VALUE_SQL,
    "segment_policy_value": SEGMENT_POLICY_VALUE_SQL,
    "model_value": MODEL_VALUE_SQL,
    "feature_psi": FEATURE_PSI_SQL,
    "flag_drift": FLAG_DRIFT_SQL,
    "drift_monitoring": DRIFT_MONITORING_SQL,
    "thompson_posterior": THOMPSON_POSTERIOR_SQL,
    "decide_greedy": DECIDE_GREEDY_SQL,
    "decide_ucb1": DECIDE_UCB1_SQL,
    "decide_ucb": DECIDE_UCB_SQL,
    "histograms": HISTOGRAMS_SQL,
    "correlations": CORRELATIONS_SQL,
    "leakage_profile": LEAKAGE_PROFILE_SQL,
    "data_quality_report": DATA_QUALITY_REPORT_SQL,
    "segment_offer_rates": SEGMENT_OFFER_RATES_SQL,
    "conversion_delay_profile": CONVERSION_DELAY_PROFILE_SQL,
    "experiment_readout": EXPERIMENT_READOUT_SQL,
    "check_propensities": CHECK_PROPENSITIES_SQL,
    "conversion_nowcast": CONVERSION_NOWCAST_SQL,
}
