"""Explicit schemas of the raw input tables and the column groups used across operators."""

from pyspark.sql import types as T

CATEGORICAL = ["job", "marital", "education", "default", "housing", "loan", "contact",
               "month", "day_of_week", "poutcome"]
NUMERIC_RAW = ["age", "duration", "campaign", "pdays", "previous", "emp_var_rate",
               "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed"]
INT_COLUMNS = ["age", "duration", "campaign", "pdays", "previous"]

PROSPECTS = T.StructType(
    [T.StructField("prospect_id", T.LongType()), T.StructField("age", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in CATEGORICAL[:9]]
    + [T.StructField(c, T.IntegerType()) for c in ["duration", "campaign", "pdays", "previous"]]
    + [T.StructField("poutcome", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ["emp_var_rate", "cons_price_idx",
                                                  "cons_conf_idx", "euribor3m", "nr_employed"]]
    + [T.StructField("y", T.StringType())]
)

# Processed base: raw columns without the leaking call duration, target as 0/1.
PROCESSED_COLUMNS = ["prospect_id", "age"] + CATEGORICAL[:9] + [
    "campaign", "pdays", "previous", "poutcome", "emp_var_rate", "cons_price_idx",
    "cons_conf_idx", "euribor3m", "nr_employed", "subscribed"]
PROCESSED_NUMERIC = ["age", "campaign", "pdays", "previous", "emp_var_rate", "cons_price_idx",
                     "cons_conf_idx", "euribor3m", "nr_employed", "subscribed"]

OFFERS = T.StructType([
    T.StructField("arm_index", T.IntegerType()), T.StructField("offer_id", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("product", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("message_tone", T.StringType()),
    T.StructField("base_appeal", T.DoubleType()), T.StructField("delay_lambda", T.IntegerType()),
    T.StructField("eligibility_rule", T.StringType()),
    T.StructField("eligibility_text", T.StringType()),
])

RESPONSE_COEFS = T.StructType([
    T.StructField("offer_id", T.StringType()), T.StructField("outcome", T.StringType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("receptive", T.DoubleType()),
])

IMPRESSIONS = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("day", T.IntegerType()), T.StructField("prospect_id", T.LongType()),
    T.StructField("segment", T.StringType()), T.StructField("offer_id", T.StringType()),
    T.StructField("n_eligible", T.IntegerType()), T.StructField("propensity", T.DoubleType()),
    T.StructField("click", T.IntegerType()), T.StructField("policy_version", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

CONVERSIONS = T.StructType([
    T.StructField("conversion_id", T.LongType()), T.StructField("event_id", T.LongType()),
    T.StructField("converted_at", T.TimestampType()), T.StructField("channel", T.StringType()),
    T.StructField("amount", T.DoubleType()), T.StructField("received_at", T.TimestampType()),
])

DECISION_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()), T.StructField("payload", T.StringType()),
])

AUDIT_CONTEXT = T.StructType([
    T.StructField("age", T.IntegerType()), T.StructField("job", T.StringType()),
    T.StructField("education", T.StringType()), T.StructField("default", T.StringType()),
    T.StructField("contact", T.StringType()), T.StructField("poutcome", T.StringType()),
    T.StructField("previous", T.IntegerType()), T.StructField("pdays", T.IntegerType()),
    T.StructField("emp_var_rate", T.DoubleType()), T.StructField("euribor3m", T.DoubleType()),
    T.StructField("cons_conf_idx", T.DoubleType()),
])

DECISION_AUDIT = T.StructType([
    T.StructField("audit_id", T.StringType()), T.StructField("logged_at", T.TimestampType()),
    T.StructField("policy_version", T.StringType()), T.StructField("prospect_id", T.LongType()),
    T.StructField("offer_id", T.StringType()), T.StructField("arm_index", T.IntegerType()),
    T.StructField("score", T.DoubleType()), T.StructField("propensity", T.DoubleType()),
    T.StructField("eligible_offers", T.ArrayType(T.StringType())),
    T.StructField("reason_codes", T.ArrayType(T.StringType())),
    T.StructField("context", AUDIT_CONTEXT),
])

CASE_CONTEXT = T.StructType(
    [T.StructField("age", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in CATEGORICAL[:9]]
    + [T.StructField(c, T.IntegerType()) for c in ["campaign", "pdays", "previous"]]
    + [T.StructField("poutcome", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ["emp_var_rate", "cons_price_idx",
                                                  "cons_conf_idx", "euribor3m", "nr_employed"]]
    + [T.StructField("subscribed", T.IntegerType())]
)

CRITERION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("actions", T.ArrayType(T.StringType())),
    T.StructField("min_frac", T.DoubleType()),
])

GOLDEN_CASES = T.StructType([
    T.StructField("case_id", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("context", CASE_CONTEXT), T.StructField("expected_action", T.StringType()),
    T.StructField("expected_reward", T.DoubleType()),
    T.StructField("justification", T.StringType()),
    T.StructField("pass_criteria", T.ArrayType(CRITERION)),
])

POLICY_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
])

POLICY_VERSIONS = T.StructType([
    T.StructField("policy_version", T.StringType()), T.StructField("stage", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("conversion", T.DoubleType()),
    T.StructField("golden_pass_rate", T.DoubleType()),
    T.StructField("adversarial_pass", T.DoubleType()),
    T.StructField("fairness_disparity", T.DoubleType()),
])

TABLES = {
    "prospects": PROSPECTS,
    "offers": OFFERS,
    "response_coefs": RESPONSE_COEFS,
    "impressions": IMPRESSIONS,
    "conversions": CONVERSIONS,
    "decision_requests": DECISION_REQUESTS,
    "decision_audit": DECISION_AUDIT,
    "golden_cases": GOLDEN_CASES,
    "policy_docs": POLICY_DOCS,
    "policy_versions": POLICY_VERSIONS,
}
