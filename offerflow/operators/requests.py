"""Decision requests: parse JSON payloads, complete absent fields, validate, decide and audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerflow.operators import features, policies
from offerflow.operators.catalog import Offer, eligible_list

# Request context fields, their Spark types and the defaults that fill absent or null fields.
CONTEXT_FIELDS = [
    ("age", "int", 40), ("job", "string", "admin."), ("marital", "string", "married"),
    ("education", "string", "university.degree"), ("default", "string", "no"),
    ("housing", "string", "yes"), ("loan", "string", "no"), ("contact", "string", "cellular"),
    ("month", "string", "may"), ("day_of_week", "string", "mon"), ("campaign", "int", 1),
    ("pdays", "int", 999), ("previous", "int", 0), ("poutcome", "string", "nonexistent"),
    ("emp_var_rate", "double", 1.1), ("cons_price_idx", "double", 93.994),
    ("cons_conf_idx", "double", -36.4), ("euribor3m", "double", 4.857),
    ("nr_employed", "double", 5191.0), ("subscribed", "int", 0),
]
FIELD_NAMES = [f for f, _, _ in CONTEXT_FIELDS]
RULE_ORDER = ["parse", "type", "age", "campaign", "previous", "subscribed"]


def _raw_field(m: Column, name: str) -> Column:
    """A field by its underscored name, else by its dotted name (emp_var_rate / emp.var.rate)."""
    dotted = name.replace("_", ".")
    if dotted == name:
        return m.getItem(name)
    return F.when(F.map_contains_key(m, F.lit(name)), m.getItem(name)).otherwise(m.getItem(dotted))


def parse_payloads(requests: DataFrame) -> DataFrame:
    """The payload as a string map (NULL when it is not a JSON object)."""
    return requests.withColumn("_m", F.from_json("payload", "map<string,string>"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id with the payload parsed."""
    return parse_payloads(requests.dropDuplicates(["request_id"]))


def complete_fields(parsed: DataFrame) -> DataFrame:
    """Add the 20 completed context columns and per-field conversion failures."""
    m = F.col("_m")
    cols, bad = [], []
    for name, typ, default in CONTEXT_FIELDS:
        raw = _raw_field(m, name)
        value = raw if typ == "string" else F.expr(f"try_cast(_raw_{name} as {typ})")
        cols.append((name, raw, value, default, typ))
    staged = parsed.select("*", *[raw.alias(f"_raw_{name}") for name, raw, _, _, _ in cols])
    out = []
    for name, _, value, default, typ in cols:
        raw = F.col(f"_raw_{name}")
        out.append(F.when(raw.isNull(), F.lit(default).cast(typ)).otherwise(value).alias(name))
        if typ != "string":
            bad.append(raw.isNotNull() & value.isNull())
    type_error = F.lit(False)
    for b in bad:
        type_error = type_error | b
    return staged.select("request_id", "received_at", "payload", F.col("_m").isNotNull().alias("_parsed"),
                         *out, type_error.alias("_type_error"))


def complete_contexts(requests: DataFrame) -> DataFrame:
    done = complete_fields(parse_requests(requests)).filter("_parsed")
    return done.select("request_id", *FIELD_NAMES)


# Declared values of the category fields.
DECLARED = {
    "job": ["admin.", "blue-collar", "entrepreneur", "housemaid", "management", "retired", "self-employed",
            "services", "student", "technician", "unemployed", "unknown"],
    "marital": ["divorced", "married", "single", "unknown"],
    "education": ["basic.4y", "basic.6y", "basic.9y", "high.school", "illiterate", "professional.course",
                  "university.degree", "unknown"],
    "default": ["no", "yes", "unknown"],
    "housing": ["no", "yes", "unknown"],
    "loan": ["no", "yes", "unknown"],
    "contact": ["cellular", "telephone"],
    "month": ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"],
    "day_of_week": ["mon", "tue", "wed", "thu", "fri"],
    "poutcome": ["failure", "nonexistent", "success"],
}


def undeclared_categories(contexts: DataFrame) -> DataFrame:
    """Category values that are not declared, and whether trimming and lower case would repair them."""
    found = [F.when(~F.col(field).isin(values), F.struct(
        F.lit(field).alias("field"), F.col(field).alias("value"),
        F.lower(F.trim(field)).isin(values).alias("repairable"))) for field, values in DECLARED.items()]
    return contexts.select("request_id", F.inline(F.array_compact(F.array(*found))))


def violations_column() -> Column:
    checks = [
        (F.col("_type_error"), "type"),
        (~F.col("age").between(17, 120), "age"),
        (F.col("campaign") < 1, "campaign"),
        (F.col("previous") < 0, "previous"),
        (~F.col("subscribed").isin(0, 1), "subscribed"),
    ]
    rules = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for bad, name in checks]))
    return F.when(~F.col("_parsed"), F.array(F.lit("parse"))).otherwise(rules)


def checked_requests(requests: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Completed contexts with their violations (in rule order) and a validity flag.

    Streams pass ``deduplicate=False`` and drop repeats with watermarked state instead.
    """
    parsed = parse_requests(requests) if deduplicate else parse_payloads(requests)
    done = complete_fields(parsed)
    return done.withColumn("violations", violations_column()).withColumn(
        "valid", F.size("violations") == 0)


def validate_contexts(requests: DataFrame) -> DataFrame:
    return checked_requests(requests).select("request_id", "valid", "violations")


def decide_requests(checked: DataFrame, std: dict, offers: list[Offer], model,
                    policy_version: str) -> DataFrame:
    """Decisions for the valid requests with the frozen linear model; one row per request."""
    valid = checked.filter("valid")
    ctx = valid.select("request_id", *FIELD_NAMES,
                       F.array(*features.feature_columns(std)).alias("features"),
                       eligible_list(offers).alias("eligible_offers"))
    rec = policies.decision_records(ctx, offers, model, policy_version)
    return rec


SERVE_COLUMNS = ["request_id", "policy_version", "offer_id", "arm_index", "score",
                 "eligible_offers", "reason_codes"]


def audit_records(decisions: DataFrame) -> DataFrame:
    """Audit rows: a deterministic id per (request, policy version), so retries agree."""
    audit_id = F.md5(F.concat_ws(":", F.col("request_id"), F.col("policy_version")))
    context = F.struct(*[F.col(c) for c in FIELD_NAMES])
    return decisions.select(audit_id.alias("audit_id"), F.current_timestamp().alias("logged_at"),
                            *SERVE_COLUMNS, context.alias("context"))


def rejections(checked: DataFrame) -> DataFrame:
    return checked.filter(~F.col("valid")).select("request_id", "received_at", "violations")
