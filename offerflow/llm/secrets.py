"""Find and redact secrets in texts, with Spark SQL functions only.

Three patterns find assignments, access keys and long hexadecimal strings. Beside them, any long
string of key characters is measured: a window slides over it, and the counts of its characters and their
Shannon entropy are updated for the character that enters and the one that leaves. A string
whose window reaches its character class's threshold is a secret unless the allow-list knows it;
where the whole string doesn't reach it, its pieces between separators are measured alone.

Spark's arrays and strings are copied whenever something is added to them, and a place in a string is found
by counting from its start. Long lists and texts are therefore handled in parts of bounded size, so that the
work grows with a text's length.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts, and its least length, in order of report.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Matches, characters of a text, and characters of a candidate that are handled together.
TOGETHER, TEXT_PART, STRING_PART = 256, 1 << 13, 1 << 10
NO_SPANS = "cast(array() as array<struct<start:int,order:int,end:int,kind:string,value:string>>)"
#: Strings of key characters that are long enough for a window.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: The same without separators: a key behind a name or path is measured by its own form.
PIECE = r"[A-Za-z0-9]{20,}"
WINDOW = 20
#: Least bits a character of the highest window: (strings of this form, bits); the first form counts.
CLASSES = ((r"^[0-9a-f]+$", 3.0), (r"^([0-9A-Z]+|[0-9a-z]+)$", 3.5), (r"", 3.8))
#: Strings that are no secrets: words without digits, numbers and dates, identifiers with hyphens as
#: in UUIDs, paths of words, and placeholders.
ALLOWED = (r"^[^0-9]+$", r"^[0-9+/_=-]+$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"^[A-Za-z]*([/_=-]+([A-Za-z]+|[0-9]{1,4}))+[/_=-]*$", r"(?i)example|placeholder|changeme")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def parts_of(items: Column, size: int) -> Column:
    """An array cut into arrays of at most ``size`` items."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / size).cast("int")),
                       lambda i: F.slice(items, i * size + 1, F.lit(size)))


def moved(spans: Column, by: Column) -> Column:
    return F.transform(spans, lambda s: F.struct((s["start"] + by).alias("start"), s["order"].alias("order"), (s["end"] + by).alias("end"),
                                                 s["kind"].alias("kind"), s["value"].alias("value")))


def spans_of(text: Column, pattern: str, kind: str, order: int, group: int = 0, least: int = 0) -> Column:
    """Spans of all leftmost matches whose group is long enough, in code points: start, order, end, kind, value."""
    regex = F.lit(pattern)
    matches = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("hit"),
                           F.regexp_extract_all(text, regex, F.lit(group)).alias("value"))
    none = F.expr(NO_SPANS)

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"),
                        part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= max(1, least), F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    def within(part: Column) -> Column:
        """The spans of some matches, counted from where they begin, and where they end."""
        return F.aggregate(part, F.struct(F.lit(0).alias("at"), none.alias("found")), step)

    def placed(parts: Column) -> Column:
        ends = F.aggregate(parts, F.array(F.lit(0)), lambda ends, part: F.concat(ends, F.array(F.element_at(ends, -1) + part["at"])))
        return bound(ends, lambda ends: F.flatten(F.transform(parts, lambda part, i: moved(part["found"], ends[i]))))

    found = bound(matches, lambda all_: bound(F.transform(parts_of(all_, TOGETHER), within), placed))
    return F.when(text.rlike(pattern), found).otherwise(none)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any window of a string of key characters at least that long.

    The counts of a window's characters are the characters of a string, one place for each key character.
    """
    values = [n * math.log2(n) if n else 0.0 for n in range(window + 2)]
    more = F.array(*[F.lit(b - a) for a, b in zip(values, values[1:])])
    count = lambda state, code: F.ascii(F.substring(state["counts"], code, F.lit(1))) - ord("0")
    changed = lambda counts, code, n: F.overlay(counts, F.char(n + ord("0")), code, F.lit(1))

    def highest(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            enters, leaves = F.get(codes, i), F.get(codes, i - window)
            entered = changed(state["counts"], enters, count(state, enters) + 1)
            total = state["sum"] + F.get(more, count(state, enters))
            later = F.struct((total - F.get(more, count(state, leaves) - 1)).alias("sum"), changed(entered, leaves, count(state, leaves) - 1).alias("counts"))
            new = F.when(leaves.isNull(), F.struct(total.alias("sum"), entered.alias("counts"))).when(
                leaves == enters, F.struct(state["sum"].alias("sum"), state["counts"].alias("counts"))).otherwise(later)
            return bound(new, lambda new: F.struct(new["sum"].alias("sum"), new["counts"].alias("counts"), F.when(
                i >= window - 1, F.least(state["least"], new["sum"])).otherwise(state["least"]).alias("least")))

        start = F.struct(F.lit(0.0).alias("sum"), F.lit("0" * 80).alias("counts"), F.lit(window * math.log2(window)).alias("least"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda state: state["least"])

    # Parts overlap by a window less one character, so that every window lies in one of them.
    parts = F.regexp_extract_all(value, F.lit(f"(?=(.{{1,{STRING_PART + window - 1}}})).{{1,{STRING_PART}}}"), F.lit(1))
    codes = lambda part: F.transform(F.regexp_extract_all(part, F.lit("."), F.lit(0)), lambda c: F.ascii(c) - ord("+") + 1)
    return F.lit(math.log2(window)) - F.array_min(F.transform(parts, lambda part: bound(codes(part), highest))) / window


def rewritten(text: Column, spans: Column, cover: Callable[[Column, Column], Column]) -> Column:
    """The text with ``cover(characters, whether a span begins here)`` in place of what spans cover, overlapping ones as one."""
    def part_of(part: Column, i: Column) -> Column:
        low = i * TEXT_PART
        high = low + F.length(part)

        def step(state: Column, span: Column) -> Column:
            start, end = F.greatest(state["at"], span["start"], low), F.least(F.greatest(state["at"], span["end"]), high)
            begins = (span["start"] >= state["at"]) & (span["start"] >= low)
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(
                state["out"], F.substring(part, F.greatest(state["at"], low) - low + 1, start - F.greatest(state["at"], low)),
                F.when(end > start, cover(end - start, begins)).otherwise(F.lit(""))).alias("out"))

        own = F.filter(spans, lambda s: (s["end"] > low) & (s["start"] < high))
        return F.aggregate(own, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda state: F.concat(
            state["out"], F.substring(part, F.greatest(state["at"], low) - low + 1, F.length(part))))

    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TEXT_PART}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, F.array_join(F.transform(parts, part_of), "")).otherwise(text)


def blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of all spans, so that what lies around them keeps its place."""
    return bound(F.sort_array(spans), lambda own: rewritten(text, own, lambda length, begins: F.repeat(F.lit(" "), length)))


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (start, order, end, kind) by start, in code points, end exclusive.

    Kinds are assign, access, hex and entropy. Entropy spans are sought in what the patterns' spans leave; of
    one kind, spans never overlap. A null or empty text has none. All rows and columns stay, but a
    column named ``secrets`` is replaced. Rows are handled one by one, without a shuffle.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*[spans_of(whole, pattern, kind, i, group, least) for i, (kind, pattern, group, least) in enumerate(PATTERNS)])

    def high(span: Column) -> Column:
        least = F.coalesce(*[F.when(span["value"].rlike(form), F.lit(bits)) for form, bits in CLASSES])
        known = [span["value"].rlike(form) for form in allowed]
        suspect = ~F.greatest(F.lit(False), *known, F.lit(False))
        return F.when(suspect, window_entropy(span["value"]) >= least).otherwise(F.lit(False))

    def entropy_spans(rest: Column) -> Column:
        def secret_parts(string: Column) -> Column:
            """The string if it is a secret, or else those of its pieces that are."""
            pieces = F.filter(spans_of(string["value"], PIECE, "entropy", len(PATTERNS)), lambda p: (p["value"] != string["value"]) & high(p))
            return F.when(high(string), F.array(string)).otherwise(moved(pieces, string["start"]))

        return F.flatten(F.transform(spans_of(rest, CANDIDATE, "entropy", len(PATTERNS)), secret_parts))

    spans = bound(base, lambda own: F.sort_array(F.concat(own, bound(blanked(whole, own), entropy_spans))))
    return docs.withColumn("secrets", F.transform(spans, lambda s: s.dropFields("value")))


def redact(docs: DataFrame, mark: str = "[secret]", text: str = "text") -> DataFrame:
    """Replace every span of ``secrets`` in the text by ``mark``; overlapping spans become one mark."""
    return docs.withColumn(text, rewritten(F.col(text), F.col("secrets"), lambda length, begins: F.when(begins, F.lit(mark)).otherwise(F.lit(""))))


def span_list(spans: Column) -> Column:
    """Spans as text, kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
