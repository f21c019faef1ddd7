"""Personal data in texts: exact patterns, and a span classifier learned without labels.

E-mail and IP addresses, card and phone numbers are found by fixed patterns with checks on their
digits. Other candidates (long digit groups, long hexadecimal strings) may or may not be personal or
secret. Four labelers vote on each: its shape, a gazetteer of issuer prefixes and key words, the
punctuation around it, and a checksum. No labeler is always right, so expectation-maximisation
estimates how reliable each is from their agreement over the whole corpus, which gives every vote
pattern a probability. On these a naive Bayes classifier over span features is trained, and spans it
finds likelier than not are added to the exact ones.

All work on texts is built-in SQL functions. Only counts per vote pattern and feature combination,
whose number is fixed, reach the driver. Offsets are in code points, ends exclusive. NULL texts have
no spans, and repeated rows each get their own result.
"""

from __future__ import annotations

from collections import defaultdict
from math import log, prod

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cohortlens.workspace import stored

# A match may begin in the middle of a run of its characters only where the last match ended (\G).
# Possessive repeats read each run once, so texts of any form take time in proportion to length.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])[A-Fa-f0-9]{24,}+(?![A-Za-z0-9])",
}
# A cheap test that a text can hold a match at all.
NEEDS = {"email": "@", "phone": "+"}
BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("account", "secret")
KINDS = (*BASE_KINDS, *ADDED_KINDS)

ISSUER_PREFIXES = r"^(?:3[47]|4|5[1-5]|6011|65)"
KEY_WORDS = r"(?i)(?:token|secret|passw|api|key|account|card|iban|konto|cuenta|compte)[^A-Za-z]*$"
LABELERS = ("shape", "gazetteer", "context", "checksum")
FEATURES = ("kind", "length", "before", "after", "mixed")
ROUNDS = 30
MOST_DIGITS = 19


def _pieces(text: Column, kind: str) -> Column:
    """Per match of a kind, and once after the last: the text between it and the match before (its
    length and last characters), the match, and the character that follows."""
    possible = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike("[0-9]")
    matches = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    gaps = F.split(text, PATTERNS[kind], -1)
    pieces = F.transform(
        F.arrays_zip(matches.alias("match"), gaps.alias("gap"), F.slice(gaps, 2, 2_000_000_000).alias("next")),
        lambda p, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("at"), F.char_length(p["gap"]).alias("gap"), p["match"].alias("match"),
            F.right(p["gap"], F.lit(24)).alias("before"), F.left(p["next"], F.lit(1)).alias("after"),
        ),
    )
    return F.when(possible, F.filter(pieces, lambda p: p["match"].isNotNull()))


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.try_cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _is_exact(digits: Column) -> Column:
    """Whether a match of a base pattern also passes the checks on its digits."""
    n = F.char_length(digits)
    parts = F.transform(F.split("match", r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    small = F.forall(parts, lambda p: (F.char_length(p) < 3) | ((F.char_length(p) == 3) & (p <= "255")))
    return (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", small)
        .when(F.col("kind") == "card", F.when(n.between(16, 19), _luhn(digits)).otherwise(False))
        .when(F.col("kind") == "phone", n.between(8, 15))
        .otherwise(False)
    )


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def find_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Stored table of candidate spans: row number, id, kind, start, end, ``exact``, and for the other
    candidates the labelers' votes and features. A document without any has one row with NULLs."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    every = F.array_compact(F.array(*[_pieces(text, kind) for kind in PATTERNS]))
    found = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.flatten(every).alias("all"))
        .select("row", "id", F.explode_outer("all").alias("p"))
        .select("row", "id", "p.*"),
        "span-candidates",
    )
    digits = F.regexp_replace("match", "[^0-9]", "")
    n = F.char_length(digits)
    upto = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.char_length("match")).over(upto)
    spans = (
        found.withColumn("end", end)
        .withColumn("start", F.col("end") - F.char_length("match"))
        .withColumn("exact", _is_exact(digits))
    )
    is_number = (F.col("kind") == "card") & ~F.col("exact") & (n >= 12) & ~F.col("before").rlike(r"\+[0-9 ().-]*$")
    is_hex = (F.col("kind") == "secret") & F.col("match").rlike("[A-Fa-f]")
    whole = F.col("match").rlike(r"^(?:[0-9]{16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[A-Fa-f0-9]{32}|[A-Fa-f0-9]{40}|[A-Fa-f0-9]{64})$")
    quoted = F.col("before").rlike("[=:\"'] ?$")
    last, next_ = F.right("before", F.lit(1)), F.col("after")
    character = lambda c: F.when(c == "", "none").when(c.rlike(r"\s"), "blank").when(c.rlike("[A-Za-z]"), "letter").when(c.rlike("[\"'=:]"), "quote").otherwise("other")
    return spans.select(
        "row", "id", "start", "end", "exact",
        F.when(F.col("exact"), F.col("kind")).when(is_number, "account").when(is_hex, "secret").alias("kind"),
        _vote(whole, ~whole).alias("shape"),
        _vote(digits.rlike(ISSUER_PREFIXES) & is_number | F.col("before").rlike(KEY_WORDS), is_number).alias("gazetteer"),
        _vote(quoted, last.rlike("[A-Za-z.,/-]") | next_.rlike("[A-Za-z/-]")).alias("context"),
        # No account number has more digits, and a text can hold millions in a row.
        _vote(F.when(n <= MOST_DIGITS, _luhn(digits)).otherwise(False) & is_number, is_number).alias("checksum"),
        F.least(F.floor(F.char_length("match") / 4), F.lit(16)).cast("string").alias("length"),
        character(last).alias("before"), character(next_).alias("after"),
        (F.col("match").rlike("[0-9]") & F.col("match").rlike("[A-Za-z]")).cast("string").alias("mixed"),
    )


def estimate_reliability(patterns: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """From the number of spans per vote pattern, the probability that each pattern's spans are
    truly personal, by expectation-maximisation over two classes of independent labelers."""
    belief = {v: min(0.9, max(0.1, 0.5 + 0.2 * sum(v))) for v in patterns}
    for _ in range(ROUNDS):
        weight = {c: 1e-9 + sum(n * (belief[v] if c else 1 - belief[v]) for v, n in patterns.items()) for c in (0, 1)}
        rate: dict = defaultdict(lambda: 1.0)
        for v, n in patterns.items():
            for labeler, vote in enumerate(v):
                for c in (0, 1):
                    rate[c, labeler, vote] += n * (belief[v] if c else 1 - belief[v])
        for v in patterns:
            yes, no = (weight[c] * prod(rate[c, k, vote] / (weight[c] + 3) for k, vote in enumerate(v)) for c in (1, 0))
            belief[v] = yes / (yes + no)
    return belief


def train_classifier(counts: list[Row]) -> tuple[float, dict[tuple[str, str], float]]:
    """Naive Bayes over span features, trained on the estimated probabilities: the intercept, and
    the weight of each (feature, value)."""
    patterns: dict[tuple[int, ...], int] = defaultdict(int)
    for r in counts:
        patterns[tuple(r[k] for k in LABELERS)] += r["n"]
    belief = estimate_reliability(patterns)
    total, seen = [1.0, 1.0], defaultdict(lambda: [1.0, 1.0])
    for r in counts:
        p = belief[tuple(r[k] for k in LABELERS)]
        for c, share in enumerate((1 - p, p)):
            total[c] += share * r["n"]
            for f in FEATURES:
                seen[f, r[f]][c] += share * r["n"]
    return log(total[1] / total[0]), {k: log(v[1] / total[1]) - log(v[0] / total[0]) for k, v in seen.items()}


def personal_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, and ``spans``, an array of (kind, start, end, exact) sorted by
    the order of ``KINDS`` and then by start."""
    candidates = stored(find_spans(docs, id_column, text_column), "labelled-spans")
    open_ = candidates.where("NOT exact AND kind IS NOT NULL")
    intercept, weights = train_classifier(open_.groupBy(*LABELERS, *FEATURES).agg(F.count(F.lit(1)).alias("n")).collect())
    score = F.lit(intercept)
    for feature in FEATURES:
        known = [(value, w) for (name, value), w in weights.items() if name == feature]
        choice = F.lit(0.0)
        for value, w in known:
            choice = F.when(F.col(feature) == value, F.lit(w)).otherwise(choice)
        score = score + choice
    order = sum((F.when(F.col("kind") == kind, i).otherwise(0) for i, kind in enumerate(KINDS)), F.lit(0))
    chosen = F.when(F.col("kind").isNotNull() & (F.col("exact") | (score > 0)), F.struct(order.alias("order"), "start", "end", "kind", "exact"))
    grouped = candidates.groupBy("row", "id").agg(F.array_sort(F.collect_list(chosen)).alias("spans"))
    return grouped.select(F.col("id").alias(id_column), F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["exact"].alias("exact"))).alias("spans"))
