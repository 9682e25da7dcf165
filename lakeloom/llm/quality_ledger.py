"""Document quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so that a policy is a mask over those bits: a new
policy version, or the effect of dropping one rule, needs no second pass over
the texts.  Only built-in expressions are used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
SPAN = 5

# One failure bit per rule, in this order.  A rule is a condition on the measurements.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 2 * n_dup_lines > n_lines",
    "stuttered_words": "10 * n_stutters > 3 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
# Policy versions: a document is kept when none of the version's rules fails.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "2026-1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "stuttered_words",
               "odd_word_length"),
}


def mask(rules: tuple[str, ...]) -> int:
    """The failure bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def measure(docs: DataFrame) -> DataFrame:
    """Append the measurements of the rules and ``failures``, the bits of the failed rules.

    A null text has no words.  Measurements: n_words, word_chars, n_symbols,
    n_lines (lines with a word), n_dup_lines, n_stutters (words equal to the
    one before) and n_repeat_words (words in five-word windows that occur more
    than once).  Columns of ``docs`` with the name of a measurement are
    replaced, names that start with ``_ledger_`` are reserved, and all other
    columns pass through.
    """
    text = F.coalesce("text", F.lit(""))
    window = F.transform(F.sequence(F.lit(0), F.size("_ledger_words") - SPAN), lambda i: F.xxhash64(
        *[F.get("_ledger_words", i + k) for k in range(SPAN)]))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.withColumn("_ledger_words", F.array_remove(F.split(text, SPACE), ""))
    df = df.withColumns({
        "_ledger_windows": F.when(F.size("_ledger_words") >= SPAN, window).otherwise(F.array().cast("array<bigint>")),
        "_ledger_lines": lines})
    repeats = F.size(F.array_distinct("_ledger_windows")) < F.size("_ledger_windows")
    pairs = F.sort_array(F.transform("_ledger_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_ledger_sorted", F.when(repeats, pairs))
    same = F.filter("_ledger_sorted", lambda p, k: (
        (F.get("_ledger_sorted", k - 1)["h"] == p["h"]) | (F.get("_ledger_sorted", k + 1)["h"] == p["h"])))
    df = df.withColumn("_ledger_places", F.sort_array(F.transform(same, lambda p: p["i"])))
    covered = F.aggregate("_ledger_places", F.struct(F.lit(0).alias("n"), F.lit(-SPAN).alias("at")), lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(SPAN), i - s["at"])).alias("n"), i.alias("at")))["n"]
    df = df.withColumns({
        "n_words": F.size("_ledger_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_ledger_words", "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        "n_lines": F.size("_ledger_lines").cast("bigint"),
        "n_dup_lines": (F.size("_ledger_lines") - F.size(F.array_distinct("_ledger_lines"))).cast("bigint"),
        "n_stutters": F.size(F.filter("_ledger_words", lambda w, i: w == F.get("_ledger_words", i - 1))).cast("bigint"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("bigint")})
    df = df.drop("_ledger_words", "_ledger_windows", "_ledger_lines", "_ledger_sorted", "_ledger_places")
    bits = sum((F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())),
               F.lit(0))
    return df.withColumn("failures", bits.cast("bigint"))


def passes(policy: str) -> Column:
    """Whether a ledger row is kept under a policy version."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """What each rule contributes to each policy, from the ledger's bits alone.

    Returns policy, rule, failing (documents that fail the rule), only_here
    (documents that the policy would keep without the rule) and documents.
    The ledger is first reduced to one row per combination of bits, at most
    two to the number of rules.
    """
    rows = F.array(*[F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.lit(mask(rules)).alias("mask"),
                              F.lit(mask((r,))).alias("bit")) for p, rules in policies.items() for r in rules])
    counts = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    failed = F.col("failures").bitwiseAND(F.col("r.mask"))
    return (counts.withColumn("r", F.explode(rows)).groupBy("r.policy", "r.rule").agg(
        F.sum(F.when(failed.bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(failed == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_here"),
        F.sum("n").alias("documents")))
