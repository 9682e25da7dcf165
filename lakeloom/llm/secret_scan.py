"""Find credentials in texts by patterns and by the entropy of random-looking strings.

Patterns catch known forms.  Other keys show themselves by how evenly they
use their characters: over each candidate string a window slides, and its
Shannon entropy is kept up to date from the count of the character that
enters and the one that leaves.  How much entropy is suspicious depends on the
character class of the string; known harmless forms are suppressed.  A path is
judged segment by segment, since a key can be one of them.

Everything is built-in expressions on single rows: no shuffle, no Python.  Time grows
with the length of a text, also of one that holds nothing but matches.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in reporting order, with the pattern and the least length of the capture group that counts.
ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12)
ACCESS_KEY = (r"AKIA[A-Z0-9]{14,}", 0, 18)
HEX = (r"[0-9a-f]{16,}", 0, 16)
PATTERNS = {"assign": ASSIGNED, "access": ACCESS_KEY, "hex": HEX}
ENTROPY = "entropy"

WINDOW = 20
SYMBOLS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
# A candidate is a whole run of key characters that holds a digit or both cases.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9]|[a-z+/_=-]*+[A-Z]++[A-Z+/_=-]*+[a-z])"
             r"[A-Za-z0-9+/_=-]{20,}+")
# Character classes from the narrowest, with the least entropy (bits per character) of a window.
# Digits alone are numbers of orders, calls or accounts, not keys, whatever their entropy.
CLASSES = ((r"\A[0-9+-]+\z", math.inf), (r"\A[0-9a-fA-F-]+\z", 3.1), (r"\A[a-z0-9_-]+\z|\A[A-Z0-9_-]+\z", 3.7),
           (r"\A.+\z", 3.9))
# Harmless forms: identifiers and integrity hashes.
ALLOWED = r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z|\Asha(1|256|384|512)-"
# Paths and placeholders are mostly harmless, but can hold a secret in one of their segments.
MIXED = r"/.*/.*/|(?i:example|sample|placeholder|changeme|dummy|x{6})"
SEGMENT = r"(?<![A-Za-z0-9+_=-])(?=[A-Za-z+_=-]*+[0-9])[A-Za-z0-9+_=-]{20,}+"
# Words and numbers with separators between them, as in titles and file names.
WORDS = (r"\A(?:(?:(?:[A-Z]?[a-z]{2,15}+(?![a-z]))++|[A-Z]{2,15}+(?![A-Za-z])|[A-Za-z](?![A-Za-z]))?+[0-9]{0,8}+"
         r"(?:[+_=-]++|\z))++\z")
# The last character of a run of one class; random base64 changes class at two of three characters, words rarely.
CHANGE = r"[a-z](?![a-z])|[A-Z](?![A-Z])|[0-9](?![0-9])|[+/_=-]"
LEAST_CHANGES = 0.42
# Base64 has both cases, and does not begin like a path of words.
BASE64 = r"\A(?=.*[A-Z])(?=.*[a-z])(?!/?[a-z]+/[a-z]+/)"


BLOCK = 256  # results gathered at a time, since appending to an array copies it
_SPAN = "struct<start:int,order:int,end:int,kind:string,first_byte:int,stop_byte:int>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _scan(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``step`` emits while it carries a state over ``items``, in time proportional to their number.

    ``step`` gives the new state and an array of results of type ``kind`` for a state and an item.
    """
    none = F.array().cast(f"array<{kind}>")

    def one(now: Column, item: Column) -> Column:
        state, out = step(now["state"], item)
        return F.struct(state.alias("state"), F.concat(now["out"], out).alias("out"))

    def block(now: Column, part: Column) -> Column:
        inside = F.aggregate(part, F.struct(now["state"].alias("state"), none.alias("out")), one)
        # A fold over one element names the result without copying what was gathered, as a transform would.
        return F.aggregate(F.array(inside), now, lambda own, r: F.struct(
            r["state"].alias("state"), F.array_append(own["out"], r["out"]).alias("out")))

    def blocks(all_items: Column) -> Column:
        last = F.floor((F.size(all_items) - 1) / BLOCK).cast("int")
        parts = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(all_items, k * BLOCK + 1, BLOCK))
        begin = F.struct(start.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out"))
        return F.when(F.size(all_items) > 0, F.flatten(F.aggregate(parts, begin, block)["out"])).otherwise(none)

    return _with(items, blocks)


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of the matches whose ``group`` has at least ``least`` characters, also as places in the UTF-8 bytes.

    A match starts after everything before it: the texts between the matches
    and the earlier matches themselves.
    """
    order = [*PATTERNS, ENTROPY].index(kind)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), counted.alias("value"))

    def step(at: Column, match: Column) -> tuple[Column, Column]:
        start, first = at["char"] + F.length(match["gap"]), at["byte"] + F.octet_length(match["gap"])
        end, stop = start + F.length(match["whole"]), first + F.octet_length(match["whole"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"),
                        first.alias("first_byte"), stop.alias("stop_byte"))
        return (F.struct(end.alias("char"), stop.alias("byte")),
                F.when(F.length(match["value"]) >= least, F.array(span)).otherwise(F.array().cast(f"array<{_SPAN}>")))

    matches = F.filter(found, lambda m: m["whole"].isNotNull())
    spans = _scan(matches, F.struct(F.lit(0).alias("char"), F.lit(0).alias("byte")), step, _SPAN)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _cut(data: Column, first: Column, stop: Column) -> Column:
    """Text between two places of its bytes; characters would be counted from the start for each."""
    return F.substring(data, first + 1, stop - first).cast("string")


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy of any ``window`` consecutive characters of ``value``.

    The entropy of a window is log2(w) - sum(n * log2(n)) / w over the counts
    n of its characters, so one step changes the sum by the two characters
    that change.
    """
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(SYMBOLS), c))
    # Each character with the one that leaves the window as it enters, so that a step looks nothing up in the text.
    moves = F.arrays_zip(codes.alias("new"), F.concat(F.array_repeat(F.lit(-1), window), codes).alias("gone"))

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def step(state: Column, move: Column) -> Column:
        new, gone, counts = move["new"], move["gone"], state["counts"]
        more, fewer = F.get(counts, new), F.coalesce(F.get(counts, gone), F.lit(1))
        total = (F.when(new == gone, state["total"])
                 .otherwise(state["total"] + weight(more + 1) - weight(more) + weight(fewer - 1) - weight(fewer)))
        moved = F.transform(counts, lambda n, k: n + (k == new).cast("int") - (k == gone).cast("int"))
        entropy = F.when(state["n"] >= window - 1, F.lit(math.log2(window)) - total / window).otherwise(F.lit(0.0))
        return F.struct(moved.alias("counts"), total.alias("total"), F.greatest(state["most"], entropy).alias("most"),
                        (state["n"] + 1).alias("n"))

    start = F.struct(F.array_repeat(F.lit(0), len(SYMBOLS) + 1).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0.0).alias("most"), F.lit(0).alias("n"))
    return F.aggregate(F.filter(moves, lambda m: m["new"].isNotNull()), start, step)["most"]


def _looks_random(value: Column) -> Column:
    """Enough entropy for the character class of ``value``; without digits its cases must change like random ones too."""
    least = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
    return F.when(~value.rlike("[0-9]") & ~_changes_often(value), False).otherwise(window_entropy(value) >= least)


def _changes_often(value: Column) -> Column:
    return F.regexp_count(value, F.lit(CHANGE)) >= LEAST_CHANGES * F.length(value)


def _random_segments(run: Column) -> Column:
    """Spans of the random-looking segments of a path or placeholder; all of it where it is base64 throughout."""
    value = run["value"]
    base64 = value.rlike(BASE64) & _changes_often(value)

    def is_secret(s: Column) -> Column:
        part = _cut(value.cast("binary"), s["first_byte"], s["stop_byte"])
        return F.when(part.rlike(ALLOWED) | part.rlike(WORDS), False).otherwise(_looks_random(part))

    # Candidates hold single-byte characters only, so both kinds of places move alike.
    parts = F.transform(F.filter(_spans(value, ENTROPY, SEGMENT, 0, WINDOW), is_secret), lambda s: F.struct(
        (run["span"]["start"] + s["start"]).alias("start"), s["order"].alias("order"),
        (run["span"]["start"] + s["end"]).alias("end"), s["kind"].alias("kind"),
        (run["span"]["first_byte"] + s["start"]).alias("first_byte"), (run["span"]["first_byte"] + s["end"]).alias("stop_byte")))
    return F.when(base64 & _looks_random(value), F.array(run["span"])).otherwise(parts)


def _open_candidates(text: Column, base: str) -> Column:
    """Spans of the candidate strings that no pattern match covers as a whole."""
    def step(covered: Column, s: Column) -> tuple[Column, Column]:
        is_base = s["order"] < len(PATTERNS)
        return (F.when(is_base, F.greatest(covered, s["end"])).otherwise(covered),
                F.when(~is_base & (s["end"] > covered), F.array(s)).otherwise(F.array().cast(f"array<{_SPAN}>")))

    return _scan(F.sort_array(F.concat(base, _spans(text, ENTROPY, CANDIDATE, 0, WINDOW))), F.lit(0), step, _SPAN)


def _random_spans(text: Column, base: str) -> Column:
    """Spans of the candidate strings, or of their segments, that look random."""
    nothing = F.array().cast(f"array<{_SPAN}>")

    def judged(data: Column) -> Column:
        runs = F.transform(_open_candidates(text, base), lambda s: F.struct(
            s.alias("span"), _cut(data, s["first_byte"], s["stop_byte"]).alias("value")))
        return F.flatten(F.transform(runs, lambda run: (
            F.when(run["value"].rlike(ALLOWED), nothing)
            .when(run["value"].rlike(MIXED), _random_segments(run))
            .when(_looks_random(run["value"]), F.array(run["span"])).otherwise(nothing))))

    return F.when(text.rlike(CANDIDATE), _with(text.cast("binary"), judged)).otherwise(nothing)


def _uncovered(base: str, random: str) -> Column:
    """Spans of ``random`` that no span of ``base`` touches, by one pass over both in the order of their starts."""
    entropy = len(PATTERNS)

    def step(state: Column, s: Column) -> tuple[Column, Column]:
        waiting = state["waiting"]  # the last random span, until all that may start inside it has come
        is_base = s["order"] < entropy
        hit = waiting.isNotNull() & (s["start"] < waiting["end"])
        free = s["start"] >= state["covered"]
        state = F.struct(F.when(is_base, F.greatest(state["covered"], s["end"])).otherwise(state["covered"]).alias("covered"),
                         F.when(is_base & ~hit, waiting).when(~is_base & free, s).alias("waiting"))
        done = F.when(~is_base & waiting.isNotNull(), F.array(waiting)).otherwise(F.array().cast(f"array<{_SPAN}>"))
        return state, done

    start = F.struct(F.lit(0).alias("covered"), F.lit(None).cast(_SPAN).alias("waiting"))
    # A span after all others releases the last one.
    last = F.struct(F.lit((1 << 31) - 1).alias("start"), F.lit(entropy).alias("order"), F.lit((1 << 31) - 1).alias("end"),
                    F.lit(ENTROPY).alias("kind"), F.lit(0).alias("first_byte"), F.lit(0).alias("stop_byte"))
    both = F.array_append(F.sort_array(F.concat(base, random)), last)
    return F.when(F.size(random) > 0, _scan(both, start, step, _SPAN)).otherwise(F.col(random))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Append ``base_spans`` and ``secret_spans`` to every row.

    Both are arrays of (start, order, end, kind, first_byte, stop_byte) sorted by start and
    kind, in characters and in UTF-8 bytes with exclusive ends.  ``base_spans`` holds the pattern
    matches; ``secret_spans`` adds random-looking strings that no pattern
    covers.  A null text has no spans.  Columns of ``docs`` with these names
    are replaced; other columns pass through.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[_spans(text, kind, *rule) for kind, rule in PATTERNS.items()])
    found = docs.withColumn("base_spans", F.sort_array(base)).withColumn("secret_spans", _random_spans(text, "base_spans"))
    return found.withColumn("secret_spans", F.sort_array(F.concat("base_spans", _uncovered("base_spans", "secret_spans"))))


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark`` (touching spans by one); other texts stay as they are.

    Returns the columns of ``docs``; ``n_chars``, where there is one, is counted anew for changed texts.
    """
    # The row travels as one column, so none of its names can clash.
    found = find_secrets(docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), "text"))

    def pieces(data: Column) -> Column:
        def step(at: Column, s: Column) -> tuple[Column, Column]:
            kept = F.when(s["first_byte"] >= at, F.array(_cut(data, at, s["first_byte"]))).otherwise(F.array().cast("array<string>"))
            return F.greatest(at, s["stop_byte"]), kept

        end = F.array_max(F.transform("secret_spans", lambda s: s["stop_byte"]))
        return F.concat(F.array_join(_scan(F.col("secret_spans"), F.lit(0), step, "string"), mark), F.lit(mark),
                        _cut(data, end, F.octet_length(data)))

    cut = _with(F.col("text").cast("binary"), pieces)
    changed = F.size("secret_spans") > 0
    new = {"text": F.when(changed, cut).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length(cut)).otherwise(F.col("row")["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return found.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
