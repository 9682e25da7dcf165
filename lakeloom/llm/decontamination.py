"""Find benchmark questions in documents, also with other numbers, names or units.

Numbers, quantities with units and names become typed placeholders, and the
rest is lower-cased words.  A capitalised word that starts a sentence may be a
name or not, so it is read both ways.  Windows of these templates are joined by
hash.  Windows that line up between one document and one item must then use their
slots consistently: a value of the item always stands for the same value in
the document.  Otherwise only windows with the item's own values count.  Items
without a telling window are matched by longer windows or as a whole.  A
document must hold a fair share of an item, so a stock phrase is no leak.
Documents without any window of an item are left out first.  The others are cut
into parts, because every hit copies the row it is found in: a long document
full of hits then takes memory in proportion to its length, not to its square.
Everything is built-in expressions: no Python runs on rows.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.sources.storage import written

WINDOW = 8
# A window must hold at least this many words that are not placeholders.
LEAST_WORDS = 5
# Other words that a shorter sentence must hold to be told with other values.
LEAST_SENTENCE = 3
# Windows with the item's own values that outweigh contradictory slots; a single one may be a stock phrase.
LEAST_OWN = 2
# Length of the windows of items whose shorter ones hold too many placeholders.
LONG_WINDOW = 16
# A document must hold this share of the item's windows, or this many of them: about 20 words in a row.
LEAST_SHARE = 0.3
ENOUGH_WINDOWS = 12
# Item windows broadcast at once (about 100 bytes each); more are joined in several passes.
BROADCAST_WINDOWS = 200_000
# Words of a document that are searched, and copied for every hit, as one row.
PART = 256

UNITS = ("km|cm|mm|m|kg|mg|g|ml|l|h|min|s|ms|hours|hour|minutes|minute|seconds|days|day|weeks|years|miles|mile|"
         "feet|inches|pounds|dollars|euros|cents|percent|degrees|%")
_DIGITS = r"(?=[0-9])(?<![\p{L}\p{N}])[0-9]+(?:[.,:/][0-9]+)*"
NUMBER = rf"{_DIGITS}(?![\p{{L}}\p{{N}}])"
QUANTITY = rf"{_DIGITS}\x20?(?:{UNITS})(?![\p{{L}}\p{{N}}])"
TITLES = "Dr|Mr|Mrs|Ms|Prof|St"
_CAPITALISED = rf"(?!(?:{TITLES})\b)\p{{Lu}}\p{{Ll}}+(?![\p{{L}}\p{{N}}])"
# A capitalised word inside a sentence or after a title.
NAME = rf"(?=\p{{Lu}})(?<=[\p{{Ll}}\p{{N}},;]\x20|\b(?:{TITLES})\.\x20){_CAPITALISED}"
# Any other one starts a sentence, a quotation or a line: a name or an ordinary word.
OPENER = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}]){_CAPITALISED}"
# Placeholders: control characters, which never are parts of words.
MARKS = {"\u0001": NAME, "\u0002": QUANTITY, "\u0003": NUMBER}
# Stands before a word that may be a name.
MAYBE = "\u0004"
SLOT = rf"{QUANTITY}|{NUMBER}|{NAME}"
TYPED_SLOT = rf"{QUANTITY}|{NUMBER}|{OPENER}"


def template(text: Column) -> Column:
    """Words and placeholders of a text, in order; words that may be names are marked."""
    for mark, pattern in MARKS.items():
        text = F.regexp_replace(text, pattern, f" {mark} ")
    text = F.regexp_replace(text, OPENER, f" {MAYBE}$0")
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}\x01-\x04]+"), "")


def _is_slot(word: Column) -> Column:
    return word.isin(*MARKS)


def _hashes(words: str, starts: Column | str, length: int) -> Column:
    """Hash of the window of this ``length`` at every start."""
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]))


def _starts(tokens: str, length: int) -> Column:
    """Starts of all windows; none in texts shorter than a window."""
    last = F.size(tokens) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _starts_around(tokens: str, length: int) -> Column:
    """Starts of all windows that hold a word that may be a name."""
    openers = F.array_compact(F.transform(tokens, lambda w, i: F.when(w.startswith(MAYBE), i)))
    last = F.size(tokens) - length
    around = F.transform(openers, lambda i: F.sequence(F.greatest(i - (length - 1), F.lit(0)), F.least(i, last)))
    return F.when(last >= 0, F.array_distinct(F.flatten(around))).otherwise(F.array().cast("array<int>"))


def _values(words: str, pattern: str) -> Column:
    """For every word of a template, the value in lower case that it stands for; null unless it is a placeholder."""
    kinds = F.array_join(F.transform(words, lambda w: F.when(_is_slot(w), "s").otherwise("w")), "")
    found = F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.lower)
    # Words up to the next placeholder, and its value.
    runs = F.arrays_zip(F.split(kinds, "s").alias("before"), found.alias("value"))
    none = F.lit(None).cast("string")
    return F.slice(F.flatten(F.transform(runs, lambda r: F.concat(
        F.array_repeat(none, F.coalesce(F.length(r["before"]), F.lit(0))), F.array(r["value"])))), 1, F.size(words))


def _slots(values: Column | str, at: str, length: str) -> Column:
    """Values that the placeholders of the window at ``at`` stand for."""
    return F.array_compact(F.slice(values, F.col(at) + 1, F.col(length)))


def _readings(templates: DataFrame) -> DataFrame:
    """Adds words and typed: the template ``tokens`` with possible names as words and as names."""
    name = F.lit(next(iter(MARKS)))
    return templates.withColumns({"words": F.transform("tokens", lambda w: F.ltrim(w, F.lit(MAYBE))),
                                  "typed": F.transform("tokens", lambda w: F.when(w.startswith(MAYBE), name).otherwise(w))})


def _hits(templates: DataFrame, columns: list[str], lengths: list[int], items: DataFrame, passes: int) -> DataFrame:
    """``columns`` of the templates and the row of ``items`` of every window that they share.

    Adds at, where the window starts, and doc_named, whether possible names are read as names in it.
    """
    around = {f"around{n}": _starts_around("tokens", n) for n in lengths}
    hashes = F.concat(*[_hashes("words", _starts("tokens", n), n) for n in lengths],
                      *[_hashes("typed", f"around{n}", n) for n in lengths])
    # Use an outer generator: for an inner one Spark filters on the size of the
    # arrays first, and computes them once more for every window in doing so.
    windows = (_readings(templates).withColumns(around)
               .withColumns({"hashes": hashes, "starts": F.concat(*[_starts("tokens", n) for n in lengths]),
                             "around": F.concat(*around)})
               .select(*columns, "starts", "around", F.posexplode_outer("hashes").alias("place", "hash")))
    parts = [windows.join(F.broadcast(items.filter(F.pmod("hash", F.lit(passes)) == n)), "hash") for n in range(passes)]
    # The hashes of the second reading follow those of the first.
    second = F.col("place") - F.size("starts")
    return (reduce(DataFrame.unionByName, parts)
            .withColumns({"at": F.when(second >= 0, F.get("around", second)).otherwise(F.get("starts", F.col("place"))),
                          "doc_named": second >= 0}))


def _alone(words: str) -> Column:
    """Pattern that finds this template, in lower case, as a sentence or line of its own."""
    value = F.lit(rf"[\p{{L}}\p{{N}}]++(?:[.,:/][0-9]++)*+(?:\x20?(?:{UNITS})(?![\p{{L}}\p{{N}}]))?+")
    parts = F.transform(words, lambda w: F.when(_is_slot(w), value).otherwise(w))
    return F.concat(F.lit(r"(?:\A|[^\p{L}\p{N}\x20,-])\s*+"), F.array_join(parts, r"[^\p{L}\p{N}]+"),
                    F.lit(r"\x20*+(?:\z|[^\p{L}\p{N}\x20,-])"))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """The windows that tell an item of the benchmark, in both readings of words that may be names.

    These are its windows of ``WINDOW`` words with enough words besides the
    placeholders; without any, such windows of ``LONG_WINDOW``; without these,
    the whole template or all its long windows.  If they hold few words, a short
    template with other values must be a sentence of its own (``alone`` is its
    pattern), and ``verbatim`` asks for the item's own values.  ``anywhere`` tells whether
    own values count inside a sentence as well, ``least`` how many windows a document must hold.
    """
    size = F.size("words")

    def n_words(at: Column, length: Column) -> Column:
        return F.size(F.filter(F.slice("words", at + 1, length), lambda w: ~_is_slot(w)))

    def telling(length: int) -> Column:
        starts = F.when(size >= length, F.sequence(F.lit(0), size - length)).otherwise(F.array().cast("array<int>"))
        return F.filter(starts, lambda at: n_words(at, F.lit(length)) >= LEAST_WORDS)

    length = (F.when(F.size("short") > 0, WINDOW).when(F.size("long") > 0, LONG_WINDOW)
              .otherwise(F.least(size, F.lit(LONG_WINDOW))))
    starts = (F.when(F.size("short") > 0, F.col("short")).when(F.size("long") > 0, F.col("long"))
              .otherwise(F.sequence(F.lit(0), size - F.col("length"))))
    words = n_words(F.col("item_at"), F.col("length"))
    # A long template tells an item also when only half of it is words.
    tells = (words >= LEAST_WORDS) | ((F.col("length") >= WINDOW) & (2 * words >= F.col("length")))
    sentence = size < WINDOW
    least = F.least(F.lit(ENOUGH_WINDOWS), F.ceil(F.size("starts") * LEAST_SHARE)).cast("int")
    window = F.slice("words", F.col("item_at") + 1, F.col("length"))
    readings = F.array(F.struct(F.lit(False).alias("named"), "words", _values("words", SLOT).alias("values")),
                       F.struct(F.lit(True).alias("named"), F.col("typed").alias("words"),
                                _values("typed", TYPED_SLOT).alias("values")))
    text = F.coalesce("text", F.lit(""))
    return (_readings(benchmark.select(F.col("item_id").alias("key"), text.alias("text"), template(text).alias("tokens")))
            .filter(F.size("tokens") > 0)
            .select("key", F.col("words").alias("plain"), F.inline(readings))
            .withColumns({"short": telling(WINDOW), "long": telling(LONG_WINDOW)})
            .withColumn("length", length).withColumn("starts", starts).withColumn("least", least)
            .select("key", "plain", "named", "words", "values", "length", "least", F.explode("starts").alias("item_at"))
            # Only windows that read differently are kept twice.
            .filter(~F.col("named") | (window != F.slice("plain", F.col("item_at") + 1, F.col("length"))))
            .select(F.xxhash64(window).alias("hash"), "length", F.col("key").alias("item_id"), "item_at", "named", "least",
                    _slots("values", "item_at", "length").alias("item_slots"),
                    (~tells & ~(sentence & (words >= LEAST_SENTENCE) & (2 * words >= size))).alias("verbatim"),
                    (size >= LEAST_WORDS).alias("anywhere"), F.when(~tells & sentence, _alone("words")).alias("alone"))
            .distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Takes doc_id and text of ``docs``, item_id and text of ``benchmark``, and
    returns doc_id, item_id, n_windows (item windows found in the best
    alignment) and reparameterised (whether slots hold other values).  Rows
    with the same doc_id count as one document.  Null and empty texts match
    nothing; items of fewer than ``LEAST_WORDS`` words only count where they
    are a sentence or line of their own.  Fewer windows than ``LEAST_SHARE`` of
    the item's, as from a stock phrase, are no leak unless there are ``ENOUGH_WINDOWS``.

    The item windows are counted before they are broadcast; a benchmark of
    more than ``BROADCAST_WINDOWS`` windows is searched in several passes.
    """
    items = written(item_windows(benchmark), "item_windows")
    sizes = {r["length"]: r["count"] for r in items.groupBy("length").count().collect()}
    passes, lengths = max(1, ceil(sum(sizes.values()) / BROADCAST_WINDOWS)), sorted(sizes) or [WINDOW]
    texts = docs.select(F.col("doc_id").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("key", "text"))
    shared = (_hits(texts.select("row", template(F.col("text")).alias("tokens")), ["row"], lengths,
                    items.select("hash", "alone").distinct(), passes)
              .groupBy("row").agg(F.collect_set("alone").alias("alone")))
    # Of the short items, ``fitting`` are those that are a sentence of the text.
    suspects = written(texts.join(shared, "row").select(
        "key", "text", F.filter("alone", lambda p: F.regexp_like(F.lower("text"), p)).alias("fitting")), "suspects")
    # Zipped, so that each array is computed once for all parts.
    told = F.arrays_zip("tokens", "plain_values", "typed_values")
    cuts = F.transform(F.sequence(F.lit(0), F.size("told"), F.lit(PART)),
                       lambda i: F.slice("told", i + 1, PART + max(lengths) - 1))
    parts = (_readings(suspects.withColumn("tokens", template(F.col("text"))))
             .withColumns({"plain_values": _values("words", SLOT), "typed_values": _values("typed", TYPED_SLOT)})
             .withColumn("told", told).select("key", "fitting", F.posexplode_outer(cuts).alias("part", "told"))
             .select("key", "fitting", "part", *[F.col("told")[c].alias(c) for c in ("tokens", "plain_values", "typed_values")]))
    found = _hits(parts, ["key", "fitting", "part", "plain_values", "typed_values"], lengths, items, passes)
    doc_slots = _slots(F.when(F.col("doc_named"), F.col("typed_values")).otherwise(F.col("plain_values")), "at", "length")
    slots = F.when(F.size("item_slots") > 0, F.arrays_zip(F.col("item_slots").alias("item"), doc_slots.alias("doc")))
    own = F.coalesce(~F.exists("slots", lambda s: ~s["item"].eqNullSafe(s["doc"])), F.lit(True))
    # Conditions on single hits are columns, not filters: Spark would move those into the join.
    hits = (found.select(F.col("key").alias("doc_id"), "item_id", "item_at",
                         (F.col("part") * PART + F.col("at") - F.col("item_at")).alias("shift"),
                         F.struct("doc_named", "named").alias("reading"), "least", slots.alias("slots"), "verbatim", "anywhere",
                         (F.col("alone").isNull() | F.array_contains("fitting", F.col("alone"))).alias("fits"))
            .withColumn("own", own))
    counts = F.when(F.col("own"), F.col("anywhere") | F.col("fits")).otherwise(~F.col("verbatim") & F.col("fits"))
    aligned = (hits.groupBy("doc_id", "item_id", "shift", "reading")
               .agg(F.min("least").alias("least"), F.collect_set(F.when(counts, F.col("item_at"))).alias("all"),
                    F.collect_set(F.when(counts & F.col("own"), F.col("item_at"))).alias("own"),
                    F.array_distinct(F.flatten(F.collect_set(F.when(counts, F.col("slots"))))).alias("slots")))
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda s: s["item"])))
    changed = F.exists("slots", lambda s: ~s["item"].eqNullSafe(s["doc"]))
    places = F.when(consistent, F.col("all")).when(F.size("own") >= LEAST_OWN, F.col("own"))
    union = lambda column: F.array_distinct(F.flatten(F.collect_set(column)))
    return (aligned.select("doc_id", "item_id", "shift", "least", places.alias("places"), changed.alias("changed"))
            .filter(F.size("places") > 0).groupBy("doc_id", "item_id", "shift")
            .agg(F.min("least").alias("least"), union("places").alias("places"), F.max("changed").alias("changed"))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.size("places")).cast("bigint").alias("n_windows"), F.min("changed").alias("reparameterised"),
                 F.size(union("places")).alias("held"), F.min("least").alias("least"))
            .filter("held >= least").select("doc_id", "item_id", "n_windows", "reparameterised"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns.

    Rows are told apart by doc_id and a hash of the text, so rows that repeat
    an id, or have none, are judged by their own text.
    """
    own = F.struct("doc_id", F.xxhash64("text").alias("text"))
    rows = docs.select(F.to_json(own).alias("doc_id"), "text")
    leaked = written(find_leaks(rows, benchmark).select(F.col("doc_id").alias("leaked")).distinct(), "leaked")
    return docs.join(leaked, F.to_json(own) == leaked["leaked"], "left_anti")
