"""Find and sanitise personal data, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form. Each value
found is a protected entity. From all documents it is then counted how often a word of a
value's documents occurs elsewhere. With p(value | word) the share of the word's documents that
hold the value, the word discloses ``1 - log p / log p(value)`` of the value's information: the
pointwise mutual information over the self-information. The share is smoothed towards
p(value), so that it is also sound for values and words of one or two documents. Words above
one threshold are generalised to their kind, above a higher one removed.

Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.spans import bind, match_spans, split_matches
from tripwise.llm.tables import column, saved, unused

KINDS = ("email", "ip", "card", "phone")
# Each finds the leftmost non-overlapping matches of the plain form beside it, without backtracking.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text with a value of the kind has at least.
PRESENT = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
# Words that may disclose a value: names and numbers of any length.
WORD = r"[\p{L}\p{M}\p{N}]++"
# The smoothed share counts this many documents more, in which the value is as frequent as in all.
PRIOR = 2


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str) -> Callable[[Column], Column]:
    """Whether a match of the pattern is a value of its kind."""
    return {
        "email": lambda v: F.lit(True),
        "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
        "card": lambda v: bind(_digits(v), lambda d: F.length(d).between(13, 19) & F.call_function("luhn_check", d)),
        "phone": lambda v: F.length(_digits(v)).between(9, 15),
    }[kind]


def find_values(text: Column) -> Column:
    """Array of (kind, start, end, value), by kind and start; code points, ends exclusive."""
    found = []
    for kind in KINDS:
        valid, name = _valid(kind), F.lit(kind).alias("kind")
        spans = F.filter(match_spans(text, PATTERNS[kind]), lambda m: valid(m["value"]))
        named = F.transform(spans, lambda m: F.struct(name, m["start"], m["end"], m["value"])).cast(SPANS)
        found.append(F.when(text.rlike(PRESENT[kind]), named).otherwise(F.array().cast(SPANS)))
    return F.concat(*found)


def _without_values(text: Column, mask: Callable[[str, Column], Column]) -> Column:
    """The text with ``mask(kind, value)`` in place of each value."""

    def masked(kind: str) -> Callable[[Column], Column]:
        return lambda t: F.when(t.rlike(PRESENT[kind]), _replaced(t, PATTERNS[kind], _valid(kind), lambda v: mask(kind, v))).otherwise(t)

    for kind in KINDS:
        text = bind(text, masked(kind))
    return text


def _blanked(text: Column) -> Column:
    """The text with bars over its values, so that all other words keep their places."""
    return _without_values(text, lambda _, value: F.repeat(F.lit("|"), F.length(value)))


def disclosing_words(docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = 0.8) -> DataFrame:
    """Rows (key, word, disclosure): words of a document that give away a value it holds."""
    own = docs.select(column(key).alias("key"), F.coalesce(column(text), F.lit("")).alias("text"))
    words = F.array_distinct(F.regexp_extract_all(F.lower(_blanked(F.col("text"))), F.lit(WORD), F.lit(0)))
    everywhere = own.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("seen"))
    entities = F.array_distinct(F.transform(find_values(F.col("text")), lambda v: F.xxhash64(
        v["kind"], F.when(v["kind"] == "email", F.lower(v["value"])).otherwise(_digits(v["value"])))))
    holders = saved(own.select("key", entities.alias("entities"), "text").filter(F.size("entities") > 0).select("key", "entities", words.alias("words")), "values")

    # Values that the same documents hold are disclosed alike and count as one.
    held = holders.select("key", F.explode("entities").alias("entity")).distinct()
    alike = held.groupBy("entity").agg(F.count(F.lit(1)).alias("held"), F.bit_xor(F.xxhash64("key")).alias("group"))
    groups = held.join(alike, "entity").select("key", "group", "held").distinct()
    pairs = holders.select("key", F.explode("words").alias("word")).distinct().join(groups, "key")
    together = pairs.groupBy("group", "held", "word").agg(F.count(F.lit(1)).alias("both"))
    value_share = F.col("held") / (max(docs.count(), 2) + 1.0)
    share = (F.col("both") + PRIOR * value_share) / (F.greatest("seen", "both") + PRIOR)
    strong = together.join(everywhere, "word").withColumn("disclosure", 1 - F.log(share) / F.log(value_share)).filter(F.col("disclosure") >= threshold)
    return pairs.join(strong, ["group", "held", "word"]).groupBy("key", "word").agg(F.max("disclosure").alias("disclosure"))


def sanitise(docs: DataFrame, text: str = "text", key: str = "doc_id", generalise: float = 0.8, remove: float = 0.95) -> DataFrame:
    """Add ``spans`` (kind, start, end, value) and ``clean_text`` to every document.

    Values become their kind in brackets. Words that disclose a value of the same document
    (kind ``term``) become ``[WORD]`` from ``generalise`` on and vanish from ``remove`` on.
    Null and empty texts have no spans and an empty clean text. Rows that repeat are treated
    alike; documents that share a key share their words. A column of ``docs`` with one of the
    new names is replaced. An empty table gives no rows.
    """
    terms, values, whole = (unused(docs, n) for n in ("_terms", "_values", "_whole"))
    found = disclosing_words(docs, text, key, generalise).groupBy(F.col("key").alias(terms + "key")).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "disclosure"))).alias(terms))
    joined = docs.join(found, column(key) == F.col(terms + "key"), "left").withColumn(whole, F.coalesce(column(text), F.lit("")))
    words = F.filter(match_spans(_blanked(F.col(whole)), WORD), lambda m: F.map_contains_key(F.col(terms), F.lower(m["value"])))
    term_spans = F.transform(words, lambda m: F.struct(F.lit("term").alias("kind"), m["start"], m["end"], m["value"])).cast(SPANS)
    spans = F.concat(find_values(F.col(whole)), F.when(F.col(terms).isNotNull(), term_spans).otherwise(F.array().cast(SPANS)))

    clean = _without_values(F.col(whole), lambda kind, _: F.lit(f"[{kind.upper()}]"))
    masks = "|".join(rf"\[{kind.upper()}\]" for kind in KINDS)  # taken whole, as they are no words of the text
    hidden = _replaced(clean, f"{masks}|{WORD}", lambda v: F.map_contains_key(F.col(terms), F.lower(v)),
                       lambda v: F.when(F.element_at(F.col(terms), F.lower(v)) >= remove, "").otherwise("[WORD]"))
    kept = [column(c) for c in docs.columns if c.lower() not in ("spans", "clean_text")]
    return joined.select(*kept, spans.alias("spans"), F.when(F.col(terms).isNull(), clean).otherwise(hidden).alias("clean_text"))


def _replaced(text: Column, pattern: str, valid: Callable[[Column], Column], new: Callable[[Column], Column]) -> Column:
    parts = F.transform(split_matches(text, pattern), lambda p: F.concat(
        p["gap"], F.when(p["match"].isNull(), "").when(valid(p["match"]), new(p["match"])).otherwise(p["match"])))
    return F.array_join(parts, "")
