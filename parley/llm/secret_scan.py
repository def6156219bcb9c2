"""Find passwords, keys and tokens in texts, through an index of trigrams.

Most regular expressions of interest need certain letters in a row, and few
texts have them. Each rule's expression is turned into a Boolean query over
trigrams. The index lists, for every trigram that some query names, the
documents that contain it. Intersecting these lists leaves the documents in
which a rule can match at all; only there is its expression run. A rule that
needs no trigram scans every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as op, _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str      # valid, with the same meaning, for Java and for Python's re.ASCII
    least: int        # characters that the group below must have; shorter matches don't count
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
# Prefixes that well-known services give to their keys.
SERVICE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    # Up to the end of the key, or just its first line if the text has no end.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----)?", 20),
)
RULES = BASE_RULES + SERVICE_RULES
RUN = 128  # matches that are added up at a time


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Sets of lower-case trigrams; a text that the pattern matches has all trigrams of at least one set."""
    def cross(texts: set[str], more: set[str]) -> set[str]:
        return {a + b for a in texts for b in more}

    def trigrams(text: str) -> frozenset[str]:
        return frozenset(text[i : i + 3].lower() for i in range(len(text) - 2))

    def strings(items) -> set[str] | None:
        """All strings that the items match, if they are few."""
        texts = {""}
        for kind, value in items:
            if kind is op.LITERAL:
                more = {chr(value)}
            elif kind is op.SUBPATTERN:
                more = strings(value[3])
            elif kind is op.BRANCH:
                found = [strings(x) for x in value[1]]
                more = None if None in found else set().union(*found)
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                more = {chr(v) for _, v in value}
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                more = strings(value[2])
                more = None if more is None else more | {""}
            else:
                more = None
            if more is None or len(texts) * len(more) > 100:
                return None
            texts = cross(texts, more)
        return texts

    needed, texts = {frozenset()}, {""}
    for item in [*_parser.parse(pattern), None]:
        more = strings([item]) if item else None
        if more is None:
            needed = {n | trigrams(t) for n in needed for t in texts}
            texts = {""}
        else:
            texts = cross(texts, more)
    return {n for n in needed if not any(m < n for m in needed)}


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(key, rules): per key of docs(key, text), the rules whose trigrams it has. Rules without trigrams are left out.

    Rows that share a key count as one text with the trigrams of all.
    """
    # Each trigram of a set has its own bit; of a very long set, a part that fits a long is enough to narrow the search.
    terms = [(gram, f"{rule.kind}:{n}", 1 << bit, (1 << len(grams)) - 1, rule.kind)
             for rule in rules for n, grams in enumerate(sorted(sorted(g)[:63] for g in trigram_query(rule.pattern)))
             for bit, gram in enumerate(grams)]
    names = sorted({t[0] for t in terms})
    lower = docs.select("key", F.lower("text").alias("text"))
    index = lower.select("key", F.explode(F.array_compact(F.array(
        *(F.when(F.contains("text", F.lit(g)), F.lit(g)) for g in names)))).alias("trigram"))
    # The queries are as many as the rules make, so they fit every task.
    query = docs.sparkSession.createDataFrame(terms, "trigram string, part string, bit long, whole long, kind string")
    return (index.join(F.broadcast(query), "trigram").groupBy("key", "part", "whole", "kind").agg(F.bit_or("bit").alias("found"))
            .where("found = whole").groupBy("key").agg(F.collect_set("kind").alias("rules")))


def _runs(items: Column) -> Column:
    """The items, in order, in arrays of at most RUN. What is added up within a run stays short, however many items a text has."""
    def cut(all: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(all) / RUN).cast("int")), lambda n: F.slice(all, n * RUN + 1, RUN))

    return F.transform(F.array(items), cut)[0]  # so that the items are computed once


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """(start, place, end, kind) of the rule's matches, leftmost first, in characters from 0."""
    whole, value = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(g)) for g in (0, rule.group))
    between = F.split(text, rule.pattern, -1)
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + F.char_length(item["between"])
        end = start + F.char_length(item["whole"])
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        long = F.char_length(item["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(long, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def add_run(state: Column, run: Column) -> Column:
        return F.aggregate(run, F.struct(state["at"].alias("at"), none.alias("spans")), add,
                           lambda s: F.struct(s["at"].alias("at"), F.concat(state["spans"], s["spans"]).alias("spans")))

    items = F.arrays_zip(whole.alias("whole"), value.alias("value"), F.slice(between, 1, F.size(whole)).alias("between"))
    found = F.aggregate(_runs(items), F.struct(F.lit(0).alias("at"), none.alias("spans")), add_run, lambda s: s["spans"])
    return F.when(text.rlike(_long_enough(rule)), found).otherwise(none)


def _long_enough(rule: Rule) -> str:
    """Matches every text with a match that counts, and spares most others the search for positions."""
    plain = re.fullmatch(r"(\w*)(\[[^]]+\])\+", rule.pattern)
    return f"{plain[1]}{plain[2]}{{{rule.least - len(plain[1])},}}" if plain else rule.pattern


def _search(docs: DataFrame, id: str, text: str, rules: tuple[Rule, ...]) -> DataFrame:
    """(row, text, spans) per row of `docs`: all its columns, its text, and its secrets as find_secrets lists them."""
    def words(of: Column) -> Column:
        return F.coalesce(of.cast("string"), F.lit("")).alias("text")

    # Rows without an id are told apart by their text. Should two keys agree by chance, more rules are tried than needed.
    key = F.xxhash64(id, F.when(F.col(id).isNull(), words(F.col(text)))).alias("key")
    everywhere = [r.kind for r in rules if frozenset() in trigram_query(r.pattern)]
    likely = candidates(docs.select(key, words(F.col(text))), tuple(r for r in rules if r.kind not in everywhere))
    found = (docs.select(F.struct("*").alias("row"), key).join(likely, "key", "left")
             .select("row", "rules", words(F.col("row")[text])))
    spans = [_spans(F.col("text"), r, n) if r.kind in everywhere else
             F.when(F.array_contains("rules", r.kind), _spans(F.col("text"), r, n)) for n, r in enumerate(rules)]
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    return found.select("row", "text", F.array_sort(F.flatten(F.array(*(F.coalesce(s, none) for s in spans)))).alias("spans"))


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(id, text, spans) per row of `docs`, where spans lists (start, place, end, kind) by start, then rule.

    start and end count characters from 0; end is exclusive. place is the
    rule's place among `rules`. Matches of one rule don't overlap, those of two
    rules may. A null text counts as empty. Rows may repeat an id or have none.
    """
    found = _search(docs.select(id, text), id, text, rules)
    return found.select(F.col("row")[id].alias(id), F.col("text").alias(text), "spans")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with `mark` in place of every span; overlapping spans become one mark."""
    def cut(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        before = F.substring(state["part"], state["at"] - state["first"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"), state["first"].alias("first"), state["part"].alias("part"),
                        F.when(apart, F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"]).alias("out"))

    def cut_run(state: Column, run: Column) -> Column:
        # Only the part of the text that the run covers is looked at for each of its spans.
        part = F.substring(text, state["at"] + 1, F.array_max(F.transform(run, lambda s: s["end"])) - state["at"])
        start = F.struct(state["at"].alias("at"), state["at"].alias("first"), F.coalesce(part, F.lit("")).alias("part"), F.lit("").alias("out"))
        return F.aggregate(run, start, cut, lambda s: F.struct(s["at"].alias("at"), F.concat(state["out"], s["out"]).alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(_runs(spans), start, cut_run, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def without_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", length: str = "n_chars") -> DataFrame:
    """The documents with their secrets blotted out; all columns stay, and `length` counts the characters anew.

    Each row is changed where it was searched, so texts only move between executors.
    """
    changed = F.when(F.size("spans") > 0, redact(F.col("text"), F.col("spans"))).alias("changed")
    new = {text: F.col("changed"), length: F.char_length("changed")}
    return _search(docs, id, text, RULES).select("row", changed).select(*(
        F.coalesce(new[f.name].cast(f.dataType), F.col("row")[f.name]).alias(f.name) if f.name in new else F.col("row")[f.name].alias(f.name)
        for f in docs.schema))


def secret_scan(spark, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(r.kind) for r in BASE_RULES),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
