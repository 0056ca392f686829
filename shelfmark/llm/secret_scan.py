"""Find credentials in texts with an inverted index of trigrams and regular expressions.

Each rule's expression is turned into a Boolean query over trigrams that every
match must contain. Postings (trigram, document) of those trigrams are
intersected per document, and only documents that satisfy a rule's query are
searched with its expression. A rule without mandatory trigrams is searched in
every document.

Defined cases: a null or empty text has no span; spans of different kinds may
overlap and are all reported; equal rows, and rows sharing an id, are each
judged by their own text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfmark.llm.common import read


class Rule(NamedTuple):
    kind: str
    regex: str          # means the same to Java and to Python
    group: int = 0      # this group ...
    least: int = 0      # ... has at least so many characters


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# A private key runs to its END line, whatever its lines look like, unless five hyphens come before.
# Without that line it takes header lines, then long runs of base64 and lines of nothing else.
_KEY_NAME = r"(?:[A-Z0-9]+ )*PRIVATE KEY-----"
_KEY_GAP = r"(?:[\x20\t>]|\\[nr]|\r?\n)*+"
_KEY_REST = (rf"(?:(?:[^-]|-(?!----))*+-----END {_KEY_NAME}"
             rf"|(?:{_KEY_GAP}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
             rf"(?:{_KEY_GAP}(?:[A-Za-z0-9+/]{{24,}}+=*+|[A-Za-z0-9+/]++=*+(?![^\r\n\\])))*+)")

# Public formats of further credentials.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", f"-----BEGIN {_KEY_NAME}{_KEY_REST}"),
)

# Elements of an array that are added up from the start of a block, so that long arrays take no quadratic time.
BLOCK = 256

# Alternatives followed side by side while a query is derived; with more, the literal text so far ends.
MOST_ALTERNATIVES = 64


def trigram_query(regex: str) -> list[frozenset[str]]:
    """Trigrams, in lower case, that matches contain: one of the returned sets as a whole.

    An empty set in the list means that some match needs no trigram.
    """
    # (trigrams seen, literal text just before this point)
    states = {(frozenset(), "")}
    states = _follow(re._parser.parse(regex), states)
    found = {grams for grams, _ in states}
    return sorted((s for s in found if not any(other < s for other in found)), key=sorted)


def _follow(items, states: set) -> set:
    for op, value in items:
        name = str(op)
        if name == "LITERAL":
            states = {_append(state, chr(value).lower()) for state in states}
        elif name == "SUBPATTERN":
            states = _follow(value[3], states)
        elif name == "BRANCH":
            states = set().union(*(_follow(branch, states) for branch in value[1]))
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            states = states | _follow(value[2], states)
        elif name == "MAX_REPEAT" and value[0] > 0:
            states = {(grams, "") for grams, _ in _follow(value[2], states)}
        elif name != "AT":
            states = {(grams, "") for grams, _ in states}
        if len(states) > MOST_ALTERNATIVES:
            states = {(grams, "") for grams, _ in states}
    return states


def _append(state: tuple[frozenset[str], str], char: str) -> tuple[frozenset[str], str]:
    grams, before = state
    text = before + char
    return (grams | {text[-3:]} if len(text) >= 3 else grams), text[-2:]


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index (trigram, doc_id), for the trigrams that queries name."""
    lower = docs.select("doc_id", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query a document satisfies, those without one left out."""
    queries = {rule.kind: trigram_query(rule.regex) for rule in rules}
    queries = {kind: query for kind, query in queries.items() if all(query)}
    postings = trigram_postings(docs, sorted(set().union(*(s for query in queries.values() for s in query))))
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    fits = lambda query: reduce(Column.__or__, (
        F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(s))))) == len(s) for s in query))
    return (held.select("doc_id", F.array_compact(F.array(*[
                F.when(fits(query), F.lit(kind)) for kind, query in queries.items()])).alias("kinds"))
            .where(F.size("kinds") > 0))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value worked out once however often use reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, zero: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array what add makes of zero and all elements before it."""
    fold = lambda part, start: F.aggregate(part, start, add)
    blocks = F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int"))
    starts = F.aggregate(blocks, F.array(zero), lambda found, k: F.concat(
        found, F.array(fold(F.slice(values, k * BLOCK + 1, BLOCK), F.element_at(found, -1)))))
    return _let(starts, lambda start: F.transform(values, lambda _, i: fold(
        F.slice(values, i - i % BLOCK + 1, i % BLOCK), F.get(start, F.floor(i / BLOCK).cast("int")))))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of a rule as array<struct<start, place, kind, end, size>>, in code points.

    Splitting at the matches gives the text between them, so a match starts
    after the pieces up to it and the matches before it.
    """
    found = F.regexp_extract_all(text, F.lit(rule.regex), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(rule.regex), F.lit(rule.group)) if rule.group else found
    sizes = F.transform(F.arrays_zip(F.split(text, rule.regex, -1).alias("gap"), found.alias("match"), groups.alias("group")),
                        lambda m: F.struct(F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("match"),
                                           F.length(m["group"]).alias("group")))
    # The piece behind the last match has none.
    matches = lambda all_: F.slice(all_, 1, F.size(all_) - 1)
    lengths = lambda all_: F.transform(all_, lambda m: m["gap"] + m["match"])
    span = lambda m, before: F.struct(
        (before + m["gap"]).alias("start"), F.lit(order).alias("place"), F.lit(rule.kind).alias("kind"),
        (before + m["gap"] + m["match"]).alias("end"), m["group"].alias("size"))
    spans = _let(sizes, lambda all_: F.when(F.size(all_) > 1, _let(matches(all_), lambda some: F.zip_with(
        some, _let(lengths(some), lambda own: _running(own, F.lit(0), lambda a, b: a + b)), span))))
    return F.filter(spans, lambda s: s["size"] >= rule.least)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """docs (doc_id, text, further columns) with spans, ordered by start and by the order of the rules."""
    found = candidates(docs, rules).withColumnRenamed("doc_id", "doc_id_")
    indexed = {rule.kind for rule in rules if all(trigram_query(rule.regex))}
    nothing = F.array().cast("array<struct<start:int,place:int,kind:string,end:int,size:int>>")
    search = lambda rule, order: F.coalesce(
        F.when(F.array_contains("kinds", rule.kind), _spans(F.col("text"), rule, order))
        if rule.kind in indexed else _spans(F.col("text"), rule, order), nothing)
    spans = F.array_sort(F.concat(*[search(rule, order) for order, rule in enumerate(rules)]))
    return (docs.join(found, F.col("doc_id").eqNullSafe(F.col("doc_id_")), "left")
            .withColumn("spans", spans).drop("doc_id_", "kinds"))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, marker: str = "[secret]") -> DataFrame:
    """docs with every secret in text replaced by marker; overlapping spans become one marker.

    n_chars, where docs has it, follows the new text.
    """
    columns = docs.columns
    packed = find_secrets(docs.select("doc_id", "text", F.struct("*").alias("document")))

    def redacted(spans: Column, wide: Column) -> Column:
        """Text before each span, unless an earlier one reaches it, and markers; then what follows the last."""
        part = lambda start, end: F.decode(F.substring(wide, 4 * start + 1, 4 * (end - start)), "UTF-32")
        cut = lambda span, reached: (F.when(span["start"] > reached, F.concat(part(reached, span["start"]), F.lit(marker)))
                                     .when(reached == 0, F.lit(marker)).otherwise(""))
        ends = F.transform(spans, lambda s: s["end"])
        reached = _let(ends, lambda own: _running(own, F.lit(0), lambda a, b: F.greatest(a, b)))
        rest = _let(F.array_max(ends), lambda end: part(end, F.floor(F.octet_length(wide) / 4).cast("int")))
        return F.concat(F.array_join(F.zip_with(spans, reached, cut), ""), rest)

    # Four bytes a character, so that a part is found without reading what comes before it.
    found = F.when(F.size("spans") > 0, _let(F.col("spans"), lambda spans: _let(
        F.encode("text", "UTF-32"), lambda wide: redacted(spans, wide)))).otherwise(F.col("text"))
    packed = packed.select("document", found.alias("redacted"))
    changed = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    return packed.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in columns])


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, and all spans."""
    found = find_secrets(read(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
