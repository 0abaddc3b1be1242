"""Personal data in texts: patterns for the common kinds, and a span classifier
that weak supervision trains on the corpus itself.

E-mail addresses, IP addresses, card and phone numbers follow fixed patterns.
Credentials have no fixed form. Three labelers vote on every run of letters and
digits that might be one: a pattern of known shapes, a gazetteer of key
prefixes and harmless names, and the words before it. Expectation-maximisation
estimates how far each labeler can be trusted from how often they agree over
the whole corpus, and a final classifier learns from those estimates to judge a
span by its length, make-up and surroundings too.

Everything that reads texts is a column expression. The only rows that leave
the executors are counts of vote and feature combinations, whose number is
bounded by the constants below, whatever the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.texts import documents, id_and_text

#: Patterns of the fixed kinds, in the order in which ties are listed. The
#: possessive quantifiers (++) match what plain ones would, without backtracking.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Runs that may be a credential: 8 characters or more, a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{8,}+"
SECRET = "secret"

_CONTEXT = 24
_BLOCK = 4_096
_SPAN = "array<struct<start:int,end:int,value:string,before:string>>"
_KINDS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under ``combine``, as many steps as the length
    has binary digits. Appending one by one would copy the array each time."""
    def step(totals, k):
        earlier = lambda i: F.get(totals, i - F.call_function("shiftleft", F.lit(1), k))
        return F.transform(totals, lambda x, i: F.coalesce(combine(x, earlier(i)), x, earlier(i)))
    return _let(values, lambda v: F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(F.size(v) + 1)).cast("int")), v, step))


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, value, before) of the pattern's leftmost matches that
    do not overlap; positions count code points, end exclusive. ``before`` is the
    text back to the start of the previous match, up to a few characters."""
    def placed(pairs):
        ends = running(F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["value"])), lambda a, b: a + b)
        def span(pair, end):
            return F.struct((end - F.length(pair["value"])).alias("start"), end.alias("end"), pair["value"].alias("value"), pair["before"].alias("before"))
        return F.zip_with(pairs, ends, span)

    def with_context(pairs):
        previous = lambda i: F.coalesce(F.get(pairs, i - 1)["value"], F.lit(""))
        return F.transform(pairs, lambda p, i: F.struct(p["gap"].alias("gap"), p["value"].alias("value"),
                                                        F.right(F.concat(previous(i), p["gap"]), F.lit(_CONTEXT)).alias("before")))

    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    pairs = F.filter(found, lambda p: p["value"].isNotNull())
    return F.when(text.rlike(pattern), _let(_let(pairs, with_context), placed).cast(_SPAN)).otherwise(F.array().cast(_SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def step(total, i):
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), step) % 10 == 0


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Further conditions on a match.
CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda v: F.when(F.length(_digits(v)).between(14, 19), luhn_valid(_digits(v))).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def fixed_spans(text: Column) -> Column:
    """Sorted array of (start, rank, end, kind) of the fixed kinds in a text."""
    def of(rank, kind):
        valid = F.filter(matches(text, PATTERNS[kind]), lambda s: CHECKS[kind](s["value"]))
        return F.transform(valid, lambda s: _span(s, rank, kind))
    kinds = [of(rank, kind) for rank, kind in enumerate(PATTERNS)]
    return F.when(text.rlike("[0-9@]"), F.sort_array(F.concat(*kinds))).otherwise(
        F.array().cast(_KINDS))


def _span(s: Column, rank: int, kind: str) -> Column:
    return F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))


# Labelers: 1 is a vote for a credential, 0 one against it, -1 no vote.

def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, 0).otherwise(-1)


def votes(value: Column, before: Column) -> dict[str, Column]:
    return {
        "shape": _vote(value.rlike("^(?:[0-9a-f]{16,}|(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]{20})$") & value.rlike("[A-Za-z]"),
                       value.rlike("^[0-9/_-]+$|^[A-Za-z]+[-_]?[0-9]{1,4}$")),
        "gazetteer": _vote(value.rlike("^(?:AKIA|ASIA|ghp_|gho_|sk_live_|sk-|xox[bp]-|AIza|eyJ)"),
                           value.rlike("(?i)^(?:iso|utf|rfc|covid|sha|mp|win|ipv|http)[-_]?[0-9]")),
        "context": _vote(before.rlike("(?i)(?:passw(?:or)?d|pwd|token|secret|api[ _-]?key|credentials?)[\\s:=\"']*$"),
                         before.rlike("(?i)(?:version|page|chapter|isbn|figure|no\\.|art\\.)\\s*$")),
    }


def features(value: Column, before: Column) -> dict[str, Column]:
    """What the final classifier sees besides the votes, in a few steps each."""
    digits = F.length(_digits(value)) / F.length(value)
    return {
        "length": F.least(F.floor(F.length(value) / 4), F.lit(8)).cast("int"),
        "digits": F.floor(digits * 4).cast("int"),
        "cases": value.rlike("[a-z]").cast("int") + 2 * value.rlike("[A-Z]").cast("int"),
        "assigned": before.rlike("[=:]\\s*[\"']?$").cast("int"),
    }


VOTES = ("shape", "gazetteer", "context")
FEATURES = ("length", "digits", "cases", "assigned")


def _candidates(text: Column) -> Column:
    """Array of possible credentials with their votes and features."""
    def judged(s):
        parts = votes(s["value"], s["before"]) | features(s["value"], s["before"])
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), *(c.alias(n) for n, c in parts.items()))
    return F.transform(matches(text, CANDIDATE), judged)


def estimate(cells: list[tuple[dict, int]], rounds: int = 30) -> dict:
    """Trains the span classifier on counted vote and feature combinations.

    Expectation-maximisation over the votes gives each combination a chance of
    being a credential: it starts from the majority and re-estimates the share
    of credentials and every labeler's hits and false alarms. The classifier is
    naive Bayes over votes and features, fitted to those chances. Returns log
    odds: a prior under "" and one weight for each (name, value).
    """
    def chance(cell):
        cast = [cell[v] for v in VOTES if cell[v] >= 0]
        return 0.9 if sum(cast) * 2 > len(cast) else 0.05

    chances, weights = [chance(c) for c, _ in cells], {}
    for names in [VOTES] * rounds + [VOTES + FEATURES]:
        counts: dict = defaultdict(lambda: [0.0, 0.0])
        values = {n: {c[n] for c, _ in cells} for n in names}
        for (cell, n), p in zip(cells, chances):
            for key in ["", *((k, cell[k]) for k in names)]:
                counts[key][0] += n * (1 - p)
                counts[key][1] += n * p
        seen = {k: [sum(counts[k, v][i] for v in values[k]) for i in (0, 1)] for k in names}
        no, yes = counts[""]
        weights = {"": math.log((yes + 1) / (no + 1))}
        for name in names:
            for v in values[name]:
                rates = [(counts[name, v][i] + 0.5) / (seen[name][i] + 0.5 * max(2, len(values[name]))) for i in (0, 1)]
                weights[name, v] = math.log(rates[1] / rates[0])
        score = [weights[""] + sum(weights[k, c[k]] for k in names) for c, _ in cells]
        chances = [1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in score]
    return weights


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict:
    """The classifier's weights, from all candidate spans of all documents."""
    found = id_and_text(docs, id_col, text_col).where(F.col("text").rlike(CANDIDATE)) \
        .select(F.explode(_candidates(F.col("text"))).alias("c"))
    names = VOTES + FEATURES
    cells = found.groupBy(*(F.col(f"c.{n}").alias(n) for n in names)).count().collect()
    return estimate([({n: r[n] for n in names}, r["count"]) for r in sorted(cells, key=str)])


def _secrets(text: Column, weights: dict) -> Column:
    """Credentials that the classifier finds, as spans."""
    def odds(c):
        total = F.lit(weights.get("", 0.0))
        for name in VOTES + FEATURES:
            known = {k[1]: w for k, w in weights.items() if k and k[0] == name}
            for value, weight in sorted(known.items()):
                total += F.when(c[name] == value, weight).otherwise(0.0)
        return total
    sure = F.filter(_candidates(text), lambda c: odds(c) > 0)
    return F.transform(sure, lambda s: _span(s, len(PATTERNS), SECRET))


def find_spans(docs: DataFrame, weights: dict | None = None, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """Rows (doc_id, text, fixed, spans), one for each row of ``docs``.

    ``fixed`` holds the spans of the fixed kinds, ``spans`` these and the
    credentials that overlap none of them, both sorted by start. ``weights``
    comes from ``train`` and is learned from ``docs`` if missing.
    """
    weights = train(docs, id_col, text_col) if weights is None else weights
    found = id_and_text(docs, id_col, text_col, carry).withColumn("fixed", fixed_spans(F.col("text")))
    secrets = F.when(F.col("text").rlike(CANDIDATE), _secrets(F.col("text"), weights)).otherwise(F.array().cast(_KINDS))
    return found.withColumn("secrets", secrets).withColumn("spans", F.when(F.size("secrets") == 0, F.col("fixed")).otherwise(
        _let(F.sort_array(F.concat("fixed", "secrets")), _without_overlaps))).drop("secrets")


def _without_overlaps(spans: Column) -> Column:
    """Sorted ``spans`` without the credentials that overlap another kind."""
    def nearest(spans, place, better):
        return running(F.transform(spans, lambda s: F.when(s["kind"] != SECRET, s[place])), better)
    before = nearest(spans, "end", F.greatest)
    after = F.reverse(nearest(F.reverse(spans), "start", F.least))
    free = lambda s, n: (F.coalesce(n["before"], F.lit(0)) <= s["start"]) & (F.coalesce(n["after"], s["end"]) >= s["end"])
    near = F.arrays_zip(before.alias("before"), after.alias("after"))
    return F.array_compact(F.zip_with(spans, near, lambda s, n: F.when((s["kind"] != SECRET) | free(s, n), s)))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping
    spans the first names the kind."""
    def replaced(blocks, spans):
        def piece(start, end):
            """Text between two positions, read from its own blocks only."""
            first = F.floor(start / _BLOCK).cast("int")
            own = F.slice(blocks, first + 1, F.floor(end / _BLOCK).cast("int") - first + 1)
            return F.array_join(F.transform(own, lambda b, i: _between(b, start - (first + i) * _BLOCK, end - (first + i) * _BLOCK)), "")

        def shown(s, reach):
            """What stands between the spans before and this one, and its kind."""
            start = F.coalesce(reach, F.lit(0))
            return F.when(s["start"] >= start, F.concat(piece(start, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")

        def joined(reach):
            before = F.concat(F.array(F.lit(0)), F.slice(reach, F.lit(1), F.size(reach) - 1))
            return F.concat(F.array_join(F.zip_with(spans, before, shown), ""), piece(F.element_at(reach, -1), F.size(blocks) * _BLOCK))
        return _let(running(F.transform(spans, lambda s: s["end"]), F.greatest), joined)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) == 0, text).otherwise(_let(blocks, lambda b: _let(spans, lambda s: replaced(b, s))))


def _between(block: Column, start: Column, end: Column) -> Column:
    start = F.greatest(start, F.lit(0))
    return F.substring(block, start + 1, F.greatest(end - start, F.lit(0)))


def redact(docs: DataFrame, weights: dict | None = None, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with personal data in the text replaced, and the length column,
    if there is one, set to the new length. Null texts stay null."""
    clean = find_spans(docs, weights, id_col, text_col, carry=True).select(
        "row", F.when(F.col("row")[text_col].isNotNull(), redacted(F.col("text"), F.col("spans"))).alias("clean"))
    new = {text_col: F.col("clean"), length_col: F.length("clean").cast(dict(docs.dtypes).get(length_col, "int"))}
    return clean.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = find_spans(documents(spark, root))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *(count(k) for k in PATTERNS), F.sha2(listed(F.col("fixed")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
