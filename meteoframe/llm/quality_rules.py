"""Rule-based document quality: a table of thresholds compiled into one
projection of length, symbol, stop-word and line ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.texts import WORD, documents, id_and_text

SYMBOLS = "#*$%&|<>"
#: Marks that prose uses rarely; SYMBOLS are counted in too.
RARE_MARKS = SYMBOLS + "!?=~^_@\\/{}[]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that was are for with it this be by as at from on or an not have "
    "le la les de des du et un une en est que qui dans pour sur pas par au avec ce il elle "
    "der die das und zu den von ist mit des auf für im dem nicht ein eine als auch sich "
    "el los las y se del por con para su al lo como más o una es no"
).split()

#: Ratio: (smallest, largest) value of a document that stays; None is no bound.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "chars_per_word": (2.0, 20.0),
    "marks_per_word": (None, 0.2),
    "stop_word_share": (0.02, None),
    "duplicate_line_share": (None, 0.5),
}


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where the body reads
    it for each element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words in 3-word windows that occur twice or more."""
    def windows(w):
        hashed = F.transform(w, lambda x, i: F.struct(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
        return F.sort_array(F.slice(hashed, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))))

    def repeated(s):
        same = lambda x, i: F.coalesce(x["h"] == F.get(s, i)["h"], F.lit(False))
        return F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))

    covered = F.flatten(F.transform(let(let(words, windows), repeated), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return F.size(F.array_distinct(covered))


def _count_of(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """Counts of each document's words, symbols, lines and repetitions."""
    row = ["row"] * carry
    split = id_and_text(docs, id_col, text_col, carry).select(
        "doc_id", "text", *row,
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n", -1), lambda x: x.rlike(WORD)).alias("lines"),
    )
    lower = F.split(F.lower("text"), r"[\x20\x09-\x0D]+")
    return split.select(
        "doc_id", *row,
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        _count_of(F.col("text"), SYMBOLS).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        _count_of(F.col("text"), RARE_MARKS).alias("n_marks"),
        F.size(F.filter(lower, lambda x: x.isin(STOP_WORDS))).alias("n_stop_words"),
    )


def quality_verdicts(docs: DataFrame, thresholds=None, id_col: str = "doc_id", text_col: str = "text",
                     carry: bool = False) -> DataFrame:
    """One row for each row of ``docs``: its counts, ratios and verdict.

    ``base_failed`` marks texts under MIN_WORDS words or with over half of
    their words in repeated 3-word windows. ``kept`` is true if neither that
    nor any threshold rejects the text. A text without words fails.
    """
    counts = measure(docs, id_col, text_col, carry)
    words = F.greatest("n_words", F.lit(1))
    ratios = counts.withColumns({
        "chars_per_word": F.col("word_chars") / words,
        "marks_per_word": F.col("n_marks") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    })
    kept = ~F.col("base_failed")
    for ratio, (low, high) in (thresholds or THRESHOLDS).items():
        kept &= F.lit(True) if low is None else F.col(ratio) >= low
        kept &= F.lit(True) if high is None else F.col(ratio) <= high
    return ratios.withColumn("kept", kept)


def well_written(docs: DataFrame, thresholds=None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, as they are."""
    return quality_verdicts(docs, thresholds, id_col, text_col, carry=True).where("kept").select("row.*")


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """The rules' verdict on every document."""
    return quality_verdicts(documents(spark, root))
