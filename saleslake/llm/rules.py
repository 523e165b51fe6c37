"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]+"
# Frequent words of English, French, German and Spanish prose.
STOP_WORDS = ("the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "as", "with", "was", "on", "by", "be", "are",
              "le", "la", "les", "de", "des", "du", "et", "en", "un", "une", "que", "qui", "dans", "pour", "est", "pas",
              "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "ist", "nicht", "ein", "eine",
              "el", "los", "las", "y", "del", "se", "por", "con", "para", "su", "al", "es")
# Measure, least and greatest allowed value (None: no bound).
THRESHOLDS = (
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.04, None),
    ("duplicate_line_share", None, 0.5),
)
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more in the array."""
    def covered(windows: Column) -> Column:
        # Equal windows are neighbours after sorting; their positions then tell which words they cover.
        same = F.filter(windows, lambda x, k: (x["hash"] == F.get(windows, k - 1)["hash"])
                        | (x["hash"] == F.get(windows, k + 1)["hash"]))
        positions = F.sort_array(F.transform(same, lambda x: x["at"]))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(positions, start, lambda a, at: F.struct(
            at.alias("last"), (a["n"] + F.least(F.lit(3), at - a["last"])).alias("n")), lambda a: a["n"])

    windows = F.transform(F.slice(words, F.lit(3), F.size(words)), lambda third, k: F.struct(
        F.xxhash64(F.get(words, k), F.get(words, k + 1), third).alias("hash"), k.alias("at")))
    return bound(F.sort_array(windows), covered)


def text_measures(text: Column) -> Column:
    """A struct of word, symbol and line counts of a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS))).alias("n_stop_words"),
            bound(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
            .alias("lines"))
    return bound(F.filter(F.split(text, WHITE_SPACE), lambda w: w != ""), counted)


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Measures of every document and whether it passes the quality rules.

    Reads doc_id and text. Returns one row per input row: doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (too short or
    too repetitive), kept, and the measures of ``THRESHOLDS``. Words are
    separated by ASCII white space. A null or blank text has no words and fails.
    """
    m = F.col("measures")
    n_words = F.greatest(m["n_words"], F.lit(1))
    measures = {
        "mean_word_length": m["word_chars"] / n_words,
        "symbols_per_word": m["n_symbols"] / n_words,
        "stop_word_share": m["n_stop_words"] / n_words,
        "duplicate_line_share": m["lines"]["again"] / F.greatest(m["lines"]["n"], F.lit(1)),
    }
    passed = F.lit(True)
    for name, least, most in THRESHOLDS:
        if least is not None:
            passed &= measures[name] >= least
        if most is not None:
            passed &= measures[name] <= most
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])
    return docs.select("doc_id", text_measures(F.col("text").cast("string")).alias("measures")).select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["lines"]["again"].cast("long").alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & passed).alias("kept"),
        *(value.alias(name) for name, value in measures.items()))
