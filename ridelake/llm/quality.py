"""Line-first cleaning of documents, and the counts that quality rules need.

Every line is judged by itself: a navigation bar, a boilerplate notice and
a line without sentence punctuation go.  What is left is the cleaned text;
a document that loses too much of its text is rejected as a whole.

NULL texts count as empty: no words, and rejected for it.  Every row gives
one row, whatever its other columns hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: A line is a navigation bar if it has this many separators standing between words.
MIN_SEPARATORS = 3
SEPARATOR = r"\s[|»›>·•/]+\s"
#: A line that says one of these is about the page, not part of its text.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|privacy policy|cookie policy|accept (all )?cookies|terms of (use|service)"
    r"|enable javascript|javascript is disabled|subscribe to our newsletter|lorem ipsum|skip to (main )?content)\b"
)
#: Sentence punctuation, perhaps followed by closing quotes or brackets.
SENTENCE_END = r"""[.!?…:;。！？।॥؟۔።։។။།]["'”’»)\]]*\s*$"""
#: A line feed in front of a blank line, where running text ends.
PARAGRAPH_END = r"\n(?=[\x20\x09\x0B-\x0D]*(?:\n|$))"
#: Symbols make up at most this share of a line's characters.
MAX_SYMBOL_SHARE = 0.1
#: A document must keep this share of its characters in words.
MIN_KEPT_SHARE = 0.7


def _given(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than blank, tab, line feed and the like."""
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more in ``words``."""
    starts = F.sequence(F.lit(0), F.size(words) - window)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(window)]))

    def covered(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(ordered: Column) -> Column:
            def same(a: Column, i: Column) -> Column:
                return F.coalesce(a["h"] == F.get(ordered, i)["h"], F.lit(False))

            return F.filter(ordered, lambda a, i: same(a, i - 1) | same(a, i + 1))

        at = F.sort_array(F.transform(_given(pairs, twice), lambda a: a["i"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-window).alias("last"))
        return F.aggregate(
            at,
            start,
            lambda sum_, i: F.struct(
                (sum_["words"] + F.least(F.lit(window), i - sum_["last"])).alias("words"), i.alias("last")
            ),
            lambda sum_: sum_["words"],
        )

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0)

    return F.when(F.size(words) >= window, _given(hashes, count)).otherwise(0)


def ends_sentence(text: Column) -> Column:
    """Whether the last characters of a text, blanks aside, end a sentence."""
    return F.substring(F.rtrim(F.translate(text, "\t\n\x0b\x0c\r", " " * 5)), -8, 8).rlike(SENTENCE_END)


def line_passes(line: Column, ended: Column | None = None) -> Column:
    """Whether a line is running text: no navigation, no boilerplate, punctuated, few symbols.

    ``ended`` tells whether the paragraph around the line ends a sentence, which
    is enough for prose wrapped at a fixed width.  A blank line passes; it costs
    nothing and keeps paragraphs apart.
    """
    symbols = F.length(line) - F.length(_without(line, SYMBOLS))
    return ~line.rlike(r"[^\x20\x09-\x0D]") | (
        (ends_sentence(line) if ended is None else ended)
        & (symbols <= F.length(line) * MAX_SYMBOL_SHARE)
        & ~line.rlike(f"(?:{SEPARATOR}.*?){{{MIN_SEPARATORS},}}")
        & ~line.rlike(BOILERPLATE)
    )


def clean_text(text: Column) -> Column:
    """The text without the lines that fail."""
    paragraphs = F.transform(F.split(text, PARAGRAPH_END, -1), lambda p: F.struct(F.split(p, "\n", -1).alias("lines"), ends_sentence(p).alias("ended")))
    cleaned = F.transform(paragraphs, lambda p: F.filter(p["lines"], lambda line: line_passes(line, p["ended"])))
    return F.array_join(F.flatten(cleaned), "\n")


def clean_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts, ``clean_text`` and the verdicts ``base_failed`` and ``kept`` to every document.

    Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    worded = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    cleaned = clean_text(whole)
    found = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(whole, SPACE + "+", "")).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(_without(whole, SYMBOLS))).cast("long").alias("n_symbols"),
        _given(worded, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        cleaned.alias("clean_text"),
    )
    # One-element generators: what is computed before them is not computed again by the columns and filters after them.
    split = documents.select("*", F.explode(F.array(words_of(whole))).alias("_words"))
    counted = split.select("*", F.explode(F.array(found)).alias("_found")).drop("_words")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text")
    counted = counted.withColumns({name: F.col("_found")[name] for name in names}).drop("_found")
    clean_chars = F.length(F.regexp_replace("clean_text", SPACE + "+", "")).cast("long")
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    )
    return (
        counted.withColumn("clean_word_chars", clean_chars)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("clean_word_chars") >= F.col("word_chars") * MIN_KEPT_SHARE))
    )


def judge_documents(spark: SparkSession, raw: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return clean_documents(read_table(spark, raw, "documents", ["doc_id", "text"])).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_word_chars"
    )
