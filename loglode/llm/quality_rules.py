"""Line-first quality rules, written only with Spark's built-in functions.

Navigation bars, boilerplate, shouted lines and lines strewn with symbols
go, and so do runs of short lines of which none ends like a sentence: menus
with one entry a line, in any language.  A document is rejected when too little of it
is left, when it has too few words, or when most of its words lie in word
triples that it repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[ \t\n\x0B\f\r]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
#: Most words, in per cent, that may lie in repeated word triples.
MAX_REPEATED = 50
#: Least share of a document's characters that its lines must keep.
MIN_KEPT = 0.5
#: Sentences end with one of these, perhaps inside quotes or brackets.
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*\s*$"""
#: A short line that begins like this and ends unlike a sentence is part of a menu.
MENU_START = r"(?i)^\s*(home|menu|login|log in|search|share|next|previous|skip to)\b"
#: So many lines in a row of few words that end unlike a sentence are a menu; fewer may be headings.
MENU_LINES = 5
MENU_LINE_WORDS = 4
MENU_LINE_CHARS = 60
#: Lines of at most so many characters with one of these phrases are boilerplate.
BOILERPLATE_CHARS = 200
BOILERPLATE = ("licensed under the", "released under the", "this work is licensed under", "all rights reserved",
               "terms of service", "terms of use", "privacy policy", "cookie policy", "we use cookies",
               "enable javascript", "subscribe to our newsletter", "sign up for our newsletter")


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for a null text."""
    return F.coalesce(F.array_remove(F.split(text, BLANKS), ""), F.array().cast("array<string>"))


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, boilerplate, shouted, or strewn with symbols.

    An empty line passes, as it separates paragraphs.  Conditions that are
    cheap to refute come first.  Nothing here refers to a column derived from
    the whole text: the optimizer may move its computation into the loop over lines.
    """
    n_words = F.size(F.split(F.trim(line), " +"))
    bars = F.length(line) - F.length(F.replace(line, F.lit("|"), F.lit("")))
    symbols = F.length(line) - F.length(F.regexp_replace(line, SYMBOLS, ""))
    return ((F.length(line) <= BOILERPLATE_CHARS) & F.rlike(line, F.lit("(?i)" + "|".join(BOILERPLATE)))
            | F.rlike(line, F.lit(MENU_START)) & (n_words <= 8) & ~F.rlike(line, F.lit(SENTENCE_END))
            | ~F.rlike(line, F.lit(r"\p{Ll}")) & F.rlike(line, F.lit(r"\p{Lu}")) & (n_words >= 4)
            | (bars >= 2) & (bars * 4 >= n_words)
            | (symbols >= 3) & (symbols * 2 >= n_words))


def line_kinds(lines: Column) -> Column:
    """One letter a line: ``f`` for a fragment (few words, no sentence ending), ``_`` for a blank line, ``s`` for others."""
    def kind(line: Column) -> Column:
        return (F.when(F.length(line) > MENU_LINE_CHARS, "s").when(F.trim(line) == "", "_")
                .when((F.size(F.split(F.trim(line), " +")) > MENU_LINE_WORDS) | F.rlike(line, F.lit(SENTENCE_END)), "s").otherwise("f"))
    return F.array_join(F.transform(lines, kind), "")


def in_menu(kinds: Column, position: Column) -> Column:
    """Whether the line at ``position`` (from 0) is one of ``MENU_LINES`` fragments in a row, with a blank line between at most."""
    reach = 2 * (MENU_LINES - 1)
    here = f"(?<=^.{{{reach}}})"
    runs = "|".join("f_?" * k + here + "f" + "_?f" * (MENU_LINES - 1 - k) for k in range(MENU_LINES))
    around = F.substring(F.concat(F.lit("s" * reach), kinds), position + 1, F.lit(2 * reach + 1))
    return (F.substring(kinds, position + 1, F.lit(1)) == "f") & F.rlike(around, F.lit(runs))


def _clean(lines: Column) -> Column:
    """The lines that pass, as text.  Being the variable of a lambda, the line kinds are computed once and not for each line."""
    return F.transform(F.array(line_kinds(lines)), lambda kinds: F.array_join(
        F.filter(lines, lambda x, i: ~line_fails(x) & ~in_menu(kinds, i)), "\n"))[0]


def _repeated_words(d: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words that lie in a word triple found twice or more in the document.

    Sorting the triples' hashes with their positions brings equal triples
    together.  The triples' sorted positions then cover three words each, less
    their overlap with the one before.  All of it stays inside the row.
    """
    triples = F.when(F.size("words") < 3, F.expr("cast(array() as array<bigint>)")).otherwise(F.expr(
        "transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2]))"))
    d = d.withColumn("triples", triples)
    d = d.withColumn("ordered", F.when(
        F.size(F.array_distinct("triples")) < F.size("triples"),
        F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    d = d.withColumn("again", F.sort_array(F.expr(
        "transform(filter(ordered, (t, k) -> get(ordered, k - 1).h <=> t.h or get(ordered, k + 1).h <=> t.h), t -> t.i)")))
    covered = F.expr("aggregate(again, struct(-3 as last, 0L as n),"
                     " (s, i) -> struct(i as last, s.n + least(3, i - s.last) as n), s -> s.n)")
    return d.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("triples", "ordered", "again")


def quality(docs: DataFrame, text_col: str = "text", min_kept: float = MIN_KEPT) -> DataFrame:
    """The input with ``clean_text``, the figures behind the verdict, ``base_failed`` and ``kept``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` describe the original text.  A null or empty text has
    no words and is rejected; its ``clean_text`` is empty.  Input columns with
    one of the new names are replaced.  Each row is judged alone, so repeated
    rows get the same verdict.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = docs.withColumn("words", words_of(F.col(text_col))).withColumn("lines", F.split(text, "\n"))
    d = _repeated_words(size)
    with_word = F.filter("lines", lambda x: F.rlike(x, F.lit(r"[^ \t\x0B\f\r]")))
    d = (d.withColumn("n_words", F.size("words").cast("long"))
         .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
         .withColumn("n_symbols", (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"))
         .withColumn("filled", with_word)
         .withColumn("n_dup_lines", (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long"))
         .withColumn("clean_text", _clean(F.col("lines"))))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    good = ~base_failed & (F.length("clean_text") >= min_kept * F.length(text))
    verdict = F.struct("clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base_failed.alias("base_failed"), good.alias("kept"))
    # Unpacked by a generator: the optimizer would copy the whole computation into a filter on the verdict,
    # and sorted triples into the loop over them.
    others = [c for c in docs.columns if c not in d.select(verdict.alias("v")).schema["v"].dataType.names]
    return d.select(*others, F.inline(F.array(verdict)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and figures of the quality rules for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                "base_failed", "kept")
