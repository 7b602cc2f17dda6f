"""Splitting, tokenising and word extraction for syslog lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, LF, vertical tab, form feed and CR.
WHITESPACE_RUN = r"\s+"
WHITESPACE_CHARS = " \t\n\x0b\f\r"

# Number of syslog header pieces before the message: month, day, time, host.
HEADER_PIECES = 4

# A word is a maximal run of letters, digits and underscores, where a single
# hyphen, apostrophe or period between two such characters joins the run.
# Only runs made purely of letters are kept.  Written with look-arounds so
# that no repeated group is needed (a repeated group recurses per iteration
# in Java's regex engine and can overflow the stack on very long lines).
LETTER_WORD_PATTERN = (
    r"(?<![\p{L}\p{N}_])(?<![\p{L}\p{N}_]['.\-])"
    r"\p{L}+"
    r"(?![\p{L}\p{N}_])(?!['.\-][\p{L}\p{N}_])"
)


def pieces(line: Column | str) -> Column:
    """Split at whitespace runs; a leading empty piece stays, a trailing one goes."""
    parts = F.split(F.col(line) if isinstance(line, str) else line, WHITESPACE_RUN, -1)
    return F.when(F.try_element_at(parts, F.lit(-1)) == F.lit(""),
                  F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def message_tokens(line: Column | str, header_pieces: int = HEADER_PIECES) -> Column:
    """Whitespace pieces after the syslog header; case and punctuation kept."""
    p = pieces(line)
    return F.slice(p, header_pieces + 1, F.greatest(F.size(p) - header_pieces, F.lit(0)))


def drop_numeric(tokens: Column) -> Column:
    """Drop tokens made only of the ASCII digits 0-9."""
    return F.filter(tokens, lambda t: ~t.rlike("^[0-9]+$"))


def keep_with_ascii_letter(tokens: Column) -> Column:
    """Keep tokens holding at least one ASCII letter."""
    return F.filter(tokens, lambda t: t.rlike("[A-Za-z]"))


def letter_words(text: Column | str) -> Column:
    """Lower-cased letter-only words of the whole text, in order, repeats kept."""
    col = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(col, F.lit(LETTER_WORD_PATTERN), 0), lambda w: F.lower(w))


def without_words(words: Column, stop_words: Sequence[str]) -> Column:
    """Remove every occurrence of the given words; order and repeats of the rest stay."""
    if not stop_words:
        return words
    stop = F.array(*[F.lit(w) for w in sorted(set(stop_words))])
    return F.filter(words, lambda w: ~F.array_contains(stop, w))


def program(line: Column | str, missing: str | None = "") -> Column:
    """The fifth whitespace piece cut before its first '[' or ':'.

    ``missing`` is returned when the line has no fifth piece (``None`` keeps it null).
    """
    # The rest of the line stays whole; an empty piece here is what whitespace at the end leaves.
    parts = F.split(F.col(line) if isinstance(line, str) else line, WHITESPACE_RUN, HEADER_PIECES + 2)
    piece = F.nullif(F.try_element_at(parts, F.lit(HEADER_PIECES + 1)), F.lit(""))
    name = F.regexp_extract(piece, r"^[^\[:]*", 0)
    return name if missing is None else F.coalesce(name, F.lit(missing))


def message_text(line: Column | str) -> Column:
    """Text after the host and the whitespace that follows it, trailing whitespace removed."""
    col = F.col(line) if isinstance(line, str) else line
    rest = F.regexp_replace(col, r"^\S+\s+\S+\s+\S+\s+\S+\s*", "")
    return F.rtrim(rest, F.lit(WHITESPACE_CHARS))
