"""Regular expressions for text cleaning (Java syntax, as Spark uses)."""

from __future__ import annotations

from collections.abc import Iterable


def quote(word: str) -> str:
    """Literal match of ``word`` inside a Java regex."""
    return r"\Q" + word.replace(r"\E", r"\E\\E\Q") + r"\E"


def replacement(text: str) -> str:
    """Literal replacement string for Java's ``Matcher.replaceAll``."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


# A contraction is a whole word: not preceded or followed by a letter, a
# digit or an ASCII apostrophe.
CONTRACTION_EDGE_BEFORE = r"(?<![\p{L}\p{Nd}'])"
CONTRACTION_EDGE_AFTER = r"(?![\p{L}\p{Nd}'])"


# Symbols spelled out as words, each padded by one space on both sides.
SYMBOL_WORDS = [("$", " dollar "), ("%", " percent "), ("#", " number "), ("@", " at "),
                ("&", " and "), ("w/", " with "), ("W/", " with ")]

# Unicode punctuation plus every ASCII punctuation or symbol character.
PUNCTUATION = r"[\p{P}\p{Punct}]"
ASCII_DIGITS = r"[0-9]"

# Tokens are maximal runs of Unicode letters and combining marks.
TOKEN = r"([\p{L}\p{M}]+)"


# Text cut into alternating runs: word characters of a contraction (letters,
# digits, ASCII apostrophe) and everything else.  Gluing the runs back gives
# the text unchanged.
CONTRACTION_RUNS = r"([\p{L}\p{Nd}']+|[^\p{L}\p{Nd}']+)"


def contraction_pieces(others: Iterable[str]) -> str:
    """Like ``CONTRACTION_RUNS``, with each whole-word match of ``others`` as one piece.

    ``others`` are contractions with further characters, such as a slash.  They can start at
    any of these, so everything outside runs of word characters is cut into single characters.
    """
    alts = "|".join(quote(c) for c in sorted(others, key=lambda w: (-len(w), w)))
    whole = CONTRACTION_EDGE_BEFORE + "(?i:" + alts + ")" + CONTRACTION_EDGE_AFTER
    return "(" + whole + r"|[\p{L}\p{Nd}']+|[^\p{L}\p{Nd}'])"

# Text cut into alternating runs of letters and of non-letters.
LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def is_contraction_run(word: str) -> bool:
    """True when ``word`` is made only of letters, decimal digits and ASCII apostrophes."""
    return bool(word) and all(ch.isalpha() or ch.isdecimal() or ch == "'" for ch in word)


def is_letter_run(word: str) -> bool:
    return bool(word) and word.isalpha()


def whole_words_pattern(words: Iterable[str]) -> str:
    """Any of ``words`` as a whole word (a maximal run of letters)."""
    alts = "|".join(quote(w) for w in sorted(set(words), key=lambda w: (-len(w), w)))
    return r"(?<!\p{L})(?:" + alts + r")(?!\p{L})"


# Emotion scoring splits lower-cased text at anything but a-z and the apostrophe.
EMOTION_SPLIT = r"[^a-z']+"
