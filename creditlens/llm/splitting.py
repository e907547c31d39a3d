"""Cutting texts into the words that byte-level BPE merges by themselves."""

from __future__ import annotations

import re

import regex

#: The public split pattern of byte-level BPE tokenizers, with Unicode white space spelled out.
_ANY = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: The letters, numbers and white space among the first 256 characters.
_L = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
_N = r"0-9\xb2\xb3\xb9\xbc-\xbe"
_S = r"\t-\r \x85\xa0"
_FEW = re.compile(rf" ?[{_L}]+|'(?:[stmd]|re|ve|ll)| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")


def split_words(text: str) -> list[str]:
    """The words of a text, which join to the text. Most texts have only the first 256 characters,
    for which a simpler pattern gives the same words in less than half the time."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _ANY.findall(text)
    return _FEW.findall(text)
