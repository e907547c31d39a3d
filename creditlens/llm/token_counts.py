"""Token counts of whole texts from a tokenizer compiled to a finite-state transducer.

Byte-level BPE splits a text into words and merges each by itself. The transducer reads a word's
bytes; every transition carries the change in the number of tokens. A state holds what later
merges can still depend on: the longest end of the input that begins some token, and for each
position in it the last token up to there and the tokens counted since. States and transitions are
compiled when an input first reaches them and kept up to a bound, after which they are built anew.

Texts are cut into chunks where a word must begin whatever stands before (white space after
another character). There a chunk's map from entry state to exit state and count is the same for
all entry states, so the maps of a text's chunks compose by adding their counts, in any order.

Null and empty texts have no tokens. Strings of special tokens inside a text count as one token,
as the tokenizer's own default has it. Repeated rows each get the same result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from creditlens.llm.splitting import split_words

MOST_STATES = 200_000
MOST_WORDS = 400_000
CHUNK_CHARS = 1 << 16

_CUT = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")

State = tuple[bytes, tuple[bytes | None, ...], tuple[int, ...]]


def _byte_of_character() -> dict[str, int]:
    """The characters that byte-level tokenizer files write for bytes: printable ones stand for
    themselves, the others for characters from 256 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class TokenCounter:
    """Counts tokens of words and texts with the merges (pairs of pieces, best first) of a tokenizer."""

    def __init__(self, merges: list[tuple[bytes, bytes]], special: list[str]) -> None:
        self.merges, self.special = merges, special
        self._build()

    def __getstate__(self) -> dict[str, object]:
        return {"merges": self.merges, "special": self.special}

    def __setstate__(self, state: dict[str, object]) -> None:
        self.__dict__.update(state)
        self._build()

    def _build(self) -> None:
        self.ranks = {pair: rank for rank, pair in enumerate(self.merges)}
        self.tokens = {a + b for a, b in self.merges} | {bytes([b]) for b in range(256)}
        self.prefixes = {token[:n] for token in self.tokens for n in range(len(token))}
        self.side_by_side: dict[tuple[bytes, bytes], bool] = {}
        self.words: dict[str, int] = {}
        self.specials = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self._clear()

    def _clear(self) -> None:
        self.states: list[State] = [(b"", (None,), (0,))]
        self.numbers: dict[State, int] = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def merge(self, word: bytes) -> list[bytes]:
        """Merge a word step by step, the best pair first."""
        pieces = [word[n : n + 1] for n in range(len(word))]
        while len(pieces) > 1:
            ranked = [self.ranks.get(pair, len(self.ranks)) for pair in zip(pieces, pieces[1:])]
            best = min(ranked)
            if best == len(self.ranks):
                break
            at = ranked.index(best)
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
        return pieces

    def _fit(self, left: bytes | None, right: bytes) -> bool:
        """Whether two tokens can stand side by side, which holds if their bytes merge to them."""
        if left is None:
            return True
        if (known := self.side_by_side.get((left, right))) is None:
            if len(self.side_by_side) > 4 * MOST_STATES:
                self.side_by_side.clear()
            known = self.side_by_side[left, right] = self.merge(left + right) == [left, right]
        return known

    def _compile(self, number: int, byte: int) -> tuple[int, int]:
        """The transition from a state with a byte: the next state and the change in the count."""
        end, last, counts = self.states[number]
        end += bytes([byte])
        at = next(n for n in range(len(end)) if end[n:] in self.tokens and self._fit(last[n], end[n:]))
        change = counts[at] + 1
        first = next(n for n in range(len(end) + 1) if end[n:] in self.prefixes)
        state = (end[first:], (*last, end[at:])[first:], tuple(c - change for c in (*counts, change)[first:]))
        if (target := self.numbers.get(state)) is None:
            target = self.numbers[state] = len(self.states)
            self.states.append(state)
        self.moves[number << 8 | byte] = move = (target, change)
        return move

    def count_word(self, word: bytes) -> int:
        if len(self.states) > MOST_STATES:
            self._clear()
        state, total, moves = 0, 0, self.moves
        for byte in word:
            move = moves.get(state << 8 | byte) or self._compile(state, byte)
            state, change = move
            total += change
        return total

    def _count_chunk(self, text: str) -> int:
        total, known = 0, self.words
        for word in split_words(text):
            if (count := known.get(word)) is None:
                count = self.count_word(word.encode())
                if len(known) >= MOST_WORDS:
                    known.clear()
                if len(word) <= 32:
                    known[word] = count
            total += count
        return total

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        parts = self.specials.split(text) if self.specials else [text]
        return len(parts) - 1 + sum(self._count_chunk(chunk) for part in parts for chunk in chunks(part))


def chunks(text: str) -> Iterator[str]:
    """Cut a text about every CHUNK_CHARS characters, only where a word begins in any case."""
    start = 0
    while len(text) - start > CHUNK_CHARS and (cut := _CUT.search(text, start + CHUNK_CHARS)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def read_tokenizer(path: str | Path) -> TokenCounter:
    """Compile the byte-level BPE tokenizer of a tokenizer.json file."""
    content = json.loads(Path(path).read_text(encoding="utf-8"))
    bytes_of = _byte_of_character()
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"])
    merges = [tuple(bytes(bytes_of[c] for c in piece) for piece in pair) for pair in pairs]
    return TokenCounter(merges, [token["content"] for token in content["added_tokens"]])


def token_counter(spark: SparkSession, path: str | Path) -> Callable[[Column], Column]:
    """A function that gives the number of tokens of a text column."""
    counter = spark.sparkContext.broadcast(read_tokenizer(path))

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        own = counter.value
        return pa.array((own.count(text.as_py() or "") for text in texts), pa.int64())

    return count


def token_count_report(documents: DataFrame, tokenizer: str | Path, limit: int = 512) -> DataFrame:
    """Per document: bytes, tokens, and whether the tokens exceed a context limit."""
    counted = documents.withColumn("_tokens", token_counter(documents.sparkSession, tokenizer)(F.col("text")))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return counted.select("doc_id", size.alias("n_bytes"), F.col("_tokens").alias("n_tokens"), (F.col("_tokens") > limit).alias("over_limit"))
