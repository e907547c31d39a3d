"""Rules on document statistics: fixed limits, then boosted trees fitted to quality labels.

The statistics cover whole texts. The trees learn from at most `FIT_ROWS` labelled documents; some
statistics may only lower a document's quality (symbols, repeated lines and words), which the
fit enforces. A document is kept if it passes the limits and the trees give it at least
`LEAST_QUALITY`.

Null and empty texts have no words and fail the limits. Without labels of both kinds, the limits
decide alone. Repeated rows each get the same result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from creditlens.llm.trees import Boosted, fit_boosted
from creditlens.llm.words import SPACED, find_words, portions, span_hashes, sums_by_text, utf8, windows

FIT_ROWS = 20_000
LEAST_QUALITY = 0.5
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct")
STATISTICS = StructType([StructField(name, LongType()) for name in COUNTS])

#: The trees' inputs by effect on quality: -1 may only lower it, 0 may do either.
FEATURES = {
    "n_words": 0,
    "word length": 0,
    "symbols a word": -1,
    "duplicate lines a line": -1,
    "repeated words a word": -1,
    "words a line": 0,
    "upper-case letters a character": 0,
    "digits a character": 0,
    "other marks a word": 0,
    "distinct words a word": 0,
}


def _bytes(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SYMBOLS = _bytes(b"[#*$%&|<>]"[1:-1])
_UPPER = _bytes(bytes(range(ord("A"), ord("Z") + 1)))
_DIGITS = _bytes(b"0123456789")
_MARKS = _bytes(b"!\"'()+,-./:;=?@[\\]^_`{}~")
_FIRST_BYTES = ~_bytes(bytes(range(0x80, 0xC0)))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def count_statistics(texts: pa.Array) -> np.ndarray:
    """The counts named in COUNTS, a row for each text."""
    data, offsets = utf8(texts)
    words = find_words(data, offsets)
    numbers, size = words.texts(), len(texts)
    salt = np.uint64(0xD6E8FEB86659FD93)

    first, triples = windows(words, 3)
    again = first[_repeated(triples + numbers[first].astype(np.uint64) * salt)]
    repeated = np.zeros(len(words.hashes), bool)
    for step in range(3):
        repeated[again + step] = True

    edges = np.unique(np.concatenate((np.flatnonzero(data == ord("\n")), offsets - 1, offsets[-1:] - 1)))
    starts = np.concatenate(([0], edges[edges >= 0] + 1))
    starts = starts[starts < len(data)]
    breaks = data == ord("\n")
    ends = np.append(starts[1:], len(data))[: len(starts)]
    ends -= breaks[ends - 1]
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_text = np.searchsorted(offsets, starts, "right") - 1
    lines = span_hashes(data, starts, ends) + line_text.astype(np.uint64) * salt
    distinct = np.unique(lines, return_index=True)[1]

    n_lines = np.bincount(line_text, minlength=size)
    distinct_words = np.unique(words.hashes + numbers.astype(np.uint64) * salt, return_index=True)[1]
    return np.stack(
        [
            words.counts,
            sums_by_text((SPACED[data] > 0) & _FIRST_BYTES[data], offsets),
            sums_by_text(_SYMBOLS[data], offsets),
            n_lines - np.bincount(line_text[distinct], minlength=size),
            np.bincount(numbers[repeated], minlength=size),
            n_lines,
            sums_by_text(_UPPER[data], offsets),
            sums_by_text(_DIGITS[data], offsets),
            sums_by_text(_MARKS[data], offsets),
            np.bincount(numbers[distinct_words], minlength=size),
        ],
        axis=1,
    ).astype(np.int64)


def features(counts: np.ndarray) -> np.ndarray:
    """The trees' inputs, in the order of FEATURES."""
    words, chars, symbols, dup_lines, repeats, lines, upper, digits, marks, distinct = counts.T.astype(float)
    some, letters, rows = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack(
        [words, chars / some, symbols / some, dup_lines / rows, repeats / some, words / rows, upper / letters, digits / letters, marks / some, distinct / some],
        axis=1,
    )


def _as_struct(counts: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(column) for column in counts.T], list(COUNTS))


@F.arrow_udf(STATISTICS)
def text_statistics(texts: pa.Array) -> pa.Array:
    """Word, symbol, line and repetition counts of each whole text."""
    return pa.concat_arrays([_as_struct(count_statistics(part)) for part in portions(texts)] or [_as_struct(count_statistics(texts))])


def fit_rules(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Boosted | None:
    """Fit the trees to at most `rows` labelled documents, chosen by a hash of their ids."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    table = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("quality", text_statistics("text").alias("s")).select("quality", "s.*").orderBy("quality", *COUNTS).toPandas()
    )
    if table["quality"].nunique() < 2:
        return None
    return fit_boosted(features(table[list(COUNTS)].to_numpy()), table["quality"].to_numpy(float), np.array(list(FEATURES.values())))


def _quality(model: Boosted) -> Callable[[Column], Column]:
    @F.arrow_udf("double")
    def quality(statistics: pa.Array) -> pa.Array:
        counts = np.stack([statistics.field(name).to_numpy(zero_copy_only=False) for name in COUNTS], axis=1)
        return pa.array(model.probability(features(counts)) if len(counts) else np.empty(0))

    return quality


def apply_rules(documents: DataFrame, model: Boosted | None, least: float = LEAST_QUALITY) -> DataFrame:
    """Add `statistics`, `quality`, `failed_limits` and `kept`; columns of these names are replaced."""
    counts = F.col("statistics")
    failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"])
    scored = documents.withColumn("statistics", text_statistics("text"))
    scored = scored.withColumn("quality", _quality(model)(counts) if model else F.lit(1.0))
    return scored.withColumn("failed_limits", failed).withColumn("kept", ~failed & (F.col("quality") >= least))


def rules_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: the counts that the limits use, and whether it is kept."""
    model = fit_rules(documents, labels)
    return apply_rules(documents, model).select(
        "doc_id", *(f"statistics.{name}" for name in COUNTS[:5]), F.col("failed_limits").alias("base_failed"), "kept", "quality"
    )
