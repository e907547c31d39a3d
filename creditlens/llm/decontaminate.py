"""Passages that documents share with benchmark items, found by winnowing.

Words are runs of ASCII letters and digits (lower-cased) and characters beyond ASCII. Of every
window of `WINDOW` words the smallest hash of `GRAM` adjacent words is its fingerprint. A document
window whose fingerprint an item has as well is compared in full, so every shared run of at least
`WINDOW` words is found, and its words are marked. An item with fewer words counts as one window.

Null and empty texts have no words and share nothing. An item without an id marks words but is
not listed. Repeated documents each get their own result; repeated items count once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from creditlens.llm.words import LOWER, Words, find_words, lists, portions, utf8, windows

WINDOW = 10
GRAM = 5
#: Benchmark text that one pass over the documents looks for; more text takes more passes.
PASS_CHARS = 32_000_000

_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b"0123456789abcdefghijklmnopqrstuvwxyz") + list(range(128, 256))] = 1

_SPAN = StructType().add("first", IntegerType()).add("last", IntegerType())
OVERLAP = StructType().add("n_words", LongType()).add("spans", ArrayType(_SPAN)).add("items", ArrayType(StringType()))


def _words(texts: pa.Array) -> Words:
    data, offsets = utf8(texts)
    return find_words(LOWER[data], offsets, _KINDS)


def _fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of every full window."""
    first, grams = windows(words, GRAM)
    at = np.full(len(words.hashes), np.iinfo(np.uint64).max)
    at[first] = grams
    starts, _ = windows(words, WINDOW)
    smallest = at[starts]
    for step in range(1, WINDOW - GRAM + 1):
        np.minimum(smallest, at[starts + step], out=smallest)
    return starts, smallest


def _among(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values a sorted table has, and where."""
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return table[place] == values, place


class ItemWindows:
    """Fingerprints and window hashes of benchmark items, with the items that have each window."""

    def __init__(self, ids: list[str | None], texts: list[str | None]) -> None:
        words = _words(pa.array(texts, pa.string()))
        self.fingerprints = np.unique(_fingerprints(words)[1])
        numbers = words.texts()
        found: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for length in np.unique(np.minimum(words.counts, WINDOW)):
            if length:
                first, hashes = windows(words, length)
                own = np.minimum(words.counts, WINDOW)[numbers[first]] == length
                for key, item in zip(hashes[own].tolist(), numbers[first[own]].tolist(), strict=True):
                    found[int(length)][key].add(item)
        self.ids = ids
        self.keys = {n: np.array(sorted(keys), np.uint64) for n, keys in found.items()}
        self.items = {n: [sorted(keys[k]) for k in sorted(keys)] for n, keys in found.items()}

    def hits(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window length, the first words of the windows that occur, and their keys."""
        for length, keys in self.keys.items():
            if length == WINDOW:
                starts, smallest = _fingerprints(words)
                new = np.ones(len(smallest), bool)
                new[1:] = smallest[1:] != smallest[:-1]
                known = _among(smallest[new], self.fingerprints)[0]
                starts = starts[known[np.cumsum(new) - 1]] if len(starts) else starts
                hashes = _window_hashes(words, starts)
            else:
                starts, hashes = windows(words, length)
            same, place = _among(hashes, keys)
            yield length, starts[same], place[same]

    def overlaps(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        numbers = words.texts()
        marks = np.zeros(len(words.hashes) + 1, np.int64)
        items: dict[int, set[int]] = defaultdict(set)
        for length, starts, places in self.hits(words):
            np.add.at(marks, starts, 1)
            np.add.at(marks, starts + length, -1)
            pairs = np.unique(np.stack([numbers[starts], places]), axis=1) if len(starts) else np.empty((2, 0), int)
            for text, place in pairs.T.tolist():
                items[text].update(self.items[length][place])
        hit = np.cumsum(marks[:-1]) > 0
        edge = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
        text_first = np.cumsum(words.counts) - words.counts
        cut = text_first[(text_first > 0) & (text_first < len(hit))]
        cut = cut[hit[cut] & hit[cut - 1]]
        first = np.sort(np.concatenate((np.flatnonzero(edge == 1), cut)))
        last = np.sort(np.concatenate((np.flatnonzero(edge == -1), cut)))
        owner = numbers[first]
        spans = pa.StructArray.from_arrays(
            [pa.array((x - text_first[owner]).astype(np.int32)) for x in (first, last)], ["first", "last"]
        )
        named = [sorted({self.ids[i] for i in items.get(n, ()) if self.ids[i] is not None}) for n in range(len(texts))]
        return pa.StructArray.from_arrays(
            [
                pa.array(words.counts.astype(np.int64)),
                lists(spans, np.bincount(owner, minlength=len(texts))),
                pa.array(named, pa.list_(pa.string())),
            ],
            ["n_words", "spans", "items"],
        )


def _window_hashes(words: Words, starts: np.ndarray) -> np.ndarray:
    """Hashes of the full windows that begin at the given words."""
    rows = (starts[:, None] + np.arange(WINDOW)).ravel()
    picked = Words(np.full(len(starts), WINDOW), rows, rows, words.hashes[rows])
    return windows(picked, WINDOW)[1]


def _matcher(table: object) -> Callable[[Column], Column]:
    @F.arrow_udf(OVERLAP)
    def overlap(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([table.value.overlaps(part) for part in portions(texts)] or [table.value.overlaps(texts)])

    return overlap


def _passes(items: DataFrame, id_column: str, text_column: str) -> Iterator[ItemWindows]:
    """Items in blocks of bounded size; the driver holds one block at a time."""
    ids, texts, size = [], [], 0
    for item, text in items.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text or "")
        if size >= PASS_CHARS:
            yield ItemWindows(ids, texts)
            ids, texts, size = [], [], 0
    if ids or not size:
        yield ItemWindows(ids, texts)


def benchmark_overlaps(
    documents: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add `overlap`: the words of each document, the spans (word numbers, end exclusive) that
    items share, and those items' ids. An existing column of that name is replaced."""
    context = documents.sparkSession.sparkContext
    found = documents
    for number, table in enumerate(_passes(items, item_id, item_text)):
        hits = _matcher(context.broadcast(table))(F.col(text))
        if number == 0:
            found = found.withColumn("overlap", hits)
        else:
            found = found.withColumn("_more", hits).withColumn(
                "overlap",
                F.struct(
                    F.col("overlap.n_words"),
                    F.array_union("overlap.spans", "_more.spans").alias("spans"),
                    F.array_union("overlap.items", "_more.items").alias("items"),
                ),
            ).drop("_more").checkpoint()
    return found


def shared_words(spans: Column) -> Column:
    """Number of words that lie in any span."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("total"))

    def step(state: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["last"] - F.greatest(state["end"], span["first"]))
        return F.struct(F.greatest(state["end"], span["last"]).alias("end"), (state["total"] + new).alias("total"))

    return F.aggregate(F.array_sort(spans), start, step)["total"]


def contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, those that benchmark items share, and the items, as a digest."""
    overlap = F.col("overlap")
    ids = F.array_sort(overlap["items"])
    n_hit = shared_words(overlap["spans"])
    return benchmark_overlaps(documents, items).select(
        "doc_id",
        overlap["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        ids.alias("item_ids"),
    )
