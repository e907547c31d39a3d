"""A quality score from random-indexing word vectors and a small neural network.

Every word has a sparse random index vector. A word's vector adds up the index vectors of the
words next to it over all documents; words share `SLOTS` rows by hash, so the table has a fixed
size however large the corpus. A document is pooled to the mean and spread of its words' vectors.
A two-layer network learns quality labels from at most `FIT_ROWS` labelled documents, and a
temperature fitted on a part it did not see makes its output a probability.

Null and empty texts are pooled to zeros and get the score of that input. Without labels of both
kinds every score is the share of label 1, or 0.5 without labels. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, FloatType, IntegerType, StructType

from creditlens.llm.words import Words, find_words, lists, portions, utf8

SLOTS = 1 << 14
DIMENSIONS = 32
NONZERO = 4
FIT_ROWS = 20_000
HIDDEN = 32
STEPS = 1500
GOOD = 0.7

#: White space separates; letters, digits and characters beyond ASCII make words; marks are words too.
_KINDS = np.full(256, 2, np.uint8)
_KINDS[list(b" \t\n\v\f\r")] = 0
_KINDS[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") + list(range(128, 256))] = 1

_PART_ROWS = 512
_PART = StructType().add("part", IntegerType()).add("total", BinaryType())


def _words(texts: pa.Array) -> Words:
    return find_words(*utf8(texts), _KINDS)


def _slots(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(SLOTS)).astype(np.int64)


def neighbour_sums(texts: pa.Array) -> np.ndarray:
    """For each slot, the summed index vectors of the words next to its words."""
    words = _words(texts)
    slots, numbers = _slots(words), words.texts()
    total = np.zeros(SLOTS * DIMENSIONS)
    pairs = np.flatnonzero(numbers[1:] == numbers[:-1])
    for n in range(NONZERO):
        bits = words.hashes >> np.uint64(16 + 8 * n)
        place = (bits % np.uint64(DIMENSIONS)).astype(np.int64)
        sign = 1.0 - 2.0 * ((bits >> np.uint64(7)) & np.uint64(1)).astype(float)
        for own, other in ((pairs, pairs + 1), (pairs + 1, pairs)):
            total += np.bincount(slots[own] * DIMENSIONS + place[other], sign[other], len(total))
    return total.reshape(SLOTS, DIMENSIONS)


def fit_word_vectors(documents: DataFrame) -> np.ndarray:
    """Word vectors of unit length for all slots, from all documents. Tasks add up their own rows
    first, so each sends at most one table."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SLOTS, DIMENSIONS))
        for batch in batches:
            for part in portions(batch.column(0)):
                total += neighbour_sums(part)
        parts = total.astype(np.float32).reshape(-1, _PART_ROWS, DIMENSIONS)
        used = [n for n in range(len(parts)) if parts[n].any()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([parts[n].tobytes() for n in used], pa.binary())], ["part", "total"]
        )

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        total = np.zeros(_PART_ROWS * DIMENSIONS)
        for value in table.column("total"):
            total += np.frombuffer(value.as_py(), np.float32)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "total": [total.astype(np.float32).tobytes()]})

    vectors = np.zeros((SLOTS // _PART_ROWS, _PART_ROWS, DIMENSIONS), np.float32)
    partial = documents.select("text").mapInArrow(sums, _PART)
    for part, total in partial.groupBy("part").applyInArrow(merge, _PART).collect():
        vectors[part] = np.frombuffer(total, np.float32).reshape(_PART_ROWS, DIMENSIONS)
    vectors = vectors.reshape(SLOTS, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of each text."""
    words = _words(texts)
    picked = vectors[_slots(words)]
    some = np.flatnonzero(words.counts)
    pooled = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
    if len(some):
        first = (np.cumsum(words.counts) - words.counts)[some]
        count = words.counts[some, None]
        mean = np.add.reduceat(picked, first, axis=0) / count
        np.square(picked, out=picked)
        spread = np.add.reduceat(picked, first, axis=0) / count - mean**2
        pooled[some] = np.hstack((mean, np.sqrt(np.maximum(spread, 0))))
    return pooled


@dataclass
class Network:
    """Two layers on standardised inputs; the temperature divides the log-odds."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float = 1.0

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        hidden = np.maximum((rows - self.centre) / self.scale @ self.first + self.first_bias, 0)
        return hidden @ self.second + self.second_bias

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(rows) / self.temperature, -30, 30)))


def fit_network(rows: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 5) -> Network:
    """Fit by Adam on log loss; every fifth row only sets the temperature."""
    random = np.random.default_rng(seed)
    held = np.arange(len(rows)) % 5 == 4
    train, target = rows[~held].astype(float), labels[~held].astype(float)
    network = Network(
        train.mean(0), train.std(0) + 1e-3, random.normal(0, rows.shape[1] ** -0.5, (rows.shape[1], HIDDEN)),
        np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3))),
    )
    inputs = (train - network.centre) / network.scale
    values = [network.first, network.first_bias, network.second, np.array(network.second_bias)]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        batch = random.integers(0, len(inputs), 256)
        x, y = inputs[batch], target[batch]
        hidden = np.maximum(x @ values[0] + values[1], 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ values[2] + values[3], -30, 30))) - y) / len(batch)
        back = np.outer(error, values[2]) * (hidden > 0)
        slopes = [x.T @ back + 1e-4 * values[0], back.sum(0), hidden.T @ error + 1e-4 * values[2], error.sum()]
        for n, slope in enumerate(slopes):
            means[n] = 0.9 * means[n] + 0.1 * slope
            squares[n] = 0.999 * squares[n] + 0.001 * slope**2
            values[n] = values[n] - 0.005 * (means[n] / (1 - 0.9**step)) / (np.sqrt(squares[n] / (1 - 0.999**step)) + 1e-8)
    network.first, network.first_bias, network.second, network.second_bias = *values[:3], float(values[3])
    if held.any():
        odds, truth = network.log_odds(rows[held]), labels[held]
        losses = {t: np.logaddexp(0, np.where(truth == 1, -odds, odds) / t).mean() for t in np.geomspace(0.25, 8, 41)}
        network.temperature = float(min(losses, key=losses.get))
    return network


def fit_quality(documents: DataFrame, labels: DataFrame, vectors: np.ndarray, rows: int = FIT_ROWS) -> Network | float:
    """Fit the network to at most `rows` labelled documents, chosen by a hash of their ids."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    table = documents.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf(ArrayType(FloatType()))
    def pooled(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([pool(part, table.value) for part in portions(texts)] or [pool(texts, table.value)])
        return lists(rows.ravel(), np.full(len(rows), 2 * DIMENSIONS))

    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", pooled("text").alias("inputs"))
    found = found.toPandas().sort_values(["doc_id", "quality"], kind="stable")
    truth = found["quality"].to_numpy(float)
    if len(np.unique(truth)) < 2:
        return float(truth.mean()) if len(truth) else 0.5
    order = np.random.default_rng(1).permutation(len(found))
    return fit_network(np.stack(found["inputs"].to_numpy())[order], truth[order])


def score_quality(documents: DataFrame, vectors: np.ndarray, network: Network | float) -> DataFrame:
    """Add `score`, the probability of good quality; an existing column of that name is replaced."""
    model = documents.sparkSession.sparkContext.broadcast((vectors, network))

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        table, fitted = model.value
        if isinstance(fitted, float):
            return pa.array(np.full(len(texts), fitted))
        return pa.array(np.concatenate([fitted.probability(pool(part, table)) for part in portions(texts)] or [np.empty(0)]))

    return documents.withColumn("score", score("text"))


def held_out(doc_id: Column, parts: int, part: int = 2) -> Column:
    """Whether a document is left out of fitting: the CRC-32 of its id falls in one of `parts` parts."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model fitted to the labels of three quarters of them."""
    vectors = fit_word_vectors(documents)
    network = fit_quality(documents, labels.where(~held_out(F.col("doc_id"), 4)), vectors)
    scored = score_quality(documents.withColumn("_held_out", held_out(F.col("doc_id"), 4)), vectors, network)
    return scored.select("doc_id", F.col("_held_out").alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
