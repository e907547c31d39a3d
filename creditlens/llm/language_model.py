"""A bigram language model over the whole corpus, and every document's log10 probability under it.

Tokens are words up to ASCII white space, lower-cased, and one end for each text. Documents are
dealt into blocks of bounded size. A block asks for each of its distinct words and word pairs once,
with its own training counts. The keys are spread over shards by hash, a frequent context's
successors over several; a shard adds the counts up, builds an Elias-Fano trie and answers every
block. So neither counts nor model ever meet in one place, and both grow with the corpus.

A word w after a context h has the probability (c(hw) + b p(w)) / (c(h) + b), where p is the
add-one estimate and b = SPREAD * c(h) ** GROWTH stands for words not yet seen after h.

Null and empty texts have one token, the end. A document without an id is scored and trains the
model. Repeated rows are scored each and count each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, IntegerType, LongType, StructType

from creditlens.llm.elias_fano import EliasFano, Trie, decoded
from creditlens.llm.quality_network import held_out
from creditlens.llm.words import LOWER, find_words, mixed, sums_by_text, utf8

BLOCK_BYTES = 16 << 20
SPREAD = 2.0
GROWTH = 0.8

_SUCCESSOR_BITS = 24
_NODE_SALT = np.uint64(15)
_END = np.uint64(0x1B873593CC9E2D51)
_START = np.uint64(0x2545F4914F6CDD1D)

_REQUEST = (
    StructType().add("shard", IntegerType()).add("block", IntegerType())
    .add("words", BinaryType()).add("word_counts", BinaryType())
    .add("pairs_low", BinaryType()).add("pairs_high", BinaryType()).add("low_bytes", IntegerType()).add("pair_counts", BinaryType())
)
_ANSWER = (
    StructType().add("block", IntegerType()).add("shard", IntegerType()).add("word_counts", BinaryType())
    .add("pair_codes", BinaryType()).add("tokens", LongType()).add("distinct", LongType())
)
_SCORE = StructType().add("n_tokens", LongType()).add("n_known", LongType()).add("train_tokens", LongType()).add("base_score", DoubleType()).add("score", DoubleType())


class Block:
    """Tokens of a block's texts as places in its sorted distinct words and pairs."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = utf8(texts)
        words = find_words(LOWER[data], offsets)
        ends = np.cumsum(words.counts)
        tokens = np.insert(words.hashes, ends, _END)
        self.counts = words.counts + 1
        self.offsets = np.concatenate(([0], np.cumsum(self.counts)))
        before = np.empty_like(tokens)
        before[1:] = tokens[:-1]
        before[self.offsets[:-1]] = _START
        self.words, self.word_of = np.unique(tokens, return_inverse=True)
        node = mixed(before + (tokens & _NODE_SALT) * np.uint64(0x9E3779B97F4A7C15))
        low = np.uint64(_SUCCESSOR_BITS)
        self.pairs, self.pair_of = np.unique((node >> low << low) | (tokens >> np.uint64(64 - _SUCCESSOR_BITS)), return_inverse=True)

    def context_counts(self, counts: np.ndarray) -> np.ndarray:
        """How often each token's context was counted; a text's start is as frequent as its end."""
        before = np.empty_like(self.word_of)
        before[1:] = self.word_of[:-1]
        before[self.offsets[:-1]] = np.searchsorted(self.words, _END)
        return counts[before]


def _shard_edges(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range of hashes begins in ascending keys."""
    edges = np.array([(n << 64) // shards for n in range(shards)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def _numbers(table: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_py(), kind) for value in table.column(column)]


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with a count, in order, and the counts."""
    every, count = np.concatenate(keys), np.concatenate(counts)
    every, count = every[count > 0], count[count > 0]
    order = np.argsort(every, kind="stable")
    every, count = every[order], count[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.empty(0, np.int64)
    return every[first], np.add.reduceat(count.astype(np.int64), first) if len(first) else np.empty(0, np.int64)


def _requests(shards: int) -> object:
    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block = Block(_one(table.column("text")))
        train = np.repeat(_one(table.column("train")).to_numpy(zero_copy_only=False), block.counts)
        word_counts = np.bincount(block.word_of[train], minlength=len(block.words)).astype(np.uint32)
        pair_counts = np.bincount(block.pair_of[train], minlength=len(block.pairs)).astype(np.uint32)
        rows = []
        word_edges, pair_edges = _shard_edges(block.words, shards), _shard_edges(block.pairs, shards)
        for shard in range(shards):
            words, pairs = (slice(*edges[shard : shard + 2]) for edges in (word_edges, pair_edges))
            coded = EliasFano.encode(block.pairs[pairs] - np.uint64((shard << 64) // shards))
            rows.append((
                shard, key[0].as_py(), block.words[words].tobytes(), word_counts[words].tobytes(),
                coded.low.tobytes(), coded.bits.tobytes(), coded.low.shape[1], pair_counts[pairs].tobytes(),
            ))
        return _table(rows, _REQUEST)

    return ask


def _answers(shards: int) -> object:
    def answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        base = np.uint64((key[0].as_py() << 64) // shards)
        words, word_counts = _numbers(table, "words", np.uint64), _numbers(table, "word_counts", np.uint32)
        lows, highs, sizes = _numbers(table, "pairs_low", np.uint8), _numbers(table, "pairs_high", np.uint8), table.column("low_bytes").to_pylist()
        pair_counts = _numbers(table, "pair_counts", np.uint32)
        pairs = [
            EliasFano(low.reshape(len(counts), size), high).all() + base
            for low, high, size, counts in zip(lows, highs, sizes, pair_counts, strict=True)
        ]
        known, totals = _summed(words, word_counts)
        trie = Trie(*_summed(pairs, pair_counts), _SUCCESSOR_BITS)
        rows = []
        for block, own_words, own_pairs in zip(table.column("block").to_pylist(), words, pairs, strict=True):
            place = np.minimum(np.searchsorted(known, own_words), max(len(known) - 1, 0))
            counts = np.where(known[place] == own_words, totals[place], 0) if len(known) else np.zeros(len(own_words), np.int64)
            rows.append((block, key[0].as_py(), counts.astype(np.int64).tobytes(), trie.find(own_pairs).tobytes(), int(totals.sum()), len(known)))
        return _table(rows, _ANSWER)

    return answer


def _score(texts: pa.Array, answers: pa.Table) -> list[np.ndarray]:
    answers = answers.sort_by("shard")
    block = Block(texts)
    counts = np.concatenate(_numbers(answers, "word_counts", np.int64))
    together = decoded(np.concatenate(_numbers(answers, "pair_codes", np.uint8)))[block.pair_of]
    total, distinct = sum(answers.column("tokens").to_pylist()), sum(answers.column("distinct").to_pylist())
    own = counts[block.word_of]
    single = (own + 1) / (total + distinct + 1)
    context = block.context_counts(counts)
    unseen = SPREAD * np.maximum(context, 1) ** GROWTH
    after = (together + unseen * single) / (np.maximum(context, together) + unseen)
    starts = block.offsets[:-1]
    return [
        block.counts.astype(np.int64), sums_by_text(own > 0, block.offsets), np.full(len(texts), total),
        np.add.reduceat(np.log10(single), starts), np.add.reduceat(np.log10(after), starts),
    ]


def _one(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks != 1 else column.chunk(0)


def _table(rows: list[tuple], schema: StructType) -> pa.Table:
    kinds = {IntegerType: pa.int32(), LongType: pa.int64(), BinaryType: pa.binary()}
    columns = zip(*rows, strict=True)
    return pa.table([pa.array(column, kinds[type(f.dataType)]) for column, f in zip(columns, schema, strict=True)], schema.names)


def score_documents(documents: DataFrame, train: str) -> DataFrame:
    """Score every document (doc_id, text) with a model of those where the column `train` is true.

    Returns doc_id, train, the tokens, those that training has, the training tokens, the log10
    probability by single words, and that by the model.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    shards = max(1, blocks // 2)
    dealt = documents.select(
        F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int").alias("block"),
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"),
    )
    asked = dealt.groupBy("block").applyInArrow(_requests(shards), _REQUEST)
    answered = asked.groupBy("shard").applyInArrow(_answers(shards), _ANSWER)

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        columns = _score(_one(own.column("text")), answers) if len(own) else [np.empty(0, np.int64)] * 3 + [np.empty(0)] * 2
        return pa.table([own.column("doc_id"), own.column("train"), *map(pa.array, columns)], ["doc_id", "train", *_SCORE.names])

    result = StructType().add(documents.schema["doc_id"]).add("train", BooleanType())
    for field in _SCORE:
        result.add(field)
    return dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(score, result)


def language_model_report(documents: DataFrame) -> DataFrame:
    """Score all documents by a model of six sevenths of them; the others are held out."""
    scored = score_documents(documents.withColumn("_train", ~held_out(F.col("doc_id"), 7)), "_train")
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), *_SCORE.names)
