"""Byte-level BPE encoding and decoding of whole texts.

A byte string is held as a string in which each character stands for the byte of its value
(ISO-8859-1), so that Spark's functions can join and look up pieces. A word is merged by a fold
over its bytes: each step joins the adjacent pair of pieces whose union has the lowest rank, the
leftmost first, until no pair has a rank. The ranks are a literal map in the expression.

The fold runs once for each of the TABLE_WORDS most frequent distinct words of the corpus. That table
is sent to all tasks, which is safe as its size is fixed. Documents take their words' ids from it;
a word beyond it is merged when it is first met, by the same rule, and remembered up to a bound.
Decoding looks up each id's bytes and joins them.

Null and empty texts have no ids, and no ids decode to no bytes. Repeated rows each get the same
result.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.splitting import split_words
from creditlens.llm.words import portions, utf8

#: The pattern of `split_words` as Spark writes it.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)
TABLE_WORDS = 100_000
#: Longest word in the table, in bytes: the fold's cost grows with the square of the length.
TABLE_WORD_BYTES = 32
MOST_REMEMBERED = 200_000
#: Words of more bytes are merged with a heap of adjacent pairs.
LONG_WORD_BYTES = 256
#: Ids are decoded in portions of so many bytes, each of which needs about 100 bytes of work space.
DECODED_BYTES = 1 << 17

Ranks = dict[bytes, int]


def read_ranks(path: str | Path) -> Ranks:
    """Pieces and their ranks, which are their ids, from a file of base64 pieces and ranks."""
    pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(piece): int(rank) for piece, rank in pairs}


def _rank_map(ranks: Ranks) -> Callable[[Column], Column]:
    """A literal map from pieces to ranks, cut into small maps by checksum since Spark searches a
    map from its start."""
    parts: list[dict[str, int]] = [{} for _ in range(1 << len(ranks).bit_length())]
    for piece, rank in ranks.items():
        key = piece.decode("latin-1")
        parts[zlib.crc32(key.encode()) % len(parts)][key] = rank
    literal = F.from_json(F.lit(json.dumps(parts)), "array<map<string,int>>")
    return lambda piece: F.get(literal, F.crc32(piece.cast("binary")) % len(parts))[piece]


def merged_pieces(word: Column, ranks: Ranks) -> Column:
    """The pieces of one word (one character a byte), by Spark's higher-order functions."""
    rank = _rank_map(ranks)
    one_byte = F.filter(F.split(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), ""), lambda piece: piece != "")

    def step(pieces: Column, _: Column) -> Column:
        pairs = F.transform(F.slice(pieces, 2, F.size(pieces)), lambda piece, n: rank(F.concat(F.get(pieces, n), piece)))

        def join(found: Column) -> Column:
            at = F.array_position(found, F.array_min(found)).cast("int")
            both = F.concat(F.get(pieces, at - 1), F.get(pieces, at))
            joined = F.concat(F.slice(pieces, 1, at - 1), F.array(both), F.slice(pieces, at + 2, F.size(pieces)))
            return F.when(F.array_min(found).isNull(), pieces).otherwise(joined)

        return F.get(F.transform(F.array(pairs), join), F.lit(0))

    return F.aggregate(one_byte, one_byte, step)


def frequent_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """The most frequent distinct words of all texts; ties go by the word."""
    found = documents.select(F.explode(F.regexp_extract_all(text, F.lit(SPLIT_PATTERN), F.lit(0))).alias("word"))
    counts = found.groupBy("word").count().where(F.octet_length("word") <= TABLE_WORD_BYTES)
    return counts.orderBy(F.desc("count"), "word").limit(TABLE_WORDS).select("word")


class Encoder:
    """Ids of whole texts as little-endian 32-bit numbers, from a table of words and the ranks."""

    def __init__(self, ranks: Ranks, table: dict[str, bytes]) -> None:
        self.ranks, self.table = ranks, table
        self.codes = {piece: rank.to_bytes(4, "little") for piece, rank in ranks.items()}
        self.known = dict(table)
        self.longest = max(map(len, ranks))

    def __reduce__(self) -> tuple:
        return Encoder, (self.ranks, self.table)

    def merge(self, word: str) -> bytes:
        """Merge one word: join the adjacent pieces of the lowest rank, the leftmost first."""
        data = word.encode()
        if (code := self.codes.get(data)) is not None:
            return code
        if len(data) > LONG_WORD_BYTES:
            return self._merge_long(data)
        rank, none = self.ranks.get, len(self.ranks)
        pieces = [data[n : n + 1] for n in range(len(data))]
        found = [rank(data[n : n + 2], none) for n in range(len(data) - 1)]
        while found and (best := min(found)) < none:
            at = found.index(best)
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
            del found[at]
            if at:
                found[at - 1] = rank(pieces[at - 1] + pieces[at], none)
            if at < len(found):
                found[at] = rank(pieces[at] + pieces[at + 1], none)
        return b"".join([self.codes[piece] for piece in pieces])

    def _merge_long(self, data: bytes) -> bytes:
        """The same with a heap of pairs, in time that hardly grows faster than the word."""
        count, rank = len(data), self.ranks.get
        ends, before = list(range(1, count + 1)), list(range(-1, count - 1))
        pairs = [(found, n, n + 2) for n in range(count - 1) if (found := rank(data[n : n + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, start, end = heappop(pairs)
            middle = ends[start]
            if not middle or middle == count or ends[middle] != end:
                continue  # one of the two pieces has been joined to another
            ends[start], ends[middle] = end, 0
            if end < count:
                before[end] = start
            for first, last in ((before[start], end), (start, ends[end] if end < count else 0)):
                if first >= 0 and 0 < last - first <= self.longest and (found := rank(data[first:last])) is not None:
                    heappush(pairs, (found, first, last))
        return b"".join([self.codes[data[start:end]] for start, end in enumerate(ends) if end])

    def _met(self, word: str) -> bytes:
        ids = self.merge(word)
        if len(word) <= TABLE_WORD_BYTES:
            if len(self.known) >= MOST_REMEMBERED:
                self.known = dict(self.table)
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        words = split_words(text)
        found = list(map(self.known.get, words))
        if None in found:
            found = [ids or self.known.get(word) or self._met(word) for ids, word in zip(found, words)]
        return b"".join(found)


def _word_table(words: DataFrame, ranks: Ranks) -> dict[str, bytes]:
    """Merge distinct words with Spark and bring them to the driver as ids."""
    cores = words.sparkSession.sparkContext.defaultParallelism
    merged = words.repartition(cores, "word").select("word", merged_pieces(F.col("word"), ranks).alias("pieces")).toArrow().combine_chunks()
    if not len(merged):
        return {}
    pieces = pa.concat_arrays(merged.column("pieces").chunks)
    distinct = pieces.flatten().dictionary_encode()
    codes = np.array([ranks[piece.encode("latin-1")] for piece in distinct.dictionary.to_pylist()], "<u4")
    ids, ends = codes[distinct.indices.to_numpy()].tobytes(), 4 * np.cumsum(pieces.value_lengths().to_numpy())
    starts = np.concatenate(([0], ends[:-1]))
    return {word.as_py(): ids[start:end] for word, start, end in zip(merged.column("word"), starts.tolist(), ends.tolist(), strict=True)}


class Decoder:
    """The bytes of ids, copied piece by piece from one buffer that holds all pieces."""

    def __init__(self, ranks: Ranks) -> None:
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(piece) for piece in ranks]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def decode(self, texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        ids = data.view("<u4")
        sizes = self.sizes[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        places = np.repeat(self.starts[ids] - ends[:-1], sizes) + np.arange(ends[-1])
        buffers = [None, pa.py_buffer(ends[offsets // 4].astype(np.int32)), pa.py_buffer(self.bytes[places])]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def coder(documents: DataFrame, ranks: Ranks, text: str = "text") -> Callable[[Column], Column]:
    """A function that gives the ``ids`` of a text column and the bytes that they decode to (``decoded``),
    with a table of the documents' frequent words.

    One call does both: Spark would run an encoder whose ids are also decoded a second time.
    """
    table = _word_table(frequent_words(documents, text), ranks)
    shared = documents.sparkSession.sparkContext.broadcast((Encoder(ranks, table), Decoder(ranks)))

    @F.arrow_udf("ids binary, decoded binary")
    def code(texts: pa.Array) -> pa.Array:
        encoder, decoder = shared.value
        ids = pa.array((encoder.encode(text.as_py() or "") for text in texts), pa.binary())
        decoded = [decoder.decode(part) for part in portions(ids, DECODED_BYTES)]
        return pa.StructArray.from_arrays([ids, pa.concat_arrays(decoded or [pa.array([], pa.binary())])], ["ids", "decoded"])

    return code


def encoding_report(documents: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Per document: its number of ids, and digests of the ids and of the bytes they decode to."""
    ranks = read_ranks(ranks_path)
    coded = documents.select("doc_id", coder(documents, ranks)(F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
