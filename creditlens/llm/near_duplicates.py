"""Near-duplicate documents by one-permutation MinHash, banding and star-shaped candidate edges.

A document's shingles are its runs of adjacent lower-cased words. Documents with the same shingle
set are one text from the start: only the smallest id of each goes on. One hash of each shingle
picks a bin and a value in it; an empty bin takes the value of a filled one that the bin's own hash
sequence picks (optimal densification). Bands of bins put texts into buckets. In a bucket each
text is paired with a few central texts, those that share the most buckets with others, so pairs
grow with the rows and not with their square. Pairs are confirmed on full shingle sets, in turns: in
each turn a text is compared with one partner of another component, the one it shares the most
buckets with, for as long as enough of these comparisons find links. Pairs from small buckets that could still connect two
components then follow all at once.

A larger bucket whose texts are not all connected after that gets further centres, as long as these
find new links. What is then left in such buckets is joined exactly: two similar sets share one of their
rarest shingles, so texts of different components that do are compared.

Null texts and texts without words are linked with nothing. A text with fewer words than a shingle
has one shingle, all its words. Rows without an id are not in the result; rows that
repeat an id each get a row.
"""

from __future__ import annotations

from itertools import count
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from creditlens.llm.components import connect
from creditlens.llm.words import LOWER, find_words, lists, mixed, portions, utf8, windows
from creditlens.session import broadcast_if_small, written

#: Up to so many ids are sent to all tasks to pick their documents.
BROADCAST_IDS = 500_000

BANDS = 28
BAND_BINS = 4
#: Buckets of up to so many texts compare all their pairs.
SMALL = 8
#: Turns go on while at least this share of their comparisons finds links; the exact join does the rest.
WORTH_A_TURN = 0.1
#: Words in a shingle and the least similarity in percent, where a caller names none.
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

SKETCH = StructType().add("n_shingles", LongType()).add("set_key", BinaryType()).add("buckets", ArrayType(LongType()))


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and how many each has."""
    data, offsets = utf8(texts)
    words = find_words(LOWER[data], offsets)
    numbers = words.texts()
    first, hashes = windows(words, length)
    owner = [numbers[first]]
    hashes = [hashes]
    for fewer in range(1, length):
        short, whole = windows(words, fewer)
        own = words.counts[numbers[short]] == fewer
        owner.append(numbers[short[own]])
        hashes.append(whole[own])
    owner, hashes = np.concatenate(owner), np.concatenate(hashes)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(texts))


def _densified(bins: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill each row's empty bins from filled ones; a bin tries the same sequence in every row."""
    count = bins.shape[1]
    rows, places = np.nonzero(~filled)
    source, step = places.copy(), np.uint64(0)
    todo = np.arange(len(rows))
    while len(todo):
        step += np.uint64(1)
        tried = mixed(places[todo].astype(np.uint64) * np.uint64(1_000_003) + step) % np.uint64(count)
        source[todo] = tried.astype(np.int64)
        todo = todo[~filled[rows[todo], source[todo]]]
    bins = bins.copy()
    bins[rows, places] = bins[rows, source]
    return bins


def sketches(texts: pa.Array, length: int) -> pa.Array:
    """Size and key of each text's shingle set, and the buckets of its bands (none without words)."""
    hashes, sizes = shingle_sets(texts, length)
    some = np.flatnonzero(sizes)
    first = (np.cumsum(sizes) - sizes)[some]
    keys = np.zeros((len(texts), 2), np.uint64)
    buckets = np.empty((len(some), BANDS), np.int64)
    if len(some):
        keys[some, 0] = np.add.reduceat(hashes, first)
        keys[some, 1] = np.add.reduceat(mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)), first)
        count = BANDS * BAND_BINS
        row = np.repeat(np.arange(len(some)), sizes[some])
        place = row * count + ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
        value = mixed(hashes)
        order = np.lexsort((value, place))
        place, value = place[order], value[order]
        least = np.ones(len(place), bool)
        least[1:] = place[1:] != place[:-1]
        bins, filled = np.zeros(len(some) * count, np.uint64), np.zeros(len(some) * count, bool)
        bins[place[least]], filled[place[least]] = value[least], True
        bins = _densified(bins.reshape(-1, count), filled.reshape(-1, count)).reshape(-1, BANDS, BAND_BINS)
        total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bins.shape[:2]).copy()
        for n in range(BAND_BINS):
            total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + bins[:, :, n])
        buckets = total.view(np.int64)
    blob = [key.tobytes() if size else None for key, size in zip(keys, sizes, strict=True)]
    return pa.StructArray.from_arrays(
        [pa.array(sizes.astype(np.int64)), pa.array(blob, pa.binary()), lists(buckets.ravel(), np.where(sizes > 0, BANDS, 0))],
        ["n_shingles", "set_key", "buckets"],
    )


def _with_sketch(documents: DataFrame, length: int) -> DataFrame:
    @F.arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([sketches(part, length) for part in portions(texts)] or [sketches(texts, length)])

    return documents.select("doc_id", sketch("text").alias("sketch")).select("doc_id", "sketch.*")


def _shingled(documents: DataFrame, ids: DataFrame, length: int) -> DataFrame:
    """The shingle sets of the documents with these ids."""

    @F.arrow_udf(ArrayType(LongType()))
    def shingles(texts: pa.Array) -> pa.Array:
        found = [shingle_sets(part, length) for part in portions(texts)] or [shingle_sets(texts, length)]
        return pa.concat_arrays([lists(hashes.view(np.int64), sizes) for hashes, sizes in found])

    picked = documents.join(broadcast_if_small(ids, BROADCAST_IDS), "doc_id", "left_semi")
    return picked.select("doc_id", shingles("text").alias("shingles"))


def _confirmed(pairs: DataFrame, documents: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # Written, as both joins read the sets: else a task could compute them twice side by side.
    sets = written(_shingled(documents, ids, length), "shingle_sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    similar = 100 * shared >= percent * (F.size("left") + F.size("right") - shared)
    return pairs.join(left, "a").join(right, "b").where(similar).select("a", "b")


def _fitting(percent: int) -> str:
    """Whether two set sizes allow the similarity at all."""
    return f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"


def _candidates(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts that share a bucket: all pairs in buckets of at most `SMALL` texts, and each
    text with the bucket's centres in larger ones."""
    few = members.where(f"members <= {SMALL}").select("bucket", "doc_id", "size")
    pairs = few.alias("x").join(few.alias("y"), "bucket").where("x.doc_id < y.doc_id").where(_fitting(percent))
    many = members.where(f"members > {SMALL}")
    met = many.groupBy("doc_id").agg(F.sum("members").alias("met"))
    rated = many.join(met, "doc_id")
    entry = F.struct("doc_id", "size")
    centres = rated.groupBy("bucket").agg(
        F.array(F.max(F.struct("met", entry.alias("text")))["text"], F.min(entry), F.max(F.struct(F.xxhash64("doc_id", "bucket"), entry.alias("text")))["text"]).alias("centres")
    ).select("bucket", F.explode(F.array_distinct("centres")).alias("y"))
    stars = many.select("bucket", F.struct("doc_id", "size").alias("x")).join(centres, "bucket").where("x.doc_id != y.doc_id")
    stars = stars.where(_fitting(percent))
    ends = (F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    found = pairs.select(*ends, F.lit(True).alias("few")).union(stars.select(*ends, F.lit(False)))
    return found.groupBy("a", "b").agg(F.count("*").alias("shared"), F.max("few").alias("few"))


def _best(pairs: DataFrame) -> DataFrame:
    """Of each text's pairs, the one that shares the most buckets."""
    both = pairs.select(F.col("a").alias("node"), F.col("b").alias("other"), "shared").union(pairs.select("b", "a", "shared"))
    best = both.groupBy("node").agg(F.max(F.struct("shared", (-F.col("other")).alias("other")))["other"].alias("other"))
    return best.select(F.least("node", -F.col("other")).alias("a"), F.greatest("node", -F.col("other")).alias("b")).distinct()


def _between(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs whose texts are in different components."""
    found = pairs.join(roots.select(F.col("node").alias("a"), F.col("root").alias("low")), "a", "left")
    found = found.join(roots.select(F.col("node").alias("b"), F.col("root").alias("high")), "b", "left")
    return found.where("coalesce(low, a) != coalesce(high, b)").select(pairs.columns)


def _left_over(members: DataFrame, roots: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs across components in larger buckets that are not all connected: each text with one of
    the centres that its buckets get for this turn."""
    many = members.where(f"members > {SMALL}").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    many = many.select("bucket", F.struct("doc_id", "size", F.coalesce("root", "doc_id").alias("root")).alias("x"))
    drawn = F.max(F.struct(F.xxhash64("x.doc_id", F.lit(turn)), "x"))["x"]
    split = many.groupBy("bucket").agg(F.min("x.root").alias("low"), F.max("x.root").alias("high"), drawn.alias("y"))
    crossing = many.join(split.where("low < high").select("bucket", "y"), "bucket").where("x.root != y.root").where(_fitting(percent))
    ends = (F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    return _best(crossing.select(*ends).groupBy("a", "b").agg(F.count("*").alias("shared")))


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The components after new links."""
    return connect(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links))


def _across(members: DataFrame, roots: DataFrame, documents: DataFrame, length: int, percent: int) -> DataFrame:
    """All pairs across components that can be similar, among the texts of larger buckets that are
    not all connected.

    With every set in one order of shingles, from rare to frequent, the first shingle that two
    similar sets share is among the first few of both: as many as the longer set may lack and one
    more, and about half as many of the shorter set. Behind it must be enough shingles for the
    similarity. Only sets of similar size meet.
    """
    many = members.where(f"members > {SMALL}").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    many = many.select("bucket", "doc_id", "size", F.coalesce("root", "doc_id").alias("root"))
    split = many.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    left = written(many.join(split, "bucket", "left_semi").select("doc_id", "size", "root").distinct(), "unconnected")
    single = written(_shingled(documents, left, length).select("doc_id", F.explode("shingles").alias("shingle")), "shingles")
    rated = single.join(single.groupBy("shingle").agg(F.count("*").alias("texts")), "shingle")
    ordered = rated.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("texts", "shingle"))).alias("ordered"))
    rare = ordered.select("doc_id", F.posexplode("ordered").alias("before", "one")).where("one.texts > 1")
    rare = rare.join(left, "doc_id").where(f"before <= size - ceil(size * {percent} / 100)")
    # Wider than the least ratio of sizes, so that sizes of similar sets are at most one class apart.
    class_width = 1.01 * log(100 / percent) or 1.0
    rare = written(rare.select("one.shingle", "doc_id", "size", "root", "before", F.floor(F.log("size") / class_width).alias("class")), "rare_shingles")
    longer = rare.alias("x")
    shorter = rare.where(f"before <= size - ceil(size * {2 * percent} / {100 + percent})").withColumn("class", F.explode(F.array("class", F.col("class") + 1))).alias("y")
    ahead = "(y.size < x.size OR y.size = x.size AND y.doc_id < x.doc_id) AND x.root != y.root"
    enough = f"{100 + percent} * least(x.size - x.before, y.size - y.before) >= {percent} * (x.size + y.size)"
    pairs = longer.join(shorter, ["shingle", "class"]).where(ahead).where(_fitting(percent)).where(enough)
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per document (doc_id): the size of its shingle set and `component_id`, the smallest id that
    links of at least `percent` similarity lead to."""
    sketched = written(_with_sketch(documents.where("doc_id IS NOT NULL"), shingle_words), "sketches")
    texts = sketched.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("buckets").alias("buckets")
    )
    texts = written(texts, "distinct_texts")
    placed = texts.select("doc_id", "size", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = written(placed.join(shared, "bucket"), "bucket_members")

    pairs = written(_candidates(members, percent), "pairs")
    roots, more = None, True
    while more:
        best = written(_best(pairs), "best_pairs")
        links = written(_confirmed(best, documents, shingle_words, percent), "links")
        more = 0 < WORTH_A_TURN * best.count() <= links.count()
        roots = _joined(roots, links) if roots else connect(links)
        pairs = written(_between(pairs.join(best, ["a", "b"], "left_anti"), roots), "pairs")
    few = pairs.where("few").select("a", "b")
    roots = _joined(roots, written(_confirmed(few, documents, shingle_words, percent), "links"))
    for turn in count():
        drawn = written(_left_over(members, roots, turn, percent), "pairs")
        more = written(_confirmed(drawn, documents, shingle_words, percent), "links")
        n_drawn, n_links = drawn.count(), more.count()
        if n_links:
            roots = _joined(roots, more)
        if not n_links or n_links < WORTH_A_TURN * n_drawn:
            break
    rest = written(_across(members, roots, documents, shingle_words, percent), "pairs")
    more = written(_confirmed(rest, documents, shingle_words, percent), "links")
    if not more.isEmpty():
        roots = _joined(roots, more)

    groups = texts.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("set_key", F.coalesce("root", "doc_id").alias("root"))
    found = sketched.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def near_duplicate_report(documents: DataFrame) -> DataFrame:
    """Groups of documents that share at least 80 % of their pairs of adjacent words, and the one
    document of each group to keep."""
    groups = near_duplicate_groups(documents, shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
