"""License notices in whole texts, found with Spark's own functions only.

Words are runs of letters and digits, lower-cased. Notices are grouped by length, and a text is read in
overlapping windows twice as long as a group's longest notice, so each notice lies within one.
MinHash bands of one row each keep, for every seed, the shingle of a window (or notice) whose
seeded hash is smallest; a window retrieves the notices with which it shares a band. A notice makes
up more than a quarter of its window, so BANDS bands miss it with a probability below 0.75 ** BANDS,
one in ten thousand. Retrieved notices are then checked exactly: the share of a notice's shingles that
the window has, and the words that tell the license from its relatives (a version, NonCommercial, Lesser).

A band's value is one of the window's own shingles. So texts and windows without any value of the
notices' bands cannot collide, and are passed over before their bands are computed. Texts without any
of a few of the telling words are passed over before they are cut into words.

Null and empty texts have no notices. Repeated rows each get the same result. A notice that occurs
in several windows is listed once, with its highest share.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.license_notices import NOTICES, full_texts

SHINGLE = 3
BANDS = 32
LEAST_PERCENT = 80


class Template(NamedTuple):
    name: str
    text: str
    #: A pattern for the words, parted by single spaces, that a text must have in a row.
    telling: str


class Notice(NamedTuple):
    name: str
    telling: str
    shingles: list[int]
    bands: list[int]


def templates() -> list[Template]:
    """A template of each line of the notices and of each full text."""
    lines = [(name, line) for name, own in NOTICES.items() for line in own.split("\n")]
    notices = [Template(name, line, " ".join(re.findall(r"\w+", line[line.index("[") : line.index("]")].lower()))) for name, line in lines]
    return notices + [Template(f"{name} text", *own) for name, own in full_texts().items()]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(tokens: Column) -> Column:
    """Hashes of the runs of SHINGLE words, in order; none for fewer words."""

    def run(start: Column) -> Column:
        return F.xxhash64(*(F.get(tokens, start + n) for n in range(SHINGLE)))

    last = F.size(tokens) - SHINGLE
    runs = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), run)
    return F.when(last >= 0, runs).otherwise(F.array().cast("array<bigint>"))


def _bands(hashes: Column) -> Column:
    """For each seed, the shingle that comes first in the order of its seeded hashes."""

    def smallest(seed: int) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.struct(F.xxhash64(h, F.lit(seed)), h.alias("shingle"))))["shingle"]

    return F.array(*map(smallest, range(BANDS)))


def read_notices(spark: SparkSession, known: list[Template]) -> list[Notice]:
    """Hash the templates with the same expressions as the texts."""
    table = spark.createDataFrame(known, "name string, text string, telling string")
    table = table.withColumn("words", words(F.col("text"))).withColumn("hashes", F.array_distinct(shingles(F.col("words"))))
    rows = table.select("name", "telling", "hashes", F.array_distinct(_bands(F.col("hashes")))).collect()
    return [Notice(*row) for row in rows if row["hashes"]]


def anchor_words(notices: list[Notice]) -> list[str]:
    """Words of which a text must have one to have the telling words of any notice."""
    left = [set(re.findall(r"\w+", re.sub(r"\(.*?\)\?", " ", notice.telling))) for notice in notices]
    anchors = []
    while left:
        anchors.append(max(sorted(set().union(*left)), key=lambda word: (sum(word in own for own in left) * (len(word) > 3), len(word))))
        left = [own for own in left if anchors[-1] not in own]
    return anchors


def _longs(values: Iterable[int]) -> str:
    """SQL for one literal, whatever the number of values."""
    return f"cast(split('{','.join(map(str, values))}', ',') AS array<bigint>)"


def _found(tokens: Column, hashes: Column, group: list[Notice], longest: int) -> Column:
    """Notices of one length group with the share of their shingles, for each window that has them."""
    values = F.expr(_longs(sorted({value for notice in group for value in notice.bands})))
    rows = (
        f"named_struct('name', '{name}', 'telling', r'(^| ){telling}( |$)', 'shingles', {_longs(own)}, 'bands', {_longs(bands)})"
        for name, telling, own, bands in group
    )
    table = F.expr(f"array({', '.join(rows)})")

    def window(start: Column) -> Column:
        return F.slice(hashes, start, 2 * longest)

    def check(start: Column, bands: Column) -> Column:
        def share(notice: Column) -> Column:
            return F.floor(100 * F.size(F.array_intersect(notice["shingles"], window(start))) / F.size(notice["shingles"])).cast("int")

        text = F.concat_ws(" ", F.slice(tokens, start, 2 * longest + SHINGLE - 1))
        told = F.filter(table, lambda notice: F.arrays_overlap(notice["bands"], bands) & F.regexp_like(text, notice["telling"]))
        rated = F.transform(told, lambda notice: F.struct(notice["name"].alias("name"), share(notice).alias("percent")))
        return F.filter(rated, lambda one: one["percent"] >= LEAST_PERCENT)

    starts = F.filter(F.sequence(F.lit(1), F.size(hashes), F.lit(longest)), lambda start: F.arrays_overlap(window(start), values))
    banded = F.transform(starts, lambda start: F.struct(start.alias("start"), _bands(window(start)).alias("bands")))
    found = F.flatten(F.transform(banded, lambda one: check(one["start"], one["bands"])))
    return F.when(F.arrays_overlap(hashes, values), found)


def find_licenses(documents: DataFrame, known: list[Template] | None = None, text: str = "text") -> DataFrame:
    """Add `licenses`, the notices found (name, percent) by name; a column of that name is replaced."""
    notices = read_notices(documents.sparkSession, templates() if known is None else known)
    groups: dict[int, list[Notice]] = defaultdict(list)
    for notice in notices:
        groups[1 << (len(notice.shingles) - 1).bit_length()].append(notice)
    none = F.array().cast("array<struct<name:string,percent:int>>")
    lower = documents.withColumn("_lower", F.lower(text))
    possible = reduce(Column.__or__, (F.contains("_lower", F.lit(word)) for word in anchor_words(notices)))
    hashed = lower.withColumn("_words", words(F.when(possible, F.col("_lower")))).withColumn("_shingles", shingles(F.col("_words")))
    found = [F.coalesce(_found(F.col("_words"), F.col("_shingles"), group, longest), none) for longest, group in sorted(groups.items())]
    every = hashed.withColumn("_found", F.concat(none, *found))

    def best(name: Column) -> Column:
        own = F.filter("_found", lambda one: one["name"] == name)
        return F.struct(name.alias("name"), F.array_max(F.transform(own, lambda one: one["percent"])).alias("percent"))

    names = F.array_sort(F.array_distinct(F.transform("_found", lambda one: one["name"])))
    return every.withColumn("licenses", F.transform(names, best)).drop("_lower", "_words", "_shingles", "_found")


def license_report(documents: DataFrame) -> DataFrame:
    """Per document: the license notices that its whole text contains, and the least complete one."""
    found = F.col("licenses")
    return find_licenses(documents).select(
        "doc_id", F.size(found).cast("bigint").alias("n_licenses"), found["name"].alias("licenses"), F.array_min(found["percent"]).alias("least_percent")
    )
