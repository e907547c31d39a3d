"""Feedback text cleaning, tokenising and term frequencies.

Cleaning steps are column expressions, so the whole chain collapses into one
projection inside whole-stage code generation; no Python runs per row.
Word lists are small lookup tables: they are collected (after a size check)
to build the expressions, or broadcast to joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import text as rx
from creditlens.session import broadcast_if_small, small_table

MAX_LOOKUP_ROWS = 100_000


def contraction_pairs(mapping: DataFrame) -> list[tuple[str, str]]:
    rows = small_table(mapping.select("contraction", "expansion"), MAX_LOOKUP_ROWS, "contraction map")
    return [(r[0], r[1]) for r in rows]


def expand_contractions(text: Column, pairs: Sequence[tuple[str, str]]) -> Column:
    """Replace each whole-word contraction, ignoring case, by its stored expansion.

    A whole-word contraction is a maximal run of letters, digits and ASCII
    apostrophes, so the text is cut into such runs and the runs between them,
    each run is looked up (a hash-set test, then the map for the few hits), and
    the runs are glued back.  That is one regex pass per line whatever the size
    of the map.  Map entries with any other character are cut out as pieces of
    their own in the same pass, so no expansion is ever expanded again.
    """
    lookup: dict[str, str] = {}
    for contraction, expansion in pairs:
        if contraction:
            lookup.setdefault(contraction.lower(), expansion)
    if not lookup:
        return text
    keys = list(lookup)
    others = [k for k in keys if not rx.is_contraction_run(k)]
    table = F.create_map(*[F.lit(x) for kv in lookup.items() for x in kv])
    pieces = F.regexp_extract_all(text, F.lit(rx.contraction_pieces(others) if others else rx.CONTRACTION_RUNS), 1)
    swapped = F.transform(pieces, lambda r: F.when(F.lower(r).isin(keys), table[F.lower(r)]).otherwise(r))
    return F.array_join(swapped, "")


def replace_symbols(text: Column) -> Column:
    """Spell out ``$ % # @ & w/`` as padded words."""
    out = text
    for sym, word in rx.SYMBOL_WORDS:
        out = F.replace(out, F.lit(sym), F.lit(word))
    return out


def lowercase_text(text: Column) -> Column:
    return F.lower(text)


def strip_punctuation(text: Column, replace_with: str = "") -> Column:
    """Delete punctuation (Unicode categories and ASCII symbols), leaving no space by default."""
    return F.regexp_replace(text, rx.PUNCTUATION, rx.replacement(replace_with))


def strip_numbers(text: Column) -> Column:
    return F.regexp_replace(text, rx.ASCII_DIGITS, "")


def remove_words(text: Column, words: Iterable[str]) -> Column:
    """Delete whole words found in ``words``; spaces around them stay.

    Words made only of letters are dropped as whole letter runs by a hash-set
    test per run.  Words with other characters (which can span several runs)
    are removed first with one regex alternation; that removal leaves
    non-letters on both sides, so it never joins letters into a new word.
    """
    words = sorted({w for w in words if w})
    if not words:
        return text
    letters = [w for w in words if rx.is_letter_run(w)]
    others = [w for w in words if not rx.is_letter_run(w)]
    out = text
    if others:
        out = F.regexp_replace(out, rx.whole_words_pattern(others), "")
    if letters:
        runs = F.regexp_extract_all(out, F.lit(rx.LETTER_RUNS), 1)
        out = F.array_join(F.filter(runs, lambda r: ~r.isin(letters)), "")
    return out


def word_list(stop_words: DataFrame, list_name: str) -> DataFrame:
    return stop_words.where(F.col("list_name") == list_name).select("word").distinct()


def clean_text(text: Column, pairs: Sequence[tuple[str, str]], short_words: Iterable[str]) -> Column:
    """Contractions, symbols, lowercase, punctuation, digits, then short-list stop words."""
    t = expand_contractions(text, pairs)
    t = replace_symbols(t)
    t = lowercase_text(t)
    t = strip_punctuation(t)
    t = strip_numbers(t)
    return remove_words(t, short_words)


def tokenize(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key, pos, word``: one row per token, numbered from 1; blank text gives none."""
    toks = F.regexp_extract_all(F.col(text), F.lit(rx.TOKEN), 1)
    return df.select(key, F.posexplode(toks).alias("pos", "word")).select(
        key, (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def kept_words(text: Column, stop_words: Iterable[str]) -> Column:
    """The tokens of a text as an array in which NULL stands for each stop word."""
    stop_words = list(stop_words)
    tokens = F.regexp_extract_all(text, F.lit(rx.TOKEN), 1)
    return F.transform(tokens, lambda word: F.when(~word.isin(stop_words), word)) if stop_words else tokens


def phrases(words: Column) -> Column:
    """Every two adjacent words, joined by a space; a NULL between words parts them."""
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    return F.array_compact(F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b)))


def drop_stop_tokens(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove tokens found in ``stop_words`` (column ``word``), keeping positions."""
    return tokens.join(broadcast_if_small(stop_words.select("word"), MAX_LOOKUP_ROWS), "word", "left_anti")


def word_counts(tokens: DataFrame) -> DataFrame:
    """``word, n``: token rows per word (partial aggregation absorbs hot words)."""
    return tokens.groupBy("word").agg(F.count("*").cast("long").alias("n"))


def top_with_ties(counts: DataFrame, k: int, above: int | None = None) -> DataFrame:
    """Words whose ``n`` is at least the k-th largest ``n`` (ties at the cut kept)."""
    c = counts if above is None else counts.where(F.col("n") > above)
    cutoff = c.orderBy(F.desc("n")).limit(k).agg(F.min("n")).scalar()
    return c.where(F.col("n") >= cutoff)


def top_with_ties_by(counts: DataFrame, group: str, k: int, by: str = "n") -> DataFrame:
    """Per ``group``, rows whose ``by`` is at least that group's k-th largest.

    The ``row_number() <= k`` filter is planned as a partial top-k before the
    shuffle, so only k rows per group and partition move; the resulting
    cut-offs (one per group) are broadcast back.
    """
    w = Window.partitionBy(group).orderBy(F.desc(by))
    cut = (
        counts.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .groupBy(group)
        .agg(F.min(by).alias("_cut"))
    )
    return counts.join(F.broadcast(cut), group).where(F.col(by) >= F.col("_cut")).drop("_cut")


def cloud_terms(counts: DataFrame, min_freq: int = 3, max_words: int = 100) -> DataFrame:
    """``word, n, weight``: up to ``max_words`` terms with ``n >= min_freq``, ties by word.

    ``weight`` is ``n`` over the largest ``n`` kept.
    """
    top = counts.where(F.col("n") >= min_freq).orderBy(F.desc("n"), F.asc("word")).limit(max_words)
    # At most max_words rows, so one window over them is small.
    return top.withColumn("weight", F.col("n") / F.max("n").over(Window.partitionBy()))
