"""Feedback mining: cleaned text, tokens, term frequencies and emotion scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import sentiment, text
from creditlens.session import small_table, spread, written
from creditlens.sources import read_table

TERM_MIN_COUNT = 5
TERM_TOP_K = 20
CLOUD_MIN_FREQ = 3
CLOUD_MAX_WORDS = 100
POLARITY_TOP_K = 10
PHRASE_TOP_K = 20
COMPLAINT_TOP_K = 10


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "feedback_lines"))


def _stop_list(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    stop = read_table(spark, data_dir, "stop_words")
    rows = small_table(text.word_list(stop, name), text.MAX_LOOKUP_ROWS, f"{name} stop list")
    return [r[0] for r in rows]


def cleaner(spark: SparkSession, data_dir: str):
    """The cleaning expression builder bound to this data folder's word lists."""
    pairs = text.contraction_pairs(read_table(spark, data_dir, "contraction_map"))
    short = _stop_list(spark, data_dir, "short")
    return lambda col: text.clean_text(col, pairs, short)


def feedback_contractions_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feedback line with its contractions expanded."""
    pairs = text.contraction_pairs(read_table(spark, data_dir, "contraction_map"))
    return _lines(spark, data_dir).select(
        "line_no", text.expand_contractions(F.col("text"), pairs).alias("text")
    )


def feedback_symbols_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feedback line with ``$ % # @ & w/`` spelled out."""
    return _lines(spark, data_dir).select("line_no", text.replace_symbols(F.col("text")).alias("text"))


def feedback_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feedback line normalised for term mining."""
    clean = cleaner(spark, data_dir)
    return _lines(spark, data_dir).select("line_no", clean(F.col("text")).alias("text"))


def tokens_of(lines: DataFrame, spark: SparkSession, data_dir: str, key: str = "line_no") -> DataFrame:
    """``key, pos, word``: tokens of cleaned ``lines`` without long-list stop words."""
    clean = cleaner(spark, data_dir)
    cleaned = lines.select(key, clean(F.col("text")).alias("text"))
    stop = read_table(spark, data_dir, "stop_words")
    return text.drop_stop_tokens(text.tokenize(cleaned, key, "text"), text.word_list(stop, "long")).select(
        key, "pos", "word"
    )


def feedback_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, pos, word`` for every kept token."""
    return tokens_of(_lines(spark, data_dir), spark, data_dir)


def feedback_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus-wide term frequency."""
    return text.word_counts(feedback_tokens(spark, data_dir))


def feedback_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent terms (more than five occurrences), the top twenty with ties at the cut.

    The token table is written to the shared folder (``feedback_tokens-...``) for other
    uses of the tokens, and the terms are counted from it.  The counts are written too,
    as the report reads them twice: for the cut-off, then for the terms at or above it.
    """
    tokens = written(feedback_tokens(spark, data_dir), "feedback_tokens")
    counts = written(text.word_counts(tokens), "feedback_word_counts")
    return text.top_with_ties(counts, TERM_TOP_K, above=TERM_MIN_COUNT)


def feedback_cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted vocabulary of the word cloud."""
    return text.cloud_terms(feedback_word_counts(spark, data_dir), CLOUD_MIN_FREQ, CLOUD_MAX_WORDS)


def scored(lines: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.with_emotions(lines, "text", read_table(spark, data_dir, "emotion_lexicon"))


def comment_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw comment with its eight emotion and two polarity counts."""
    return scored(_lines(spark, data_dir).select("line_no", "text"), spark, data_dir)


def feedback_daily_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of ``received_at`` (session time zone): lines received and their ten summed counts.

    The trend behind the emotion report.  The aggregate combines partially per task, so
    a day holding a large share of the lines is reduced before the shuffle.
    """
    lines = _lines(spark, data_dir).select("text", F.to_date("received_at").alias("day"))
    return scored(lines, spark, data_dir).groupBy("day").agg(
        F.count("*").cast("long").alias("n_lines"),
        *[F.sum(s).cast("long").alias(s) for s in sentiment.SENTIMENTS],
    )


def feedback_emotion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emotion totals over all comments, labelled positive or negative.

    The per-comment scores are written to the shared folder (``comment_emotions-...``)
    and summed from there.
    """
    scores = written(comment_emotions(spark, data_dir), "comment_emotions")
    return sentiment.emotion_polarity(sentiment.emotion_totals(scores))


def polarity_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commonest terms of net-positive and net-negative comments, ties at the cut kept."""
    lines = scored(_lines(spark, data_dir).select("text"), spark, data_dir)
    sided = lines.select("text", sentiment.net_polarity().alias("polarity")).where("polarity IS NOT NULL")
    tokens = tokens_of(sided, spark, data_dir, key="polarity")
    counts = tokens.groupBy("polarity", "word").agg(F.count("*").cast("long").alias("n"))
    return text.top_with_ties_by(counts, "polarity", POLARITY_TOP_K).select("polarity", "word", "n")


def _sided_words(lines: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """``lines`` that are net positive or negative, with their ``polarity`` and kept ``words``."""
    clean, stop = cleaner(spark, data_dir), _stop_list(spark, data_dir, "long")
    sided = scored(lines, spark, data_dir).withColumn("polarity", sentiment.net_polarity()).where("polarity IS NOT NULL")
    kept = [c for c in lines.columns if c != "text"]
    return sided.select(*kept, "polarity", text.kept_words(clean(F.col("text")), stop).alias("words"))


def _association(cells: list[tuple[Column, Column, Column]], total: int) -> Column:
    """Log-likelihood ratio (G2) of a table given as (count, row total, column total) per cell."""
    parts = [F.when(n > 0, n * F.log(n * F.lit(float(total)) / (row * column))).otherwise(0.0) for n, row, column in cells]
    return 2 * (parts[0] + parts[1] + parts[2] + parts[3])


def feedback_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-word phrases that set negative comments apart from positive ones, such as "hidden fees".

    A phrase counts once per comment, for the side where its share of comments is larger. Phrases are
    ranked by G2, so rare ones need a clear difference; ties at the cut are kept. The words stay
    in their line until they are phrases, so only phrase counts are shuffled.
    """
    lines = _sided_words(_lines(spark, data_dir).select("text"), spark, data_dir)
    lines = written(lines.select("polarity", F.array_distinct(text.phrases(F.col("words"))).alias("phrases")), "comment_phrases")
    sides = [F.count_if(F.col("polarity") == side) for side in ("positive", "negative")]
    n_pos, n_neg = lines.agg(*sides).first()
    counts = lines.select("polarity", F.explode("phrases").alias("phrase")).groupBy("phrase").agg(
        sides[0].alias("n_positive"), sides[1].alias("n_negative")
    )
    a, b = F.col("n_positive").cast("double"), F.col("n_negative").cast("double")
    p, n = F.lit(float(n_pos)), F.lit(float(n_neg))
    cells = [(a, a + b, p), (b, a + b, n), (p - a, p + n - a - b, p), (n - b, p + n - a - b, n)]
    exact = [F.col(c).cast("decimal(19,0)") * F.lit(other).cast("decimal(19,0)") for c, other in (("n_positive", n_neg), ("n_negative", n_pos))]
    side = F.when(exact[0] > exact[1], "positive").when(exact[0] < exact[1], "negative")
    rated = counts.select(side.alias("polarity"), "phrase", "n_positive", "n_negative", _association(cells, n_pos + n_neg).alias("g2"))
    rated = written(rated.where("polarity IS NOT NULL"), "rated_phrases")
    return text.top_with_ties_by(rated, "polarity", PHRASE_TOP_K, by="g2")


def rising_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month (UTC), the words whose share of the negative comments rose most since the month before.

    A word counts once per comment. Months without complaints in the month before are left out, as
    nothing can be compared. Rises are ranked as whole numbers over a common denominator, so
    ties are exact.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    lines = _lines(spark, data_dir).select("text", F.trunc(day, "month").alias("month"))
    complaints = _sided_words(lines, spark, data_dir).where("polarity = 'negative'")
    complaints = written(complaints.select("month", F.array_distinct(F.array_compact("words")).alias("words")), "complaints")

    def with_month_before(counts: DataFrame, *keys: str) -> DataFrame:
        zero = F.lit(0).cast("bigint")
        own = F.struct("month", F.col("n"), zero.alias("n_before"))
        later = F.struct(F.add_months("month", 1).alias("month"), zero.alias("n"), F.col("n").alias("n_before"))
        both = counts.select(*keys, F.explode(F.array(own, later)).alias("at")).select(*keys, "at.*")
        return both.groupBy("month", *keys).agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))

    months = with_month_before(complaints.groupBy("month").agg(F.count("*").alias("n"))).where("n > 0 AND n_before > 0")
    words = complaints.select("month", F.explode("words").alias("word")).groupBy("month", "word").agg(F.count("*").alias("n"))
    totals = months.select("month", F.col("n").alias("total"), F.col("n_before").alias("total_before"))
    rated = with_month_before(words, "word").join(totals, "month")
    n, before, total, total_before = (F.col(c).cast("decimal(18,0)") for c in ("n", "n_before", "total", "total_before"))
    rise = F.col("n") / F.col("total") - F.col("n_before") / F.col("total_before")
    rated = written(rated.withColumn("gain", n * total_before - before * total).withColumn("rise", rise).where("gain > 0"), "rising_words")
    return text.top_with_ties_by(rated, "month", COMPLAINT_TOP_K, by="gain").select("month", "word", "n", "n_before", "rise")


# ------------------------------------------------- DuckDB reference queries

# A contraction is a whole word exactly when it is a maximal run of letters,
# digits and apostrophes, so the reference query splits each line into such
# runs and the text between them, looks each run up, and glues the pieces back.
CONTRACTIONS_SQL = f"""
with p as (select line_no, regexp_extract_all(text, '[\\pL\\p{{Nd}}'']+|[^\\pL\\p{{Nd}}'']+') as pieces
           from feedback_lines),
q as (select line_no, unnest(pieces) as piece, unnest(range(len(pieces))) as i from p),
g as (select q.line_no, string_agg(coalesce(c.expansion, q.piece), '' order by q.i) as text
      from q left join contraction_map c on lower(q.piece) = c.contraction group by q.line_no)
select f.line_no, coalesce(g.text, f.text) as text from feedback_lines f left join g on f.line_no = g.line_no
"""


def _symbols_sql(col: str) -> str:
    out = col
    for sym, word in [("$", " dollar "), ("%", " percent "), ("#", " number "), ("@", " at "),
                      ("&", " and "), ("w/", " with "), ("W/", " with ")]:
        out = f"replace({out}, '{sym}', '{word}')"
    return out


FEEDBACK_CONTRACTIONS_EXPANDED_SQL = CONTRACTIONS_SQL
FEEDBACK_SYMBOLS_REPLACED_SQL = f"select line_no, {_symbols_sql('text')} as text from feedback_lines"

_CLEAN_STEPS = f"""
x as (select line_no, {_symbols_sql('text')} as text from ({CONTRACTIONS_SQL})),
y as (select line_no, regexp_replace(regexp_replace(lower(text), '[[:punct:]\\pP]', '', 'g'), '[0-9]', '', 'g')
        as text from x),
yp as (select line_no, regexp_extract_all(text, '[\\pL]+|[^\\pL]+') as pieces from y),
yq as (select line_no, unnest(pieces) as piece, unnest(range(len(pieces))) as i from yp),
yg as (select line_no, string_agg(piece, '' order by i) as text from yq
       where piece not in (select word from stop_words where list_name = 'short') group by line_no),
z as (select y.line_no, coalesce(yg.text, '') as text from y left join yg on y.line_no = yg.line_no)
"""

FEEDBACK_CLEAN_TEXT_SQL = f"with {_CLEAN_STEPS} select line_no, text from z"

_TOKENS_STEPS = f"""{_CLEAN_STEPS},
t as (select line_no, regexp_extract_all(text, '[\\pL\\pM]+') as toks from z),
u as (select line_no, unnest(generate_series(1, len(toks)))::int as pos, unnest(toks) as word
      from t where len(toks) > 0),
tok as (select * from u where word not in (select word from stop_words where list_name = 'long'))
"""

FEEDBACK_TOKENS_SQL = f"with {_TOKENS_STEPS} select line_no, pos, word from tok"
FEEDBACK_WORD_COUNTS_SQL = f"with {_TOKENS_STEPS} select word, count(*)::bigint as n from tok group by word"

FEEDBACK_TERM_REPORT_SQL = f"""
with c as ({FEEDBACK_WORD_COUNTS_SQL}), k as (select * from c where n > 5)
select word, n from k where n >= (select min(n) from (select n from k order by n desc limit 20))
"""

FEEDBACK_CLOUD_TERMS_SQL = f"""
with c as ({FEEDBACK_WORD_COUNTS_SQL}),
t as (select * from c where n >= 3 order by n desc, word limit 100)
select word, n, n / max(n) over () as weight from t
"""

_SENTS = ["anger", "anticipation", "disgust", "fear", "joy", "sadness", "surprise", "trust",
          "negative", "positive"]

_SCORES = f"""
w as (select line_no, unnest(list_distinct(list_filter(string_split_regex(lower(text), '[^a-z'']+'),
             lambda x: x <> ''))) as word from feedback_lines),
h as (select w.line_no, l.sentiment from w join (select distinct word, sentiment from emotion_lexicon) l
      on w.word = l.word),
sc as (select line_no, {", ".join(f"count_if(sentiment = '{s}')::bigint as {s}" for s in _SENTS)}
       from h group by line_no)
"""

COMMENT_EMOTIONS_SQL = f"""
with {_SCORES}
select f.line_no, f.text, {", ".join(f"coalesce(sc.{s}, 0)::bigint as {s}" for s in _SENTS)}
from feedback_lines f left join sc on f.line_no = sc.line_no
"""

FEEDBACK_EMOTION_REPORT_SQL = f"""
with e as ({COMMENT_EMOTIONS_SQL}),
t as ({" union all ".join(f"select '{s}' as sentiment, sum({s})::bigint as score from e" for s in _SENTS[:8])})
select sentiment, score,
       case when sentiment in ('joy', 'trust', 'anticipation', 'surprise') then 'Positive' else 'Negative' end as type
from t
"""

FEEDBACK_DAILY_EMOTIONS_SQL = f"""
with {_SCORES}
select cast(f.received_at as date) as day, count(*)::bigint as n_lines,
       {", ".join(f"sum(coalesce(sc.{s}, 0))::bigint as {s}" for s in _SENTS)}
from feedback_lines f left join sc on f.line_no = sc.line_no
group by 1
"""

POLARITY_TERMS_SQL = f"""
with {_TOKENS_STEPS}, {_SCORES},
p as (select line_no, case when positive > negative then 'positive' when positive < negative then 'negative' end
        as polarity from sc),
c as (select p.polarity, tok.word, count(*)::bigint as n from tok join p on tok.line_no = p.line_no
      where p.polarity is not null group by p.polarity, tok.word),
r as (select *, row_number() over (partition by polarity order by n desc) as rn from c),
k as (select polarity, min(n) as cut from r where rn <= 10 group by polarity)
select c.polarity, c.word, c.n from c join k on c.polarity = k.polarity where c.n >= k.cut
"""

_SIDES = """
p as (select line_no, case when positive > negative then 'positive' else 'negative' end as polarity
      from sc where positive != negative)
"""


def _cell_sql(n: str, row: str, column: str) -> str:
    return f"case when {n} > 0 then ({n}) * ln(({n})::double * (np + nn) / (({row})::double * {column})) else 0 end"


FEEDBACK_PHRASES_SQL = f"""
with {_TOKENS_STEPS}, {_SCORES}, {_SIDES},
s as (select count_if(polarity = 'positive') as np, count_if(polarity = 'negative') as nn from p),
f as (select distinct a.line_no, a.word || ' ' || b.word as phrase
      from tok a join tok b on a.line_no = b.line_no and b.pos = a.pos + 1),
c as (select phrase, count_if(polarity = 'positive')::bigint as a, count_if(polarity = 'negative')::bigint as b
      from f join p on f.line_no = p.line_no group by phrase),
g as (select case when a * nn > b * np then 'positive' else 'negative' end as polarity, phrase, a, b,
             2 * ({_cell_sql("a", "a + b", "np")} + {_cell_sql("b", "a + b", "nn")}
                  + {_cell_sql("np - a", "np + nn - a - b", "np")} + {_cell_sql("nn - b", "np + nn - a - b", "nn")}) as g2
      from c, s where a * nn != b * np),
r as (select *, row_number() over (partition by polarity order by g2 desc) as rn from g),
k as (select polarity, min(g2) as cut from r where rn <= 20 group by polarity)
select g.polarity, phrase, a as n_positive, b as n_negative, g2 from g join k on g.polarity = k.polarity where g2 >= cut
"""

RISING_COMPLAINTS_SQL = f"""
with {_TOKENS_STEPS}, {_SCORES}, {_SIDES},
m as (select p.line_no, date_trunc('month', f.received_at)::date as month
      from p join feedback_lines f on p.line_no = f.line_no where polarity = 'negative'),
mt as (select month, count(*) as total from m group by month),
mw as (select month, word, count(distinct m.line_no)::bigint as n from m join tok on m.line_no = tok.line_no group by month, word),
g as (select w.month, w.word, w.n, coalesce(b.n, 0)::bigint as n_before, mt.total, tb.total as total_before,
             w.n * tb.total - coalesce(b.n, 0) * mt.total as gain
      from mw w join mt on w.month = mt.month join mt tb on tb.month = w.month - interval 1 month
      left join mw b on b.word = w.word and b.month = w.month - interval 1 month),
r as (select *, row_number() over (partition by month order by gain desc) as rn from g where gain > 0),
k as (select month, min(gain) as cut from r where rn <= 10 group by month)
select r.month, word, n, n_before, n / total - n_before / total_before as rise from r join k on r.month = k.month where gain >= cut
"""
