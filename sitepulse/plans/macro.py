"""Macro indicator and news sentiment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.operators import frames, indicators, sentiment
from sitepulse.session import materialised
from sitepulse.sources.tables import read_table


def _aligned(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    ind = read_table(spark, root, "indicators")
    names = indicators.series_names(ind)
    return indicators.align(ind, names), names


def align_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Wide table of all macro series on the union of their observed dates."""
    return _aligned(spark, root)[0]


def fill_indicator_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Aligned series with gaps filled forward, then leading gaps filled backward (long form)."""
    aligned, names = _aligned(spark, root)
    return indicators.fill_gaps(aligned, names)


def monthly_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Monthly (dated the 15th) and yearly (dated July 1) means of the gap-filled series."""
    aligned, names = _aligned(spark, root)
    return indicators.monthly_and_yearly(indicators.fill_gaps(aligned, names))


def indicator_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells and percent per series of the aligned table, for series with gaps."""
    aligned, names = _aligned(spark, root)
    return indicators.null_profile(aligned, names)


def describe_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each series."""
    return indicators.describe(read_table(spark, root, "indicators"))


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.article_scores(read_table(spark, root, "articles"))


def article_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment per distinct story (url) from title and description."""
    return _scored(spark, root).select("url", "article_id", "published_at", "source", "score", "label")


def monthly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean story sentiment with label and 3- and 6-month moving averages."""
    return sentiment.monthly_sentiment(_scored(spark, root))


def sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Story score statistics and label counts per source and overall."""
    return sentiment.summary(_scored(spark, root))


def extreme_sentiment_months(spark: SparkSession, root: str) -> DataFrame:
    """The lowest and highest sentiment months."""
    return sentiment.extremes(sentiment.monthly_sentiment(_scored(spark, root)))


HISTORY = ("2017-01-01", "2024-12-01")  # first and last month of the sentiment history
NO_NEWS_SCORE = 0.15  # baseline when there are no stories at all


def keyword_sentiment_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly news sentiment of every search keyword without gaps, stored and returned from the store.

    Months without stories of the keyword take the mean score of all stories, marked as modeled.
    """
    articles = read_table(spark, root, "articles")
    scores = _scored(spark, root).where(F.col("title").isNotNull()).select("url", "published_at", "score")
    mean = scores.agg(F.avg("score")).first()[0]
    months = F.sequence(*[F.lit(month).cast("date") for month in HISTORY], F.expr("INTERVAL 1 MONTH"))
    baseline = articles.select("keyword").distinct().select(
        "keyword", F.explode(months).alias("month"), F.lit(NO_NEWS_SCORE if mean is None else mean).alias("sentiment_score"),
        F.lit(0).cast("bigint").alias("article_count"), F.lit("modeled").alias("data_source"),
    )
    observed = articles.select("keyword", "url").distinct().join(scores, "url").groupBy(
        "keyword", F.trunc("published_at", "month").alias("month")
    ).agg(F.avg("score").alias("sentiment_score"), F.count(F.lit(1)).alias("article_count"))
    rows = frames.overlay_observed(baseline, observed, ["keyword", "month"], ["sentiment_score", "article_count"])
    order = Window.partitionBy("keyword").orderBy("month")
    history = rows.select(
        "keyword", F.date_add("month", 14).alias("date"), "sentiment_score", "article_count", "data_source",
        sentiment.sentiment_label(F.col("sentiment_score")).alias("label"),
        *[F.avg("sentiment_score").over(order.rowsBetween(1 - n, 0)).alias(f"ma{n}") for n in (3, 6)],
    )
    return materialised(history, "keyword-sentiment")


# Article selection used by the news job: period, language, keywords and stories kept per keyword.
ARTICLE_WINDOW = ("2020-01-01 00:00:00", "2023-01-01 00:00:00")
ARTICLE_LANG = "en"
ARTICLE_KEYWORDS = ["port", "shipping", "retail", "trade", "supply chain"]
ARTICLES_PER_KEYWORD = 100


def filter_articles(spark: SparkSession, root: str) -> DataFrame:
    """Newest English stories per keyword within the selection window."""
    start, end = ARTICLE_WINDOW
    return sentiment.select_articles(
        read_table(spark, root, "articles"), start, end, ARTICLE_LANG, ARTICLE_KEYWORDS, ARTICLES_PER_KEYWORD
    )


ALIGN_INDICATORS_SQL = """
PIVOT (SELECT date, series, value FROM indicators) ON series USING max(value) GROUP BY date
"""

_LONG_CTE = """
d AS (SELECT DISTINCT date FROM indicators),
s AS (SELECT DISTINCT series FROM indicators),
v AS (SELECT series, date, max(value) AS value FROM indicators GROUP BY ALL),
cells AS (SELECT d.date, s.series, v.value FROM d CROSS JOIN s LEFT JOIN v ON v.series = s.series AND v.date = d.date)"""

_FILL_CTE = (
    _LONG_CTE
    + """,
f AS (
  SELECT date, series, value AS raw,
    coalesce(value,
      last_value(value IGNORE NULLS) OVER (PARTITION BY series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(value IGNORE NULLS) OVER (PARTITION BY series ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS value
  FROM cells
)"""
)

FILL_INDICATOR_GAPS_SQL = f"""
WITH {_FILL_CTE}
SELECT date, series, value, raw IS NULL AND value IS NOT NULL AS filled FROM f
"""

MONTHLY_INDICATORS_SQL = f"""
WITH {_FILL_CTE},
m AS (SELECT series, year(date)::INT AS year, month(date)::INT AS month, avg(value) AS value FROM f GROUP BY ALL)
SELECT 'month' AS grain, series, year, month, make_date(year, month, 15) AS date, value FROM m
UNION ALL
SELECT 'year', series, year, NULL::INT, make_date(year, 7, 1), avg(value) FROM m GROUP BY series, year
"""

INDICATOR_NULL_PROFILE_SQL = f"""
WITH {_LONG_CTE}
SELECT series, count(*) FILTER (WHERE value IS NULL)::BIGINT AS missing,
  100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) AS pct
FROM cells GROUP BY series HAVING count(*) FILTER (WHERE value IS NULL) > 0
"""

DESCRIBE_INDICATORS_SQL = """
WITH d AS (SELECT DISTINCT series, date, value FROM indicators WHERE value IS NOT NULL)
SELECT series, count(*)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  max(value) AS max
FROM d GROUP BY series
"""

_LEXICON_SQL = "MAP {" + ", ".join(f"'{k}': {v}" for k, v in sentiment.LEXICON.items()) + "}"

SCORED_CTE = f"""
st AS (SELECT * FROM articles QUALIFY row_number() OVER (PARTITION BY url ORDER BY article_id) = 1),
tk AS (
  SELECT *, list_filter(regexp_split_to_array(lower(concat_ws(' ', title, description)), '[^\\p{{L}}]+'),
                        lambda t: t <> '') AS toks
  FROM st
),
sc AS (
  SELECT *, coalesce(list_sum(list_transform(toks, lambda t: coalesce({_LEXICON_SQL}[t], 0.0))), 0.0) AS s FROM tk
),
scored AS (
  SELECT url, article_id, published_at, source, title, s / sqrt(s * s + {sentiment.NORMALISATION_ALPHA}) AS score FROM sc
),
labelled AS (
  SELECT *, CASE WHEN score <= -1 THEN NULL WHEN score <= -0.3 THEN 'negative' WHEN score <= 0.3 THEN 'neutral'
                 ELSE 'positive' END AS label
  FROM scored
)"""

ARTICLE_SENTIMENT_SQL = f"""
WITH {SCORED_CTE}
SELECT url, article_id, published_at, source, score, label FROM labelled
"""

MONTHLY_CTE = f"""{SCORED_CTE},
mo AS (
  SELECT year(published_at)::INT AS year, month(published_at)::INT AS month, avg(score) AS sentiment_score,
    count(*)::BIGINT AS article_count
  FROM labelled WHERE title IS NOT NULL GROUP BY ALL
),
monthly AS (
  SELECT year, month, make_date(year, month, 15) AS date, sentiment_score, article_count,
    CASE WHEN sentiment_score <= -1 THEN NULL WHEN sentiment_score <= -0.3 THEN 'negative'
         WHEN sentiment_score <= 0.3 THEN 'neutral' ELSE 'positive' END AS label,
    avg(sentiment_score) OVER (ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3,
    avg(sentiment_score) OVER (ORDER BY year, month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma6
  FROM mo
)"""

MONTHLY_SENTIMENT_SQL = f"WITH {MONTHLY_CTE} SELECT * FROM monthly"

SENTIMENT_SUMMARY_SQL = f"""
WITH {SCORED_CTE}
SELECT source, count(*)::BIGINT AS stories, avg(score) AS mean, stddev_samp(score) AS std, min(score) AS min,
  max(score) AS max, count(*) FILTER (WHERE label = 'positive')::BIGINT AS positive,
  count(*) FILTER (WHERE label = 'neutral')::BIGINT AS neutral,
  count(*) FILTER (WHERE label = 'negative')::BIGINT AS negative
FROM labelled GROUP BY ROLLUP (source)
"""

EXTREME_SENTIMENT_MONTHS_SQL = f"""
WITH {MONTHLY_CTE}
SELECT * FROM (SELECT 'lowest' AS kind, year, month, sentiment_score, article_count FROM monthly
               ORDER BY sentiment_score, date LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'highest', year, month, sentiment_score, article_count FROM monthly
               ORDER BY sentiment_score DESC, date LIMIT 1)
"""

_KW_SQL = ", ".join(f"'{k}'" for k in ARTICLE_KEYWORDS)

FILTER_ARTICLES_SQL = f"""
SELECT keyword, rank, article_id, published_at, title, url FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY published_at DESC, article_id)::INT AS rank
  FROM articles
  WHERE published_at >= TIMESTAMP '{ARTICLE_WINDOW[0]}' AND published_at < TIMESTAMP '{ARTICLE_WINDOW[1]}'
    AND lower(lang) = '{ARTICLE_LANG}' AND keyword IN ({_KW_SQL})
) WHERE rank <= {ARTICLES_PER_KEYWORD}
"""

KEYWORD_SENTIMENT_HISTORY_SQL = f"""
WITH {SCORED_CTE},
s AS (SELECT url, published_at, score FROM scored WHERE title IS NOT NULL),
months AS (SELECT unnest(generate_series(DATE '{HISTORY[0]}', DATE '{HISTORY[1]}', INTERVAL 1 MONTH))::DATE AS month),
k AS (SELECT DISTINCT keyword FROM articles),
o AS (
  SELECT keyword, date_trunc('month', published_at)::DATE AS month, avg(score) AS score, count(*) AS n
  FROM (SELECT DISTINCT keyword, url FROM articles) JOIN s USING (url) GROUP BY ALL
),
h AS (
  SELECT k.keyword, months.month, coalesce(o.score, (SELECT avg(score) FROM s), {NO_NEWS_SCORE}) AS score, o.n
  FROM k CROSS JOIN months LEFT JOIN o ON o.keyword = k.keyword AND o.month = months.month
)
SELECT keyword, (month + INTERVAL 14 DAY)::DATE AS date, score AS sentiment_score, coalesce(n, 0)::BIGINT AS article_count,
  CASE WHEN n IS NULL THEN 'modeled' ELSE 'observed' END AS data_source,
  CASE WHEN score <= -1 THEN NULL WHEN score <= -0.3 THEN 'negative' WHEN score <= 0.3 THEN 'neutral' ELSE 'positive' END AS label,
  avg(score) OVER (PARTITION BY keyword ORDER BY month ROWS 2 PRECEDING) AS ma3,
  avg(score) OVER (PARTITION BY keyword ORDER BY month ROWS 5 PRECEDING) AS ma6
FROM h
"""
