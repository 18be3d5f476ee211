"""News sentiment: lexicon scores per distinct story, monthly series, summaries and article selection.

Scoring is a narrow projection: the text is tokenised with a regular expression and each token looks up its
valence in a literal map, so no join or Python code runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.operators.series import trailing_mean

# Valence of each scored word; every other token scores 0.
LEXICON = {
    "surge": 2.0, "rebound": 1.5, "improve": 1.5, "grow": 1.0, "recover": 1.5, "beat": 1.5, "record": 1.0,
    "strong": 1.5, "strengthen": 1.5, "eases": 1.0, "slump": -2.0, "decline": -1.5, "stall": -1.0,
    "weaken": -1.5, "fall": -1.5, "delays": -1.0, "miss": -1.5, "collapse": -2.5, "strike": -1.5,
    "weak": -1.5, "shortage": -1.5, "storm": -1.0,
}
# Normalisation constant of s / sqrt(s^2 + alpha).
NORMALISATION_ALPHA = 15.0


def lexicon_score(text: Column, lexicon: dict[str, float] = LEXICON) -> Column:
    """Sum of token valences normalised into (-1, 1); tokens split at every non-letter, lower-cased."""
    table = F.create_map(*[x for k, v in lexicon.items() for x in (F.lit(k), F.lit(float(v)))])
    tokens = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda t: t != "")
    s = F.aggregate(
        tokens, F.lit(0.0), lambda acc, t: acc + F.coalesce(F.try_element_at(table, t), F.lit(0.0))
    )
    s = F.coalesce(s, F.lit(0.0))
    return s / F.sqrt(s * s + F.lit(NORMALISATION_ALPHA))


def sentiment_label(score: Column) -> Column:
    """Right-closed bins (-1, -0.3], (-0.3, 0.3], (0.3, 1]; exactly -1 gets no label."""
    return (
        F.when(score.isNull() | (score <= -1.0) | (score > 1.0), F.lit(None).cast("string"))
        .when(score <= -0.3, "negative")
        .when(score <= 0.3, "neutral")
        .otherwise("positive")
    )


def distinct_stories(articles: DataFrame) -> DataFrame:
    """One row per url: the one with the smallest article_id (a story found under two keywords counts once)."""
    payload = F.struct(*[c for c in articles.columns if c != "url"])
    return articles.groupBy("url").agg(F.min_by(payload, F.col("article_id")).alias("a")).select("url", "a.*")


def article_scores(articles: DataFrame) -> DataFrame:
    stories = distinct_stories(articles)
    text = F.concat_ws(" ", F.col("title"), F.col("description"))
    score = lexicon_score(text)
    return stories.select(
        "url", "article_id", "published_at", "source", "title", score.alias("score")
    ).withColumn("label", sentiment_label(F.col("score")))


def monthly_sentiment(scored: DataFrame) -> DataFrame:
    """Monthly mean score of stories with a title, with its label and 3- and 6-row moving averages."""
    m = (
        scored.where(F.col("title").isNotNull())
        .groupBy(F.year("published_at").alias("year"), F.month("published_at").alias("month"))
        .agg(F.avg("score").alias("sentiment_score"), F.count(F.lit(1)).alias("article_count"))
        .withColumn("date", F.make_date("year", "month", F.lit(15)))
    )
    w = Window.orderBy("date")
    return m.select(
        "year", "month", "date", "sentiment_score", "article_count",
        sentiment_label(F.col("sentiment_score")).alias("label"),
        trailing_mean("sentiment_score", w, 3).alias("ma3"),
        trailing_mean("sentiment_score", w, 6).alias("ma6"),
    )


def summary(scored: DataFrame) -> DataFrame:
    """Story statistics per source and overall (source NULL)."""
    g = scored.rollup("source").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("stories"),
        F.avg("score").alias("mean"),
        F.stddev_samp("score").alias("std"),
        F.min("score").alias("min"),
        F.max("score").alias("max"),
        F.count_if(F.col("label") == "positive").alias("positive"),
        F.count_if(F.col("label") == "neutral").alias("neutral"),
        F.count_if(F.col("label") == "negative").alias("negative"),
    )
    return g.drop("_gid")


def extremes(monthly: DataFrame) -> DataFrame:
    """The lowest and the highest month by score; the earlier month wins a tie."""
    payload = F.struct("year", "month", "sentiment_score", "article_count")
    g = monthly.agg(
        F.min_by(payload, F.struct(F.col("sentiment_score"), F.col("date"))).alias("lo"),
        F.min_by(payload, F.struct((-F.col("sentiment_score")).alias("s"), F.col("date"))).alias("hi"),
    )
    return g.select(
        F.explode(
            F.array(
                F.struct(F.lit("lowest").alias("kind"), F.col("lo").alias("m")),
                F.struct(F.lit("highest").alias("kind"), F.col("hi").alias("m")),
            )
        ).alias("r")
    ).select("r.kind", "r.m.year", "r.m.month", "r.m.sentiment_score", "r.m.article_count")


def select_articles(
    articles: DataFrame, start: str, end: str, lang: str, keywords: list[str], n: int
) -> DataFrame:
    """The n newest stories per keyword in [start, end) for one language (ties by smaller article_id)."""
    a = articles.where(
        (F.col("published_at") >= F.to_timestamp(F.lit(start)))
        & (F.col("published_at") < F.to_timestamp(F.lit(end)))
        & (F.lower(F.col("lang")) == lang.lower())
        & F.col("keyword").isin(keywords)
    )
    w = Window.partitionBy("keyword").orderBy(F.desc("published_at"), F.asc("article_id"))
    return (
        a.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("keyword", "rank", "article_id", "published_at", "title", "url")
    )
