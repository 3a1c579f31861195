"""Review word frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import WORD_PATTERN_RE2, words
from marketlens.operators.relational import top_k
from marketlens.plans import sqlparts as q
from marketlens.sources.tables import MarketTables


def _stop_list(stop_words: DataFrame, langs: list[str] | None) -> DataFrame:
    chosen = stop_words if langs is None else stop_words.where(F.col("lang").isin(*langs))
    return chosen.select(F.lower("word").alias("word")).distinct()


def title_weighted_word_counts(reviews: DataFrame, stop_words: DataFrame,
                               langs: list[str] | None = ("en",)) -> DataFrame:
    """Message word counts, each occurrence weighted by the review's title word count.

    This is how the report counts: tokenising the message of a table that
    already has one row per title word repeats every message word once per
    title word, so reviews without a title count nothing.  Stop words of the
    given languages are removed; words with a total of 0 are absent.
    """
    weighted = reviews.select(
        F.size(words("review_comment_title")).cast("long").alias("weight"),
        F.explode(words("review_comment_message")).alias("word"))
    counts = (weighted.where(F.col("weight") > 0)
              .groupBy("word").agg(F.sum("weight").alias("n")))
    return counts.join(_stop_list(stop_words, list(langs) if langs else None), "word", "left_anti")


def review_top_words(reviews: DataFrame, stop_words: DataFrame, lexicon: DataFrame,
                     k: int = 50) -> DataFrame:
    """The ``k`` most frequent review words with translation and row parity."""
    top = top_k(title_weighted_word_counts(reviews, stop_words), k,
                [F.desc("n"), F.asc("word")])
    translated = top.join(lexicon.select("word", "translation"), "word", "left")
    return translated.select(
        "word", F.coalesce("translation", "word").alias("translation"), "n", "rank",
        F.when(F.col("rank") % 2 == 1, "odd").otherwise("even").alias("parity"))


def review_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MarketTables(spark, data_dir)
    return review_top_words(t.clean("order_reviews"), t.raw("stop_words"), t.raw("lexicon"))


def review_word_counts(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Occurrences of every review word in titles and messages, stop words removed."""
    tokens = reviews.select(F.explode(F.concat(
        words("review_comment_title"), words("review_comment_message"))).alias("word"))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(_stop_list(stop_words, None), "word", "left_anti")


def review_word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MarketTables(spark, data_dir)
    return review_word_counts(t.raw("order_reviews"), t.raw("stop_words"))


def review_word_scores(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Mean score of the reviews with each word, and how far it lies from the mean of all.

    A review counts once for each of its words.  ``z`` compares the mean with
    that of all reviews that have a word left, in standard errors.
    """
    found = F.array_distinct(F.concat(words("review_comment_title"),
                                      words("review_comment_message")))
    tokens = reviews.select("review_id", "order_id", "review_score", F.explode(found).alias("word")) \
        .join(_stop_list(stop_words, None), "word", "left_anti")
    score = F.col("review_score").cast("double")
    every = tokens.groupBy("review_id", "order_id").agg(F.first("review_score")
                                                        .alias("review_score")).agg(
        F.avg(score).alias("m"),
        F.when(F.min(score) < F.max(score), F.stddev_samp(score)).alias("s"))
    by_word = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"),
                                         F.avg(score).alias("mean_score"))
    return by_word.crossJoin(every).select(
        "word", "reviews", "mean_score",
        ((F.col("mean_score") - F.col("m")) / (F.col("s") / F.sqrt("reviews"))).alias("z"))


def review_word_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that mark bad and good reviews."""
    t = MarketTables(spark, data_dir)
    return review_word_scores(t.raw("order_reviews"), t.raw("stop_words"))


def _tokens_sql(expr: str) -> str:
    return f"regexp_extract_all(lower(coalesce({expr}, '')), '{WORD_PATTERN_RE2}')"


REVIEW_TOP_WORDS_SQL = f"""
WITH w AS (
  SELECT unnest({_tokens_sql('review_comment_message')}) AS word,
         len({_tokens_sql('review_comment_title')}) AS weight
  FROM {q.clean('order_reviews')}),
c AS (
  SELECT word, CAST(sum(weight) AS BIGINT) AS n FROM w
  WHERE word NOT IN (SELECT lower(word) FROM stop_words WHERE lang = 'en')
  GROUP BY 1 HAVING sum(weight) > 0),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank FROM c)
SELECT r.word, coalesce(l.translation, r.word) AS translation, r.n, r.rank,
       CASE WHEN r.rank % 2 = 1 THEN 'odd' ELSE 'even' END AS parity
FROM r LEFT JOIN lexicon l USING (word)
WHERE r.rank <= 50
"""

REVIEW_WORD_COUNTS_SQL = f"""
WITH w AS (
  SELECT unnest({_tokens_sql('review_comment_title')}) AS word FROM order_reviews
  UNION ALL
  SELECT unnest({_tokens_sql('review_comment_message')}) AS word FROM order_reviews)
SELECT word, count(*) AS n FROM w
WHERE word NOT IN (SELECT lower(word) FROM stop_words)
GROUP BY 1
"""

REVIEW_WORD_SCORES_SQL = f"""
WITH t AS (
  SELECT DISTINCT review_id, order_id, review_score, unnest(list_concat(
         {_tokens_sql('review_comment_title')}, {_tokens_sql('review_comment_message')})) AS word
  FROM order_reviews),
k AS (SELECT * FROM t WHERE word NOT IN (SELECT lower(word) FROM stop_words)),
a AS (SELECT avg(review_score) AS m, stddev_samp(review_score) AS s
      FROM (SELECT DISTINCT review_id, order_id, review_score FROM k))
SELECT word, count(*) AS reviews, avg(review_score) AS mean_score,
       CASE WHEN any_value(s) > 0
            THEN (avg(review_score) - any_value(m)) / (any_value(s) / sqrt(count(*))) END AS z
FROM k, a GROUP BY word
"""
