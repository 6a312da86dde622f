"""Review analyses: scores by category, answer lag, comment terms and comment defects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.arithmetic import safe_divide
from vitrine.functions.columns import hours_between, squash_spaces, year_month
from vitrine.operators.star import Star
from vitrine.plans.base import ranked_top, star_job
from vitrine.plans.dashboard import category_review_scores, delivery_band
from vitrine.plans.sql_fragments import CTES


def distinct_reviews(star: Star) -> DataFrame:
    """Raw review rows with exact repeats counted once; a repeated review_id on another order
    is another row."""
    return star.raw.order_reviews.dropDuplicates(["review_id", "order_id"])


@star_job
def review_measures_by_category(star: Star) -> DataFrame:
    """Review rows, mean score and positive-review rate per category, each review counted once
    per category of its order; the NULL category is a row of its own."""
    t = category_review_scores(star, keep_null_category=True)
    return t.select("category", F.col("review_rows").alias("reviews"), "average_review",
                    "positive_review_rate")


REVIEW_MEASURES_BY_CATEGORY_SQL = CTES + """
, bridge AS (SELECT DISTINCT l.order_id, p.category FROM lines l LEFT JOIN prod p USING (product_id))
SELECT b.category, count(*) AS reviews, avg(r.review_score) AS average_review,
       count(*) FILTER (WHERE r.review_score >= 4) / count(*) AS positive_review_rate
FROM revs r JOIN bridge b USING (order_id) GROUP BY 1
"""


@star_job
def review_answer_lag(star: Star) -> DataFrame:
    """Per review score: rows, answered rows, mean and largest hours to answer, and the share
    answered within a day."""
    r = distinct_reviews(star)
    lag = hours_between("review_creation_date", "review_answer_timestamp")
    lag = F.when(F.col("review_answer_timestamp") >= F.col("review_creation_date"), lag)
    t = r.select("review_score", lag.alias("lag"))
    return t.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("lag").alias("answered"),
        F.avg("lag").alias("average_hours"),
        F.max("lag").alias("max_hours"),
        safe_divide(F.count(F.when(F.col("lag") <= 24, F.lit(1))), F.count("lag"))
        .alias("within_day_share"))


REVIEW_ANSWER_LAG_SQL = CTES + """
, t AS (SELECT review_score, CASE WHEN review_answer_timestamp >= review_creation_date
                 THEN (epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0 END AS lag FROM revs)
SELECT review_score, count(*) AS reviews, count(lag) AS answered, avg(lag) AS average_hours, max(lag) AS max_hours,
       CASE WHEN count(lag) = 0 THEN NULL ELSE count(*) FILTER (WHERE lag <= 24) / count(lag) END AS within_day_share
FROM t GROUP BY 1
"""

WORD_PATTERN = r"\p{L}+"
"""A word is a maximal run of Unicode letters."""


def comment_words(reviews: DataFrame, column: str = "review_comment_message") -> DataFrame:
    """One row per (review row, distinct lower-cased word of its comment)."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col(column)), F.lit(WORD_PATTERN), 0))
    return reviews.where(F.col(column).isNotNull()).select(
        "*", F.explode(words).alias("word"))


@star_job
def negative_review_terms(star: Star, n: int = 50) -> DataFrame:
    """The ``n`` words found in most negative reviews (score 1-2), with their count among
    positive reviews (score 4-5)."""
    r = distinct_reviews(star).where(F.col("review_score").isin(1, 2, 4, 5))
    words = comment_words(r.select("review_score", "review_comment_message"))
    negative = F.col("review_score") <= 2
    counts = words.groupBy("word").agg(
        F.count(F.when(negative, F.lit(1))).alias("negative_reviews"),
        F.count(F.when(~negative, F.lit(1))).alias("positive_reviews"))
    top = ranked_top(counts.where(F.col("negative_reviews") > 0), n,
                     [F.desc("negative_reviews"), F.asc("word")])
    return top.select("position", "word", "negative_reviews", "positive_reviews")


NEGATIVE_REVIEW_TERMS_SQL = CTES + r"""
, w AS (SELECT DISTINCT review_id, order_id, review_score, unnest(regexp_extract_all(lower(review_comment_message), '\p{L}+')) AS word
        FROM revs WHERE review_comment_message IS NOT NULL AND review_score IN (1, 2, 4, 5)),
c AS (SELECT word, count(*) FILTER (WHERE review_score <= 2) AS negative_reviews, count(*) FILTER (WHERE review_score >= 4) AS positive_reviews
      FROM w GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY negative_reviews DESC, word) AS INTEGER) AS position, word, negative_reviews, positive_reviews
FROM c WHERE negative_reviews > 0 ORDER BY position LIMIT 50
"""


@star_job
def shared_review_ids(star: Star) -> DataFrame:
    """Review ids attached to two or more orders: orders, distinct rows, distinct scores."""
    rows = star.raw.order_reviews.distinct()
    t = rows.groupBy("review_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("review_score").alias("distinct_scores"))
    return t.where(F.col("orders") >= 2)


SHARED_REVIEW_IDS_SQL = """
SELECT review_id, count(DISTINCT order_id) AS orders, count(*) AS row_count, count(DISTINCT review_score) AS distinct_scores
FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1 HAVING count(DISTINCT order_id) >= 2
"""


@star_job
def repeated_comment_texts(star: Star) -> DataFrame:
    """Normalised comment texts found in two or more review rows, to spot templates and spam."""
    text = F.lower(squash_spaces("review_comment_message"))
    t = distinct_reviews(star).select(text.alias("comment_text"), "order_id", "review_score")
    per_text = t.where(F.col("comment_text").isNotNull()).groupBy("comment_text").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("order_id").alias("orders"),
        F.avg("review_score").alias("average_score"))
    return per_text.where(F.col("reviews") >= 2)


REPEATED_COMMENT_TEXTS_SQL = CTES + r"""
, t AS (SELECT nullif(lower(regexp_replace(regexp_replace(review_comment_message, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS comment_text,
               order_id, review_score FROM revs)
SELECT comment_text, count(*) AS reviews, count(DISTINCT order_id) AS orders, avg(review_score) AS average_score
FROM t WHERE comment_text IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


@star_job
def positive_reviews_by_score(star: Star, threshold: int = 4) -> DataFrame:
    """Positive-review rate grouped by score, where the measure's own score filter replaces
    the grouping: the positive rows are counted over the whole table in every row."""
    r = star.f_reviews
    per_score = r.groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"))
    positive = r.agg(F.count(F.when(F.col("review_score") >= threshold, F.lit(1)))
                     .alias("positive_rows"))
    return per_score.crossJoin(positive).select(
        "review_score", "reviews", "positive_rows",
        safe_divide("positive_rows", "reviews", 0.0).alias("positive_rate"))


POSITIVE_REVIEWS_BY_SCORE_SQL = CTES + """
SELECT review_score, count(*) AS reviews, (SELECT count(*) FROM revs WHERE review_score >= 4) AS positive_rows,
       (SELECT count(*) FROM revs WHERE review_score >= 4) / count(*) AS positive_rate
FROM revs GROUP BY 1
"""


@star_job
def review_response_by_delivery_band(star: Star) -> DataFrame:
    """How fast buyers answer the review survey per band of delivery time: review rows of
    current orders, answered rows, mean hours to answer and mean score per band."""
    lag = hours_between("review_creation_date", "review_answer_timestamp")
    rows = distinct_reviews(star).select(
        "order_id", "review_score",
        F.when(F.col("review_answer_timestamp") >= F.col("review_creation_date"), lag)
        .alias("lag"))
    banded = rows.join(star.f_orders.select("order_id", delivery_band().alias("band")),
                       "order_id")
    return banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("lag").alias("answered"),
        F.avg("lag").alias("average_hours"),
        F.avg("review_score").alias("average_score"))


REVIEW_RESPONSE_BY_DELIVERY_BAND_SQL = CTES + """
, o AS (SELECT order_id, CASE WHEN delivery_days IS NULL THEN 'undelivered' WHEN delivery_days <= 7 THEN '0-7'
                              WHEN delivery_days <= 14 THEN '8-14' WHEN delivery_days <= 21 THEN '15-21'
                              WHEN delivery_days <= 30 THEN '22-30' ELSE '31+' END AS band FROM cur),
r AS (SELECT order_id, review_score,
             CASE WHEN review_answer_timestamp >= review_creation_date
                  THEN (epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0 END AS lag FROM revs)
SELECT o.band, count(*) AS reviews, count(lag) AS answered, avg(lag) AS average_hours, avg(review_score) AS average_score
FROM r JOIN o USING (order_id) GROUP BY 1
"""


@star_job
def seller_review_trend(star: Star) -> DataFrame:
    """Each seller's average score per month of reviews, and its change on the seller's last month
    that has any. A review counts once for each seller of its order."""
    sellers = star.f_items.where("seller_id IS NOT NULL").select("order_id", "seller_id").distinct()
    scores = star.f_reviews.where("review_score IS NOT NULL").groupBy("order_id", year_month("created_date").alias("year_month")) \
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score_sum"))
    months = scores.join(sellers, "order_id").groupBy("seller_id", "year_month").agg(
        F.sum("reviews").alias("reviews"), (F.sum("score_sum") / F.sum("reviews")).alias("average_review"))
    earlier = F.lag("average_review").over(Window.partitionBy("seller_id").orderBy("year_month"))
    return months.withColumn("previous_average", earlier) \
        .withColumn("change", F.col("average_review") - F.col("previous_average"))


SELLER_REVIEW_TREND_SQL = CTES + """
, m AS (SELECT s.seller_id, strftime(r.review_creation_date, '%Y-%m') AS year_month, count(*) AS reviews, avg(r.review_score) AS average_review
        FROM (SELECT DISTINCT order_id, seller_id FROM lines WHERE seller_id IS NOT NULL) s JOIN revs r USING (order_id)
        WHERE r.review_score IS NOT NULL GROUP BY 1, 2)
SELECT *, lag(average_review) OVER w AS previous_average, average_review - lag(average_review) OVER w AS change
FROM m WINDOW w AS (PARTITION BY seller_id ORDER BY year_month)
"""
