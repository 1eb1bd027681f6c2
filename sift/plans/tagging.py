"""Tagging-service jobs over the ``posts`` and ``model_replies`` tables.

The service selects the newest untagged posts, tags them from the model's replies, writes the
tags back by id, strips retweeted handles from recent retweets, and ranks trending and niche tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sift.operators import tagging as tg
from sift.operators.export import export_tagged_csv, read_tagged_csv
from sift.operators.merge import TablePolicy
from sift.session import work_dir
from sift.sources import snapshots
from sift.sources.tables import read_table

# Service parameters: ranking anchor, clean-up "now", batch size and windows (hours).
RANK_ANCHOR = "2024-11-15 01:00:00"
TREND_START, TREND_HOURS = "2024-11-14 02:00:00", 24
RUN_NOW = "2024-11-15 13:00:00"
BACKLOG_SIZE = 300
TRENDING_HOURS = 240
TRENDING_MAX_USERS = 10
TOP_K = 20
DIGEST_HOURS = 72
DIGEST_USERS = (2, 4)
RETWEET_HOURS = 24

# The posts table is written by id and only its tags change during a tagging run.
POSTS_POLICY = TablePolicy(kind="update", keys=("id",), update=("tags",), order_by="_order")


def posts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def trending_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.trending_tags(
        posts_table(spark, tables_dir), RANK_ANCHOR, TRENDING_HOURS, TRENDING_MAX_USERS, TOP_K
    )


def tag_trend_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly scores over the day before the ranking anchor, for every tag that was in the ranking once."""
    return tg.tag_trend_series(posts_table(spark, tables_dir), TREND_START, TREND_HOURS, TRENDING_HOURS, TRENDING_MAX_USERS, TOP_K)


def untagged_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.untagged_backlog(posts_table(spark, tables_dir), BACKLOG_SIZE)


def strip_retweet_handles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = posts_table(spark, tables_dir)
    return tg.strip_retweet_handles(posts, RUN_NOW, RETWEET_HOURS).select(*tg.POST_COLUMNS)


def count_retweets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.count_retweets(posts_table(spark, tables_dir), RUN_NOW, RETWEET_HOURS)


def tag_vocabulary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.tag_vocabulary(posts_table(spark, tables_dir))


def tag_vocabulary_array_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.tag_vocabulary_array(posts_table(spark, tables_dir))


def niche_tag_digest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.niche_tag_digest(
        posts_table(spark, tables_dir), RANK_ANCHOR, DIGEST_HOURS, DIGEST_USERS, TOP_K
    )


def digest_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.digest_lines(niche_tag_digest_job(spark, tables_dir))


def extract_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.extract_post_tags(posts_table(spark, tables_dir))


def normalize_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.normalize_tags(
        posts_table(spark, tables_dir), read_table(spark, tables_dir, "tag_rules")
    )


def parse_tag_replies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    replies = read_table(spark, tables_dir, "model_replies")
    return tg.parse_tag_replies(replies).drop("replied_at")


def latest_reply_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.latest_reply_tags(read_table(spark, tables_dir, "model_replies"))


def run_tagging(
    spark: SparkSession,
    posts: DataFrame,
    replies: DataFrame,
    out_dir: str,
    now=RUN_NOW,
    n: int | None = BACKLOG_SIZE,
    version: int = 1,
) -> tuple[DataFrame, str]:
    """One tagging run; returns the new posts snapshot and the folder of the exported CSV batch.

    Steps: select at most ``n`` newest untagged posts; tag them from the latest ok replies; write
    the tagged batch once (so later steps never repeat the tagging); export it as CSV; update
    posts by id (never inserting); strip handles from recent retweets; write the new snapshot.
    """
    backlog = tg.untagged_backlog(posts, n, with_rank=False).select(*tg.POST_COLUMNS)
    tagged = tg.tag_backlog(backlog, tg.latest_reply_tags(tg.replies_to(replies, backlog)))
    batch_path = f"{out_dir}/batch"
    tagged.write.mode("errorifexists").parquet(batch_path)
    batch = spark.read.parquet(batch_path)
    csv_path = export_tagged_csv(batch, f"{out_dir}/batch_csv")
    updated = POSTS_POLICY.apply(posts, batch.withColumn("_order", F.lit(0)))
    cleaned = tg.strip_retweet_handles(updated, now, RETWEET_HOURS).select(*tg.POST_COLUMNS)
    root = f"{out_dir}/posts"
    snapshots.write_version(cleaned, root, version)
    return snapshots.read_latest(spark, root), csv_path


def label_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = posts_table(spark, tables_dir)
    replies = read_table(spark, tables_dir, "model_replies")
    out, _ = run_tagging(spark, posts, replies, work_dir(spark, "label_backlog"))
    return out


def export_tagged_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = posts_table(spark, tables_dir)
    replies = read_table(spark, tables_dir, "model_replies")
    _, csv_path = run_tagging(spark, posts, replies, work_dir(spark, "export_tagged_csv"))
    return read_tagged_csv(spark, csv_path)


def label_then_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = posts_table(spark, tables_dir)
    replies = read_table(spark, tables_dir, "model_replies")
    out, _ = run_tagging(spark, posts, replies, work_dir(spark, "label_then_rank"))
    return tg.trending_tags(out, RANK_ANCHOR, TRENDING_HOURS, TRENDING_MAX_USERS, TOP_K)


def retag_all_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All posts tagged anew, written as a new version of the posts table."""
    latest = latest_reply_tags_job(spark, tables_dir)
    root = f"{work_dir(spark, 'retag_all_posts')}/posts"
    snapshots.write_version(tg.retag_posts(posts_table(spark, tables_dir), latest, read_table(spark, tables_dir, "tag_rules")), root, 1)
    return snapshots.read_latest(spark, root)


def propose_tag_aliases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.propose_tag_aliases(posts_table(spark, tables_dir), read_table(spark, tables_dir, "tag_rules"))


# Reference SQL (DuckDB dialect over views named like the tables), used by the tests to check the
# Spark jobs above on whole tables.
TRENDING_TAGS_SQL = """
WITH e AS (
  SELECT author, tag,
         (epoch_us(created_at) - epoch_us(TIMESTAMP '2024-11-15 01:00:00')) / 3.6e9 AS t
  FROM (SELECT author, created_at, unnest(tags) AS tag FROM posts
        WHERE created_at >= TIMESTAMP '2024-11-05 01:00:00'
          AND created_at < TIMESTAMP '2024-11-15 01:00:00')
  WHERE tag IS NOT NULL AND regexp_matches(tag, '[$#@]')
), a AS (
  SELECT tag, author, sum(t / 24.0 + 4.0) / power(0.8, least(count(*), 3)) AS s
  FROM e GROUP BY tag, author
), g AS (
  SELECT tag, sum(s) - 10.0 * count(author) AS score, count(author) AS users
  FROM a GROUP BY tag HAVING count(author) <= 10
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, tag) AS pos, tag, score, users
FROM g ORDER BY round(score, 9) DESC, tag LIMIT 20
"""

UNTAGGED_BACKLOG_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS rank,
       id, content, created_at, author, tags
FROM posts WHERE tags IS NULL
ORDER BY created_at DESC NULLS FIRST, id LIMIT 300
"""

COUNT_RETWEETS_SQL = """
SELECT count(*) AS removed FROM posts
WHERE regexp_matches(content, '^RT @[A-Za-z0-9_]+: ')
  AND created_at >= TIMESTAMP '2024-11-14 13:00:00' AND created_at <= TIMESTAMP '2024-11-15 13:00:00'
"""

STRIP_RETWEET_HANDLES_SQL = """
SELECT id, content, created_at, author,
       CASE WHEN regexp_matches(content, '^RT @[A-Za-z0-9_]+: ')
             AND created_at >= TIMESTAMP '2024-11-14 13:00:00'
             AND created_at <= TIMESTAMP '2024-11-15 13:00:00' AND tags IS NOT NULL
            THEN list_filter(tags, lambda x: x IS NULL OR x <> '@' || lower(
                   regexp_extract(content, '^RT @([A-Za-z0-9_]+): ', 1)))
            ELSE tags END AS tags,
       loaded_at, lang
FROM posts
"""

TAG_VOCABULARY_SQL = """
SELECT DISTINCT tag FROM (SELECT unnest(tags) AS tag FROM posts) WHERE tag IS NOT NULL
"""

TAG_VOCABULARY_ARRAY_SQL = """
SELECT coalesce(list_sort(list(DISTINCT tag)), []::VARCHAR[]) AS unique_tags
FROM (SELECT unnest(tags) AS tag FROM posts) WHERE tag IS NOT NULL
"""

EXTRACT_TAGS_SQL = """
SELECT id, list_sort(list_distinct(regexp_extract_all(lower(content), '[#@][a-z0-9_]+|\\$[a-z][a-z0-9_]*')))
       AS tags
FROM posts
"""
