"""Streams of posts and post updates into the posts snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sift.operators import tagging as tg
from sift.operators.merge import TablePolicy, insert_if_absent, update_by_key
from sift.operators.tables import create_table, rewrite_touched, write_table
from sift.sources import snapshots
from sift.streaming.runner import run_file_stream


def upsert_stream(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint: str,
    conform,
    policy: TablePolicy,
    **trigger,
):
    """Applies ``policy`` to the snapshot table once per micro-batch of conformed rows."""
    schema = spark.read.parquet(source_dir).schema

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_table(conform(batch), table_root, policy, version=batch_id + 1)

    return run_file_stream(spark, source_dir, schema, apply, checkpoint, **trigger)


def tag_stream(
    spark: SparkSession,
    source_dir: str,
    replies: DataFrame,
    table_root: str,
    checkpoint: str,
    now,
    hours: float = 24,
    on_commit=None,
    **trigger,
):
    """Stores new posts and tags every untagged post on each trigger.

    Per micro-batch: insert posts whose id is not stored (the first arrival wins), give each
    untagged post the tags of its latest ok reply (others stay NULL and are retried on later
    triggers), strip handles from recent retweets and write version ``batch_id + 1``, of which only the
    buckets with new or changed posts are written. Then ``on_commit(snapshot, batch_id)`` runs, e.g. to refresh a ranking.
    """
    schema = spark.read.parquet(source_dir).schema
    if snapshots.latest_version(spark, table_root) is None:
        create_table(spark.createDataFrame([], schema).select(*tg.POST_COLUMNS), table_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        current = snapshots.latest_version(spark, table_root)
        if current is not None and current < version:
            stored = snapshots.read_latest(spark, table_root)
            arrivals = batch.select(*tg.POST_COLUMNS).withColumn("_arrival", F.monotonically_increasing_id())

            def new_tags(posts: DataFrame) -> DataFrame:
                waiting = posts.filter(F.col("tags").isNull()).select("id", "tags")
                tagged = tg.tag_backlog(waiting, tg.latest_reply_tags(tg.replies_to(replies, waiting)))
                return tagged.filter(F.col("tags").isNotNull())

            def change(posts: DataFrame) -> DataFrame:
                merged = insert_if_absent(posts, arrivals, ["id"], "_arrival")
                tagged = update_by_key(merged, new_tags(merged).withColumn("_order", F.lit(0)), ["id"], ["tags"], "_order")
                return tg.strip_retweet_handles(tagged, now, hours)

            touched = arrivals.select("id").union(new_tags(stored).select("id")).union(tg.with_retweet_handle(stored, now, hours).select("id"))
            rewrite_touched(touched, table_root, ["id"], change, version)
        if on_commit is not None:
            on_commit(snapshots.read_latest(spark, table_root), batch_id)

    return run_file_stream(spark, source_dir, schema, apply, checkpoint, **trigger)


def ranking_refresher(ranking_root: str, rank):
    """An ``on_commit`` callback writing ``rank(snapshot)`` as ranking version ``batch_id + 1``;
    readers take the newest complete version, so each refresh replaces the ranking atomically."""

    def refresh(snapshot: DataFrame, batch_id: int) -> None:
        snapshots.write_version(rank(snapshot), ranking_root, batch_id + 1)

    return refresh
