"""Model-backed jobs: tagging the backlog and summarising niche-tag digests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sift.functions.tags import tag_form
from sift.operators import enrich
from sift.operators import tagging as tg
from sift.plans.tagging import DIGEST_HOURS, DIGEST_USERS, RANK_ANCHOR, TOP_K


#: Stored tags, and banned ones, that a request lists, most used first; a prompt has room for so many.
PROMPT_TAGS = 200


def tag_posts_run(posts: DataFrame, rules: DataFrame, client_factory, out_dir: str, model: str) -> DataFrame:
    """Calls the model once per untagged post and stores the raw replies under ``out_dir``.

    Each request shows the most used stored tags and the banned tags that posts use most, then others by
    name. Bans that find no room still apply when tags are cleaned up (``normalize_tags``).
    """
    used = tg.explode_tags(posts).where("tag is not null").groupBy("tag").count().orderBy(F.desc("count"), "tag")
    existing = [r["tag"] for r in used.limit(PROMPT_TAGS).collect()]
    forms = used.groupBy(tag_form("tag").alias("rule_key")).agg(F.sum("count").alias("count"))
    bans = tg.winning_rules(rules).where("rule.action = 'ban'").join(forms, "rule_key", "left")
    banned = [r["rule_key"] for r in bans.orderBy(F.desc_nulls_last("count"), "rule_key").limit(PROMPT_TAGS).collect()]
    return enrich.tag_posts(posts, client_factory, f"{out_dir}/replies", model, existing, banned)


def niche_digest_summaries(posts: DataFrame, client_factory, out_dir: str) -> DataFrame:
    """Niche tag digest, its formatted lines and one trimmed summary per tag."""
    digest = tg.niche_tag_digest(posts, RANK_ANCHOR, DIGEST_HOURS, DIGEST_USERS, TOP_K)
    lines = tg.digest_lines(digest)
    summaries = enrich.summarize_tags(lines, client_factory, f"{out_dir}/summaries")
    return lines.join(summaries, "tag", "left").select("tag", "lines", "summary", "status")
