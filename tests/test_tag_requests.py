"""Requests to the tagging model, and the stream that applies its stored replies, on made-up posts."""

import datetime as dt
import json

from sift.operators import enrich
from sift.plans import enrichment
from sift.streaming.posts import ranking_refresher, tag_stream

POSTS = "id bigint, content string, created_at timestamp_ntz, author string, tags array<string>, loaded_at timestamp_ntz, lang string"
REPLIES = "reply_id bigint, post_id bigint, model string, attempt int, status string, reply string, replied_at timestamp_ntz"
NOON = dt.datetime(2024, 11, 1, 12)


def post(i, tags=None, content="text"):
    return (i, content, NOON, "someone", tags, NOON, "en")


def test_requests_show_examples_and_context(spark, scratch):
    # Defined here so that it travels to the tasks with the call.
    class EchoClient:
        """Returns the request itself, so that the test can read it from the stored reply."""

        def complete(self, messages, temperature, response_format=None):
            return json.dumps(messages)

    posts = spark.createDataFrame([post(1, ["kelp", "reef"]), post(2, ["kelp"]), post(3, content="new post")], POSTS)
    rules = spark.createDataFrame([(1, " Spam", "ban", None, 1), (2, "reef", "alias", "coral", 1)], "rule_id bigint, tag string, action string, target string, version int")
    (row,) = enrichment.tag_posts_run(posts, rules, EchoClient, scratch, "echo").collect()
    messages = json.loads(row.reply)
    assert row.post_id == 3 and len(messages) == 2 + 2 * len(enrich.TAG_EXAMPLES)
    assert messages[-1]["content"] == "Existing tags: kelp, reef\nBanned tags: spam\nPost:\nnew post"
    assert all("tags" in json.loads(m["content"]) for m in messages if m["role"] == "assistant")


def test_requests_list_the_most_used_bans(spark, scratch, monkeypatch):
    class EchoClient:
        def complete(self, messages, temperature, response_format=None):
            return json.dumps(messages)

    monkeypatch.setattr(enrichment, "PROMPT_TAGS", 2)
    posts = spark.createDataFrame([post(1, ["Promo", "kelp"]), post(2, ["kelp", "promo"]), post(3)], POSTS)
    rules = [(i, tag, "ban", None, 1) for i, tag in enumerate(["ads", "bets", "promo", "spam"])]
    rules = spark.createDataFrame(rules, "rule_id bigint, tag string, action string, target string, version int")
    (row,) = enrichment.tag_posts_run(posts, rules, EchoClient, scratch, "echo").collect()
    assert "Banned tags: promo, ads\n" in json.loads(row.reply)[-1]["content"]
