"""Language-model enrichment: tagging posts and summarising tag digests.

Calls run in ``mapInPandas`` tasks, one client per task, one call per row; the partition count
bounds how many calls run at once. Replies are written once to storage before anything else uses
them, so retries or re-evaluation of later steps never repeat a call. The client is pluggable:
anything with ``complete(messages, temperature, response_format) -> str``.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sift.functions.tags import MAX_VALID_TAGS

TAG_TEMPERATURE = 0.3
SUMMARY_TEMPERATURE = 0.6
# The reply format requested from the model: an object with 1 to 17 lower-case tags.
TAG_REPLY_SCHEMA = {
    "type": "object",
    "properties": {
        "tags": {
            "type": "array",
            "items": {"type": "string", "pattern": "^[a-z0-9 @#$_]+$"},
            "minItems": 1,
            "maxItems": MAX_VALID_TAGS,
        }
    },
    "required": ["tags"],
}
TAG_INSTRUCTIONS = (
    "You label short social media posts with tags. Reply with a JSON object {\"tags\": [...]}. "
    "Use lower case. Keep hashtags with '#', handles with '@' and ticker symbols with '$'; amounts "
    "such as $5K are not tickers. Add plain names of projects, products or people the post is about. "
    "Prefer tags from the existing list when they fit, never use a banned tag, and give at most 17."
)
#: Worked examples that every tag request shows the model: post text and expected tags.
TAG_EXAMPLES = (
    ("Harbor nodes are back after the 3.2 patch, thanks @ferrywatch #uptime", ["#uptime", "@ferrywatch", "harbor"]),
    ("Moved $5K from $kelp into savings today", ["$kelp", "savings"]),
    ("good morning everyone, coffee first", ["coffee"]),
)
SUMMARY_INSTRUCTIONS = (
    "You read recent posts that share one tag and write a short neutral summary (two or three "
    "sentences) of what they are about. Do not invent facts that the posts do not contain."
)


class OpenAICompatibleClient:
    """A minimal chat-completions client for an OpenAI-compatible HTTP endpoint."""

    def __init__(self, base_url: str, model: str, api_key: str | None = None, timeout: float = 60.0):
        self.base_url = base_url.rstrip("/")
        self.model = model
        self.api_key = api_key
        self.timeout = timeout

    def complete(self, messages, temperature: float, response_format=None) -> str:
        body = {"model": self.model, "messages": messages, "temperature": temperature}
        if response_format is not None:
            body["response_format"] = {"type": "json_schema", "json_schema": {"name": "reply", "schema": response_format}}
        req = urllib.request.Request(
            f"{self.base_url}/chat/completions",
            data=json.dumps(body).encode(),
            headers={"Content-Type": "application/json", **({"Authorization": f"Bearer {self.api_key}"} if self.api_key else {})},
        )
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            payload = json.loads(resp.read())
        return payload["choices"][0]["message"]["content"]


def tag_messages(content: str, existing=(), banned=()) -> list[dict]:
    context = ""
    if existing:
        context += "Existing tags: " + ", ".join(existing) + "\n"
    if banned:
        context += "Banned tags: " + ", ".join(banned) + "\n"
    examples = []
    for text, tags in TAG_EXAMPLES:
        examples.append({"role": "user", "content": f"Post:\n{text}"})
        examples.append({"role": "assistant", "content": json.dumps({"tags": tags})})
    return [
        {"role": "system", "content": TAG_INSTRUCTIONS},
        *examples,
        {"role": "user", "content": f"{context}Post:\n{content}"},
    ]


def summary_messages(tag: str, text: str) -> list[dict]:
    return [
        {"role": "system", "content": SUMMARY_INSTRUCTIONS},
        {"role": "user", "content": f"Tag: {tag}\nPosts:\n{text}"},
    ]


def _call_rows(
    rows: DataFrame, client_factory: Callable[[], object], build, temperature: float, schema, out_schema: str
) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                key, messages = build(rec)
                stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    out.append((key, client.complete(messages, temperature, schema), "ok", stamp))
                except Exception as exc:  # a failed call is recorded, not raised
                    out.append((key, None, type(exc).__name__, stamp))
            yield pd.DataFrame(out, columns=["key", "reply", "status", "replied_at"])

    return rows.mapInPandas(run, out_schema)


def tag_posts(
    posts: DataFrame,
    client_factory: Callable[[], object],
    out_path: str,
    model: str,
    existing=(),
    banned=(),
    concurrency: int = 8,
) -> DataFrame:
    """One model call per post with NULL tags; raw replies are stored at ``out_path`` and
    returned as ``(post_id, model, status, reply, replied_at)``."""
    existing, banned = list(existing), list(banned)
    todo = posts.filter(F.col("tags").isNull()).select("id", "content").repartition(concurrency)

    def build(r):
        return r["id"], tag_messages(r["content"], existing, banned)

    calls = _call_rows(
        todo, client_factory, build, TAG_TEMPERATURE, TAG_REPLY_SCHEMA,
        "key long, reply string, status string, replied_at timestamp_ntz",
    )
    stored = calls.select(
        F.col("key").alias("post_id"), F.lit(model).alias("model"), "status", "reply", "replied_at"
    )
    stored.write.mode("errorifexists").parquet(out_path)
    return posts.sparkSession.read.parquet(out_path)


def summarize_tags(
    lines: DataFrame, client_factory: Callable[[], object], out_path: str, concurrency: int = 8
) -> DataFrame:
    """One model call per digest tag over its formatted lines; a failed call gives ''. Summaries
    are trimmed of edge white space, stored at ``out_path`` and returned as (tag, summary)."""
    todo = lines.select("tag", "text").repartition(concurrency)

    def build(r):
        return r["tag"], summary_messages(r["tag"], r["text"])

    calls = _call_rows(
        todo, client_factory, build, SUMMARY_TEMPERATURE, None,
        "key string, reply string, status string, replied_at timestamp_ntz",
    )
    trimmed = F.regexp_replace(F.coalesce(F.col("reply"), F.lit("")), r"^\s+|\s+$", "")
    stored = calls.select(F.col("key").alias("tag"), trimmed.alias("summary"), "status")
    stored.write.mode("errorifexists").parquet(out_path)
    return lines.sparkSession.read.parquet(out_path)
