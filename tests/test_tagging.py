import datetime as dt

import pytest
from pyspark.sql import functions as F

from sift.functions import tags as tagfn
from sift.operators import tagging as tg
from sift.plans import tagging as plans

ANCHOR = dt.datetime(2024, 1, 31)
POST_SCHEMA = "id long, content string, created_at timestamp_ntz, author string, tags array<string>, loaded_at timestamp_ntz, lang string"


def at(hours_before):
    return None if hours_before is None else ANCHOR - dt.timedelta(hours=hours_before)


@pytest.fixture()
def posts(spark):
    rows = [
        (1, "same", at(24), "u1", ["#a", "plain"]),
        (2, "other", at(48), "u1", ["#a"]),
        (3, "old", at(120), "u2", ["#a"]),
        (4, "edge", at(240), "u3", ["$b"]),
        (5, "now", at(0), "u3", ["$b"]),
        (6, "anon", at(24), None, ["x@y"]),
        (7, "same", at(36), "u2", ["plain"]),
        (8, "todo", at(1), "u4", None),
        (9, "undated", None, "u4", None),
        (10, "empty", at(2), "u4", []),
    ]
    return spark.createDataFrame([r + (None, "en") for r in rows], POST_SCHEMA)


def test_backlog_puts_undated_first(posts):
    got = [(r["rank"], r["id"]) for r in tg.untagged_backlog(posts, 300).collect()]
    assert sorted(got) == [(1, 9), (2, 8)]


def test_trending_scores(posts):
    got = {r["tag"]: (r["pos"], round(r["score"], 6), r["users"]) for r in tg.trending_tags(posts, ANCHOR).collect()}
    # '#a': (3 + 2) / 0.64 over two rows of u1, minus 1 / 0.8 for u2, minus 10 per author.
    assert got == {"x@y": (1, 3.75, 0), "#a": (2, -13.4375, 2), "$b": (3, -17.5, 1)}


def test_vocabulary(posts):
    assert sorted(r["tag"] for r in tg.tag_vocabulary(posts).collect()) == ["#a", "$b", "plain", "x@y"]
    assert tg.tag_vocabulary_array(posts).first()["unique_tags"] == ["#a", "$b", "plain", "x@y"]


def test_vocabulary_array_of_nothing_is_empty(spark):
    empty = spark.createDataFrame([], POST_SCHEMA)
    assert tg.tag_vocabulary_array(empty).first()["unique_tags"] == []


def test_niche_digest_keeps_newest_copy(posts):
    rows = tg.niche_tag_digest(posts, ANCHOR).collect()
    assert [(r["tag"], r["posts"], r["users"]) for r in rows] == [("plain", ["same"], ["u1"])]
    lines = tg.digest_lines(tg.niche_tag_digest(posts, ANCHOR)).first()
    assert lines["lines"] == 1 and lines["text"] == "- [2024-01-30 00:00:00] u1: same\n"


def test_strip_and_count_retweets(spark):
    now = ANCHOR
    rows = [
        (1, "RT @Bob: hi", at(24), ["@bob", "x", "@bob"], ["x"]),
        (2, "RT @Bob: hi", at(0), ["@Bob"], ["@Bob"]),
        (3, "RT @bob: hi", at(1), None, None),
        (4, "RT @bob: hi", at(1), ["@bob"], []),
        (5, "RT @bob: hi", at(25), ["@bob"], ["@bob"]),
        (6, "RT @bob:hi", at(1), ["@bob"], ["@bob"]),
        (7, "rt @bob: hi", at(1), ["@bob", None], ["@bob", None]),
    ]
    df = spark.createDataFrame([(i, c, t, "a", tags, None, None) for i, c, t, tags, _ in rows], POST_SCHEMA)
    out = {r["id"]: r["tags"] for r in tg.strip_retweet_handles(df, now).collect()}
    assert out == {i: want for i, _, _, _, want in rows}
    twice = {r["id"]: r["tags"] for r in tg.strip_retweet_handles(tg.strip_retweet_handles(df, now), now).collect()}
    assert twice == out
    assert tg.count_retweets(df, now).first()["removed"] == 4


def test_reply_parsing(spark):
    eighteen = '{"tags": [' + ", ".join(f'"t{i}"' for i in range(18)) + "]}"
    rows = [
        (1, "ok", '{"tags": ["b", "a", "b"]}', "ok", ["a", "b"], True),
        (2, "ok", '{"tags": ["Up"]}', "ok", ["Up"], False),
        (3, "ok", eighteen, "ok", sorted(f"t{i}" for i in range(18)), False),
        (4, "ok", "{}", "ok", [], False),
        (5, "ok", '{"tags": [', "bad_json", None, False),
        (6, "ok", "[1]", "bad_shape", None, False),
        (7, "ok", '{"tags": null}', "bad_shape", None, False),
        (8, "ok", '{"tags": "ab"}', "bad_shape", None, False),
        (9, "ok", '{"tags": ["a", 1]}', "bad_shape", None, False),
        (10, "timeout", None, "call_failed", None, False),
        (11, "ok", '```json\n{"tags": ["a"]}\n```', "bad_json", None, False),
        (12, "ok", '{"tags": ["a\\n"]}', "ok", ["a\n"], False),
        (13, "ok", '{\n  "tags": ["#x", "y z"],\n  "why": "made up"\n}', "ok", ["#x", "y z"], True),
    ]
    df = spark.createDataFrame(
        [(i, 100 + i, "m", 1, s, r, dt.datetime(2024, 1, 1)) for i, s, r, *_ in rows] * 2,
        "reply_id long, post_id long, model string, attempt int, status string, reply string, replied_at timestamp_ntz",
    )
    got = {r["reply_id"]: (r["status"], r["tags"], r["valid"]) for r in tg.parse_tag_replies(df).collect()}
    assert got == {i: (st, tags, valid) for i, _, _, st, tags, valid in rows}


def test_latest_reply_prefers_ok(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, 7, "ok", '{"tags": ["old"]}', t),
        (2, 7, "ok", '{"tags": ["new"]}', t + dt.timedelta(hours=1)),
        (3, 7, "timeout", None, t + dt.timedelta(hours=2)),
        (4, 8, "timeout", None, t),
        (5, 8, "refused", None, t),
    ]
    df = spark.createDataFrame(
        [(a, b, "m", 1, c, d, e) for a, b, c, d, e in rows],
        "reply_id long, post_id long, model string, attempt int, status string, reply string, replied_at timestamp_ntz",
    )
    got = {r["post_id"]: (r["reply_id"], r["status"], r["tags"]) for r in tg.latest_reply_tags(df).collect()}
    assert got == {7: (2, "ok", ["new"]), 8: (5, "call_failed", None)}


def test_extract_tags_rules(spark):
    df = spark.createDataFrame([(1, "Buy $ABC at $5K #Moon @Bob"), (2, "x@y and $1 only"), (3, "nothing")], "id long, content string")
    got = {r["id"]: r["tags"] for r in tg.extract_post_tags(df).collect()}
    assert got == {1: ["#moon", "$abc", "@bob"], 2: ["@y"], 3: []}


def test_tag_list_text(spark):
    df = spark.createDataFrame(
        [(1, "['#a', \"@b\"]"), (2, "[]"), (3, None), (4, "{a,b}"), (5, " [ 'x' ,'y' ] "), (6, "['a', 1]")], "seq long, t string"
    )
    got = {r["seq"]: (r["tags"], r["ok"]) for r in df.select("seq", tagfn.parse_tag_list(F.col("t")).alias("tags"), tagfn.tag_list_ok("t").alias("ok")).collect()}
    assert got == {1: (["#a", "@b"], True), 2: ([], True), 3: (None, True), 4: (None, False), 5: (["x", "y"], True), 6: (None, False)}


def test_normalize_rules(spark):
    posts = spark.createDataFrame(
        [(1, ["#Moon", "spam", "keep", None]), (2, None), (3, ["spam"]), (4, [])], "id long, tags array<string>"
    )
    rules = spark.createDataFrame(
        [(1, " #moon", "alias", "#luna", 1), (2, "SPAM", "ban", None, 1), (3, "#MOON", "alias", "#mond", 2)],
        "rule_id long, tag string, action string, target string, version int",
    )
    got = {r["id"]: r["tags"] for r in tg.normalize_tags(posts, rules).collect()}
    assert got == {1: ["#mond", "keep"], 2: None, 3: [], 4: []}


def test_trending_pushes_time_filter(spark, tables):
    plan = plans.trending_tags_job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_tagging_run_updates_only_backlog(spark, tables, scratch):
    posts = plans.posts_table(spark, tables)
    replies = spark.read.parquet(f"{tables}/model_replies.parquet")
    out, csv_path = plans.run_tagging(spark, posts, replies, scratch)
    backlog = {r["id"] for r in tg.untagged_backlog(posts, 300).collect()}
    before = {r["id"]: r["tags"] for r in tg.strip_retweet_handles(posts, plans.RUN_NOW).collect()}
    after = {r["id"]: r["tags"] for r in out.collect()}
    assert set(after) == set(before)
    changed = {i for i in after if after[i] != before[i]}
    assert changed <= backlog and changed
    from sift.operators.export import read_tagged_csv

    exported = read_tagged_csv(spark, csv_path).collect()
    assert {int(r["id"]) for r in exported} == backlog
    assert all(r["tags"] == "" or r["tags"].startswith("[") for r in exported)


def test_reply_must_be_one_json_document(spark):
    # Replies made up for the test.
    good = '{"tags": ["#a"]}'
    rows = [(good, "ok"), (good + " \n\t", "ok"), (good + " and some prose", "bad_json"), (good + good, "bad_json"), (f"{good}, {good}", "bad_json"), (good + "] x", "bad_json"), (f"```json\n{good}\n```", "bad_json"), ("", "bad_json"), ("[1]", "bad_shape")]
    df = spark.createDataFrame(rows, "reply string, want string").withColumn("status", F.lit("ok"))
    assert [(r.got, r.reply) for r in df.withColumn("got", tagfn.reply_status("status", "reply")).collect() if r.got != r.want] == []
