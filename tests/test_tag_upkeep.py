"""Tagging the whole store anew, and proposing alias rules."""

import random

from sift.operators import tagging as tg
from sift.plans import tagging

RULES = "rule_id long, tag string, action string, target string, version int"


def rules(spark, *rows):
    return spark.createDataFrame(list(rows), RULES)


def test_posts_are_tagged_anew(spark):
    posts = spark.createDataFrame(
        [
            (1, "RT @Bob: buy $ABC", ["Moon", "@bob"]),
            (2, "see #Moon", None),          # model tags and those of its text
            (3, "see #moon", None),          # neither stored nor model tags
            (4, "nothing here", []),         # an empty list is not missing
            (5, "ask @Bob", ["SPAM", None, "btc", "@bob"]),
        ],
        "id long, content string, tags array<string>",
    )
    latest = spark.createDataFrame([(2, "ok", ["Up"]), (3, "bad_json", None), (99, "ok", ["x"])], "post_id long, status string, tags array<string>")
    banned = rules(spark, (1, "spam", "ban", None, 1), (2, " BTC ", "alias", "$btc", 1))
    got = {r["id"]: r["tags"] for r in tg.retag_posts(posts, latest, banned).collect()}
    assert got == {1: ["$abc", "moon"], 2: ["#moon", "up"], 3: None, 4: [], 5: ["$btc", "@bob"]}


def test_retagged_table_keeps_every_post(spark, odd_tables):
    posts = spark.read.parquet(f"{odd_tables}/posts.parquet")
    out = tagging.retag_all_posts_job(spark, odd_tables)
    assert out.columns == posts.columns
    assert out.drop("tags").exceptAll(posts.drop("tags")).isEmpty() and out.count() == posts.count()


def edits(a, b):
    """0 for equal texts, 1 if one inserted, deleted or replaced character makes them equal, else None."""
    if a == b:
        return 0
    a, b = sorted((a, b), key=len)
    cut = {b[:i] + b[i + 1 :] for i in range(len(b))}
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else None
    return 1 if a in cut else None


def expected_aliases(stored, covered):
    use = {}
    for tags in stored:
        for tag in {t for t in tags or [] if t is not None}:
            use[tag] = use.get(tag, 0) + 1
    use = {t: n for t, n in use.items() if t.lower() not in covered}
    found = []
    for tag, n in use.items():
        better = []
        for other, m in use.items():
            forms = [t.strip().lower() for t in (tag, other)]
            e = edits(*forms)
            long_and_plain = all(len(f) >= 5 and f[0] not in "@$" for f in forms)
            if (-m, other.encode()) < (-n, tag.encode()) and (e == 0 or (e == 1 and long_and_plain)):
                better.append((e, -m, other.encode()))
        if better:
            e, m, other = min(better)
            found.append((tag, other.decode(), e, n, -m))
    return sorted(found)


def test_aliases_equal_comparing_all_tags(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("aB😀") for _ in range(rng.randint(3, 6))) for _ in range(400)]
    pool = [*words, "@aaaaa", "@aaaab", "$aaaaa", "", " aaaaa ", "aaaaa"]
    stored = [rng.choices([*pool, None], k=rng.randint(0, 4)) for _ in range(800)] + [None]
    posts = spark.createDataFrame(list(enumerate(stored)), "id long, tags array<string>")
    got = tg.propose_tag_aliases(posts, rules(spark, (1, " BBBBB", "ban", None, 1), (2, pool[0], "ban", None, 1)))
    want = expected_aliases(stored, {"bbbbb", pool[0].lower()})
    assert len(want) > 50 and sorted(tuple(r) for r in got.collect()) == want


def test_aliases_of_stored_posts(spark, odd_tables):
    posts = [r["tags"] for r in spark.read.parquet(f"{odd_tables}/posts.parquet").select("tags").collect()]
    covered = {r["tag"].strip().lower() for r in spark.read.parquet(f"{odd_tables}/tag_rules.parquet").collect()}
    assert sorted(tuple(r) for r in tagging.propose_tag_aliases_job(spark, odd_tables).collect()) == expected_aliases(posts, covered)
