"""Post tagging: backlog selection, retweet clean-up, tag rankings, digests and model replies.

All operators are lazy DataFrame plans with no Python workers. Time windows compare the raw
``created_at`` column with literals so the bounds reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sift.functions import tags as tagfn
from sift.functions.timefn import hours_since, lookback, ntz, to_datetime
from sift.session import checkpoint_root

POST_COLUMNS = ["id", "content", "created_at", "author", "tags", "loaded_at", "lang"]
# Per (tag, author) boost of the trending score for 1, 2, or 3+ rows: sum(w) / 0.8 ** rows.
TRENDING_BOOST_BASE = 0.8
TRENDING_BOOST_CAP = 3
TRENDING_USER_PENALTY = 10.0
# Digest weights: linear before the last day, then a steep exponential towards the anchor.
DIGEST_RECENT_HOURS = -24.0
DIGEST_GROWTH = 1.0695
# Doubles are compared at this many decimals when ranking, so summation order cannot swap ties.
RANK_DECIMALS = 9


def untagged_backlog(posts: DataFrame, n: int | None = 300, with_rank: bool = True) -> DataFrame:
    """Posts whose tags are NULL, newest first (NULL times first), then by id; at most ``n``.

    With a limit this plans as a top-k (``TakeOrderedAndProject``), so no full sort happens.
    """
    order = [F.col("created_at").desc_nulls_first(), F.col("id").asc()]
    backlog = posts.filter(F.col("tags").isNull())
    if n is None:
        return backlog
    top = backlog.orderBy(*order).limit(n)
    if not with_rank:
        return top
    # The window runs over at most n rows that the limit has already gathered.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", "id", "content", "created_at", "author", "tags")


def recent_retweet(content: Column, created_at: Column, now, hours: float = 24) -> Column:
    return tagfn.is_retweet(content) & lookback(created_at, now, hours, closed=True)


def strip_retweet_handles(posts: DataFrame, now, hours: float = 24) -> DataFrame:
    """Removes the retweeted handle from the tags of retweets in ``[now - hours, now]``.

    A projection over the table: no join and no shuffle; applying it twice changes nothing.
    """
    hit = recent_retweet(F.col("content"), F.col("created_at"), now, hours)
    handle = tagfn.retweet_handle(F.col("content"))
    stripped = F.when(hit & F.col("tags").isNotNull(), tagfn.remove_value(F.col("tags"), handle))
    return posts.withColumn("tags", F.coalesce(stripped, F.col("tags")))


def with_retweet_handle(posts: DataFrame, now, hours: float = 24) -> DataFrame:
    """The posts that ``strip_retweet_handles`` would change."""
    hit = recent_retweet(F.col("content"), F.col("created_at"), now, hours)
    return posts.filter(hit & (F.size(tagfn.remove_value(F.col("tags"), tagfn.retweet_handle(F.col("content")))) < F.size("tags")))


def count_retweets(posts: DataFrame, now, hours: float = 24) -> DataFrame:
    """One row: how many retweets fall in ``[now - hours, now]``, whatever their tags hold."""
    hit = recent_retweet(F.col("content"), F.col("created_at"), now, hours)
    return posts.filter(hit).agg(F.count(F.lit(1)).cast("bigint").alias("removed"))


def explode_tags(posts: DataFrame, keep_null_elements: bool = False, cols=()) -> DataFrame:
    """One row per tag element; NULL and empty arrays give none, repeats are kept."""
    out = posts.select(*cols, F.explode("tags").alias("tag"))
    return out if keep_null_elements else out.filter(F.col("tag").isNotNull())


def _top_k(scored: DataFrame, k: int) -> DataFrame:
    key = F.round(F.col("score"), RANK_DECIMALS)
    order = [key.desc(), F.col("tag").asc_nulls_last()]
    top = scored.orderBy(*order).limit(k)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def trending_tags(
    posts: DataFrame, anchor, hours: float = 240, max_users: int = 10, k: int = 20
) -> DataFrame:
    """Top ``k`` tags with a sigil by time-decayed, author-penalised score before ``anchor``.

    Weight ``w = t/24 + 4`` (t in hours before the anchor, negative); per (tag, author) the sum of
    ``w`` is boosted by 0.8 ** -min(rows, 3); per tag the boosted sums are added and 10 points are
    taken off per distinct author. Two partial aggregations; the sigil test runs before them.
    """
    rows = (
        explode_tags(
            posts.filter(lookback("created_at", anchor, hours)),
            cols=["author", "created_at"],
        )
        .filter(tagfn.has_sigil(F.col("tag")))
        .withColumn("w", hours_since("created_at", anchor) / 24.0 + 4.0)
    )
    per_author = rows.groupBy("tag", "author").agg(
        (
            F.sum("w")
            / F.pow(F.lit(TRENDING_BOOST_BASE), F.least(F.count(F.lit(1)), F.lit(TRENDING_BOOST_CAP)))
        ).alias("s")
    )
    per_tag = per_author.groupBy("tag").agg(
        F.sum("s").alias("total"), F.count("author").cast("bigint").alias("users")
    )
    scored = per_tag.filter(F.col("users") <= max_users).select(
        "tag", (F.col("total") - TRENDING_USER_PENALTY * F.col("users")).alias("score"), "users"
    )
    return _top_k(scored, k).select("pos", "tag", "score", "users")


def tag_trend_series(posts: DataFrame, first, anchors: int = 24, hours: int = 240, max_users: int = 10, k: int = 20) -> DataFrame:
    """Scores of ``trending_tags`` at ``anchors`` full hours from ``first`` on, for every tag that is among the top ``k`` once.

    Posts are read once. Per tag and author they are summed up by full hour, and an anchor's window is a
    stretch of whole hours; so each hour enters the windows at one anchor and leaves them at another,
    and running sums over those changes give all anchors. One row per tag and anchor: pos is NULL where
    the tag is not in the top, score is NULL where it has no row in the window.
    """
    last = to_datetime(first) + dt.timedelta(hours=anchors - 1)
    inside = posts.where(lookback("created_at", last, hours + anchors - 1))
    rows = explode_tags(inside.select("tags", "author", hours_since("created_at", first).alias("t")), cols=["author", "t"])
    hourly = rows.where(tagfn.has_sigil(F.col("tag"))).groupBy("tag", "author", F.floor("t").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("total")
    )
    enters, leaves = F.greatest(F.lit(0), F.col("hour") + 1), F.col("hour") + hours + 1
    change = F.array(F.struct(enters.alias("at"), "n", "total"), F.struct(leaves.alias("at"), (-F.col("n")).alias("n"), (-F.col("total")).alias("total")))
    changes = hourly.select("tag", "author", F.inline(change)).where(F.col("at") < anchors).groupBy("tag", "author", "at").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    # A change holds until the next one of the same tag and author.
    same = Window.partitionBy("tag", "author").orderBy("at")
    held = changes.select(
        "tag", "author", "at", F.sum("n").over(same).alias("n"), F.sum("total").over(same).alias("total"),
        (F.coalesce(F.lead("at").over(same), F.lit(anchors)) - 1).alias("until"),
    ).where("n > 0")
    running = held.select("tag", "author", "n", "total", F.explode(F.sequence("at", "until")).alias("at"))
    weight = (F.col("total") - F.col("n") * F.col("at")) / 24.0 + 4.0 * F.col("n")
    boosted = weight / F.pow(F.lit(TRENDING_BOOST_BASE), F.least("n", F.lit(TRENDING_BOOST_CAP)))
    scored = running.groupBy("tag", "at").agg(F.sum(boosted).alias("total"), F.count("author").alias("users")).select(
        "tag", "at", (F.col("total") - TRENDING_USER_PENALTY * F.col("users")).alias("score"), "users"
    )
    checkpoint_root(posts.sparkSession)
    scored = scored.checkpoint()
    best_first = Window.partitionBy("at").orderBy(F.round("score", RANK_DECIMALS).desc(), "tag")
    top = scored.where(F.col("users") <= max_users).withColumn("pos", F.row_number().over(best_first)).where(F.col("pos") <= k)
    top = top.select("tag", "at", F.col("pos").cast("bigint").alias("pos"))
    # At most k tags an anchor.
    grid = top.select("tag").distinct().select("tag", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(anchors - 1).cast("bigint"))).alias("at"))
    series = scored.join(F.broadcast(grid), ["tag", "at"], "right").join(F.broadcast(top), ["tag", "at"], "left")
    anchor = ntz(first) + F.make_dt_interval(hours=F.col("at").cast("int"))
    return series.select("tag", anchor.alias("anchor"), "pos", "score", F.coalesce("users", F.lit(0)).alias("users"))


def tag_vocabulary(posts: DataFrame) -> DataFrame:
    """Every distinct non-NULL tag element, compared exactly."""
    return explode_tags(posts).select("tag").distinct()


def tag_vocabulary_array(posts: DataFrame) -> DataFrame:
    """One row: all distinct tags in one array sorted in binary order ([] when there are none).

    The distinct step runs distributed; only the final, deduplicated vocabulary is gathered.
    """
    return tag_vocabulary(posts).agg(
        F.array_sort(F.collect_list("tag")).alias("unique_tags")
    )


def digest_weight(t: Column) -> Column:
    return F.when(t < DIGEST_RECENT_HOURS, t / 24.0 + 3.0).otherwise(
        10.0 * F.pow(F.lit(DIGEST_GROWTH), t)
    )


def niche_tag_digest(
    posts: DataFrame, anchor, hours: float = 72, users=(2, 4), k: int = 20
) -> DataFrame:
    """For the best ``k`` tags used by 2 to 4 authors before ``anchor``, their distinct posts.

    Per (tag, author) the mean weight, per tag the sum of means; ties by tag. For each chosen tag
    one post per distinct content is kept (newest, then author, then id), and the posts, authors
    and dates are returned as three arrays aligned and ordered by content.
    """
    window_posts = posts.filter(lookback("created_at", anchor, hours))
    rows = explode_tags(
        window_posts, keep_null_elements=True, cols=["id", "content", "author", "created_at"]
    ).withColumn("w", digest_weight(hours_since("created_at", anchor)))
    per_author = rows.groupBy("tag", "author").agg(F.avg("w").alias("m"))
    per_tag = per_author.groupBy("tag").agg(
        F.sum("m").alias("score"), F.count("author").alias("users")
    )
    lo, hi = users
    chosen = _top_k(per_tag.filter(F.col("users").between(lo, hi)), k).select("tag")
    # The chosen set has at most k rows, so broadcasting it is bounded by the parameter.
    carrying = rows.filter(F.col("tag").isNotNull()).join(F.broadcast(chosen), "tag", "left_semi")
    # Copies of one post reduce before the shuffle, so a text that thousands repeat stays cheap.
    age = F.expr("TIMESTAMP_NTZ'2000-01-01 00:00:00' - created_at")
    newest = F.min(F.struct(age.alias("age"), F.col("author").isNull().alias("unnamed"), "author", "id", "created_at"))
    kept = carrying.groupBy("tag", "content").agg(newest.alias("p")).select("tag", "content", "p.author", "p.created_at")
    items = F.array_sort(F.collect_list(F.struct("content", "author", "created_at")))
    return (
        kept.groupBy("tag")
        .agg(items.alias("_items"))
        .select(
            "tag",
            F.col("_items.content").alias("posts"),
            F.col("_items.author").alias("users"),
            F.col("_items.created_at").alias("post_dates"),
        )
        .orderBy("tag")
    )


def digest_lines(digest: DataFrame) -> DataFrame:
    """The prompt text per digest tag: one ``- [date] author: content`` line per post."""

    def line(x):
        return F.concat(
            F.lit("- ["),
            F.date_format(x["post_dates"], "yyyy-MM-dd HH:mm:ss"),
            F.lit("] "),
            F.coalesce(x["users"], F.lit("None")),
            F.lit(": "),
            x["posts"],
            F.lit("\n"),
        )

    zipped = F.arrays_zip("posts", "users", "post_dates")
    return digest.select(
        "tag",
        F.size("posts").cast("bigint").alias("lines"),
        F.array_join(F.transform(zipped, line), "").alias("text"),
    )


def extract_post_tags(posts: DataFrame, vocabulary=()) -> DataFrame:
    """Rule-based tags of every post: lower-cased hashtags, handles, cashtags and known names."""
    return posts.select("id", tagfn.extract_tags(F.col("content"), vocabulary).alias("tags"))


def winning_rules(rules: DataFrame) -> DataFrame:
    """One rule per normalised tag (trimmed, lower-cased): highest version, then highest rule_id."""
    return rules.groupBy(tagfn.tag_form("tag").alias("rule_key")).agg(
        F.max_by(F.struct("action", "target"), F.struct("version", "rule_id")).alias("rule")
    )


def normalize_tags(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Applies ban and alias rules to stored tags; result is distinct and sorted per post.

    The rule side is joined by key (Spark broadcasts it when its measured size allows), and the
    exploded elements are regrouped by post id in a single shuffle. NULL tags stay NULL.
    """
    win = winning_rules(rules)
    elems = posts.select(
        "id", F.col("tags").isNull().alias("_null"), F.explode_outer("tags").alias("tag")
    )
    joined = elems.join(win, F.lower(F.col("tag")) == F.col("rule_key"), "left")
    action = F.col("rule.action")
    mapped = (
        F.when(action == "ban", F.lit(None).cast("string"))
        .when(action == "alias", F.col("rule.target"))
        .otherwise(F.col("tag"))
    )
    return joined.groupBy("id").agg(
        F.when(
            F.max("_null"), F.lit(None).cast("array<string>")
        ).otherwise(F.array_sort(F.array_distinct(F.collect_list(mapped)))).alias("tags")
    )


def parse_tag_replies(replies: DataFrame) -> DataFrame:
    """Each distinct stored reply as status, tags (ok rows only) and a schema-validity flag."""
    distinct = replies.dropDuplicates(["reply_id"])
    status = tagfn.reply_status(F.col("status"), F.col("reply"))
    parsed = distinct.select(
        "reply_id", "post_id", "replied_at", status.alias("status"), "reply"
    ).withColumn(
        "tags", F.when(F.col("status") == "ok", tagfn.reply_tags(F.col("reply")))
    )
    return parsed.select(
        "reply_id",
        "post_id",
        "replied_at",
        "status",
        "tags",
        ((F.col("status") == "ok") & tagfn.valid_tags(F.col("tags"))).alias("valid"),
    )


def latest_reply_tags(replies: DataFrame) -> DataFrame:
    """Per post, its latest ok reply (by time, then reply_id), else its latest reply of any status."""
    parsed = parse_tag_replies(replies)
    best = F.max_by(
        F.struct("reply_id", "status", "tags"),
        F.struct((F.col("status") == "ok").alias("ok"), "replied_at", "reply_id"),
    )
    return (
        parsed.groupBy("post_id")
        .agg(best.alias("r"))
        .select("post_id", "r.reply_id", "r.status", "r.tags")
    )


def replies_to(replies: DataFrame, posts: DataFrame) -> DataFrame:
    """The replies about the given posts, so that no other reply needs parsing."""
    return replies.join(posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")


def tag_backlog(backlog: DataFrame, latest: DataFrame) -> DataFrame:
    """The backlog with tags from each post's latest ok reply; posts without one keep NULL."""
    ok = latest.filter(F.col("status") == "ok").select(
        F.col("post_id").alias("id"), F.col("tags").alias("_new")
    )
    return backlog.join(ok, "id", "left").withColumn(
        "tags", F.coalesce(F.col("_new"), F.col("tags"))
    ).drop("_new")


def retag_posts(posts: DataFrame, latest: DataFrame, rules: DataFrame) -> DataFrame:
    """Every post with its tags made anew from stored tags, model tags, its text and the tag rules.

    A post starts from its stored tags or, where these are NULL, from its latest ok reply (``latest``, see
    ``latest_reply_tags``). The tags found in its text join them, a retweeted account's handle leaves, and ban
    and alias rules apply. A post with neither stored nor model tags keeps NULL.
    """
    model = latest.where("status = 'ok'").select(F.col("post_id").alias("id"), F.col("tags").alias("model_tags"))
    started = posts.join(model, "id", "left").withColumn("tags", F.coalesce("tags", "model_tags"))
    base = F.filter(F.transform("tags", F.lower), lambda x: x.isNotNull())
    every = F.array_distinct(F.concat(base, tagfn.extract_tags("content")))
    own = F.when(tagfn.is_retweet("content"), tagfn.remove_value(every, tagfn.retweet_handle("content"))).otherwise(every)
    new = normalize_tags(started.select("id", own.alias("tags")), rules)
    return posts.drop("tags").join(new, "id", "left").select(*posts.columns)


# Shorter tags differ by a letter too often for that to mean a slip; '@' and '$' name one account or ticker.
ALIAS_MIN_LENGTH = 5
ALIAS_EXACT_START = "^[@$]"


def propose_tag_aliases(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each stored tag, a more used tag that is the same but for case, outer white space or one character.

    Tags that a rule covers already take no part. Of several such tags the one with the fewest edits is
    proposed, then the most used, then the first in binary order.

    Only the most used tag of each form is compared with other forms. Forms one edit apart share what is left
    after one character is cut out, so they meet in groups by that rest. A group is reduced to its best tag and
    never paired out: forms with the same rest and the same place of the cut all differ by that one character.
    """
    used = posts.select(F.explode(F.array_distinct("tags")).alias("tag")).where("tag IS NOT NULL").groupBy("tag").agg(F.count("*").alias("posts"))
    free = used.join(winning_rules(rules), F.lower("tag") == F.col("rule_key"), "left_anti")
    # The smallest of these structs is the tag with the most posts, then the first in binary order.
    tags = free.select(tagfn.tag_form("tag").alias("form"), F.struct((-F.col("posts")).alias("less"), "tag").alias("use"))
    checkpoint_root(posts.sparkSession)
    tags = tags.checkpoint()
    best = tags.groupBy("form").agg(F.min("use").alias("best"))
    same = tags.join(best, "form").where("best < use").select("use", F.lit(0).alias("edits"), "best")

    forms = best.where((F.length("form") >= ALIAS_MIN_LENGTH) & ~F.col("form").rlike(ALIAS_EXACT_START))
    cuts = forms.select("form", "best", F.explode(F.sequence(F.lit(1), F.length("form"))).alias("at")).selectExpr(
        "form", "best AS use", "at", "concat(substring(form, 1, at - 1), substring(form, at + 1)) AS rest"
    )
    replaced = cuts.join(cuts.groupBy("rest", "at").agg(F.min("use").alias("best")), ["rest", "at"]).select("use", "best")
    whole = forms.select(F.col("form").alias("rest"), "best")
    shorter = cuts.join(whole, "rest").select("use", "best")
    longer = cuts.groupBy("rest").agg(F.min("use").alias("longer")).join(whole, "rest").select(F.col("best").alias("use"), F.col("longer").alias("best"))
    near = replaced.union(shorter).union(longer).where("best < use").groupBy("use").agg(F.min("best").alias("best"))
    return same.union(near.select("use", F.lit(1).alias("edits"), "best")).select(
        "use.tag", F.col("best.tag").alias("target"), "edits", (-F.col("use.less")).alias("posts"), (-F.col("best.less")).alias("target_posts")
    )
