"""Tag expressions: retweet handles, sigils, rule-based extraction, list text and model replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A retweet starts with "RT @", a handle of ASCII letters, digits or underscores, then ": ".
RETWEET_PATTERN = r"^RT @([A-Za-z0-9_]+): "
# Hashtags and handles: '#' or '@' then word characters; cashtags: '$' then a letter first.
TAG_TOKEN_PATTERN = r"[#@][a-z0-9_]+|\$[a-z][a-z0-9_]*"
# A valid tag is made wholly of lower-case letters, digits, space, '@', '#', '$' or '_'.
VALID_TAG_PATTERN = r"^[a-z0-9 @#$_]+\z"
MAX_VALID_TAGS = 17
# A bracketed list of single- or double-quoted strings, as Python prints a list of str.
_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
LIST_TEXT_PATTERN = rf"^\s*\[\s*(?:{_QUOTED}\s*(?:,\s*{_QUOTED}\s*)*)?\]\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_retweet(content) -> Column:
    return _col(content).rlike(RETWEET_PATTERN)


def retweet_handle(content) -> Column:
    """'@' plus the lower-cased retweeted handle, NULL when the content is not a retweet."""
    content = _col(content)
    return F.when(
        is_retweet(content),
        F.concat(F.lit("@"), F.lower(F.regexp_extract(content, RETWEET_PATTERN, 1))),
    )


def has_sigil(tag) -> Column:
    """True when '$', '#' or '@' occurs anywhere in the tag."""
    return _col(tag).rlike("[$#@]")


def tag_form(tag) -> Column:
    """The tag without white space around it, lower-cased."""
    return F.lower(F.regexp_replace(_col(tag), r"^\s+|\s+$", ""))


def remove_value(tags, value) -> Column:
    """Drops every element equal to ``value``; NULL elements and the order of the rest stay."""
    return F.filter(_col(tags), lambda x: x.isNull() | (x != value))


def extract_tags(content, vocabulary=()) -> Column:
    """Distinct lower-cased hashtags, handles, cashtags and known names found in the text, sorted."""
    text = F.lower(_col(content))
    found = F.regexp_extract_all(text, F.lit(TAG_TOKEN_PATTERN), 0)
    vocab = [v.lower() for v in vocabulary if v]
    if vocab:
        known = F.filter(F.array(*[F.lit(v) for v in vocab]), lambda v: F.instr(text, v) > 0)
        found = F.concat(found, known)
    return F.array_sort(F.array_distinct(found))


def parse_tag_list(text) -> Column:
    """Strings of a list text such as ``['#a', "@b"]`` in written order; NULL if not such a list."""
    text = _col(text)
    items = F.regexp_extract_all(text, F.lit(_QUOTED), 0)
    unquoted = F.transform(items, lambda x: F.substring(x, F.lit(2), F.length(x) - 2))
    return F.when(text.rlike(LIST_TEXT_PATTERN), unquoted)


def tag_list_ok(text) -> Column:
    """True for NULL and for well-formed list text."""
    text = _col(text)
    return text.isNull() | F.coalesce(text.rlike(LIST_TEXT_PATTERN), F.lit(False))


def is_one_document(text) -> Column:
    """True when the text is one whole JSON document, with nothing but white space around it.

    The parser stops after the first value, so the text is read as an array's first element: a
    closing element put behind it is only reached if nothing else follows the value.
    """
    end = "end of this reply"
    inside = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{end}"]')))
    return F.coalesce(F.try_variant_get(inside, "$[1]", "string") == end, F.lit(False))


def reply_status(status, reply) -> Column:
    """Outcome of one stored model reply: call_failed, bad_json, bad_shape or ok."""
    status, reply = _col(status), _col(reply)
    doc = F.try_parse_json(reply)
    tags_v = F.try_variant_get(doc, "$.tags", "variant")
    elems = F.try_variant_get(doc, "$.tags", "array<variant>")
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    tags_ok = tags_v.isNull() | (
        F.schema_of_variant(tags_v).startswith("ARRAY")
        & F.forall(elems, lambda e: F.schema_of_variant(e) == "STRING")
    )
    return (
        F.when((status != "ok") | status.isNull() | reply.isNull(), "call_failed")
        .when(doc.isNull() | ~is_one_document(reply), "bad_json")
        .when(~is_object | ~tags_ok, "bad_shape")
        .otherwise("ok")
    )


def reply_tags(reply) -> Column:
    """Distinct tags of a well-formed reply, sorted in binary order; [] when the object has none."""
    doc = F.try_parse_json(_col(reply))
    tags = F.try_variant_get(doc, "$.tags", "array<string>")
    return F.coalesce(F.array_sort(F.array_distinct(tags)), F.array().cast("array<string>"))


def valid_tags(tags) -> Column:
    """1 to 17 tags, each wholly of a-z, 0-9, space, '@', '#', '$' or '_'."""
    tags = _col(tags)
    return (
        tags.isNotNull()
        & F.size(tags).between(1, MAX_VALID_TAGS)
        & F.forall(tags, lambda t: F.coalesce(t.rlike(VALID_TAG_PATTERN), F.lit(False)))
    )
