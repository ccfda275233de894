"""Column expressions over post text.

Everything here is a built-in Spark SQL expression (regular expressions,
arrays, higher-order functions), so it runs inside the JVM and, for the
regex-only forms, inside whole-stage code generation.  Patterns are passed
through ``F.lit`` so no SQL string-literal escaping applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A post has a tag when '#' or '@' opens the text or follows a U+0020 space.
HAS_TAG_PATTERN = r"(^| )[#@]"

# Space-separated tokens that start with '#' or '@' (the text is split at
# U+0020 only; the token runs to the next U+0020).
TAG_TOKEN_PATTERN = r"(?:^| )([#@][^ ]*)"

# A "word" is a maximal run of Unicode letters, decimal digits, combining
# marks and underscore.  Group 1 captures the run only when it is an ASCII
# letter followed by one or more ASCII letters or digits; any other run is
# consumed whole (possessively) and yields an empty group.
_WORD_CHAR = r"[\p{L}\p{Nd}\p{M}_]"
CLEAN_PATTERN = r"([A-Za-z][A-Za-z0-9]++)(?!" + _WORD_CHAR + r")|" + _WORD_CHAR + r"++"
# As CLEAN_PATTERN, but the characters after the first letter must be
# lower-case ASCII letters or digits.
STRICT_PATTERN = r"([A-Za-z][a-z0-9]++)(?!" + _WORD_CHAR + r")|" + _WORD_CHAR + r"++"

# Classifier tokens: maximal runs of ASCII letters, digits and underscore in
# the lower-cased text (the complement of Java's ``\W``).
TOKEN_PATTERN = r"[a-z0-9_]+"

# A sentence ends after a maximal run of '.', '!' or '?'; surrounding spaces,
# tabs, CR and LF are trimmed and a piece must keep some other character.
SENTENCE_PATTERN = r"[^.!? \t\r\n](?:[^.!?]*[^.!? \t\r\n])?(?:[ \t\r\n]*[.!?]+)?"

# Mentions: '@' followed by the run of ASCII letters, digits and underscore.
MENTION_PATTERN = r"^(@[A-Za-z0-9_]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(text) -> Column:
    """The text, with null read as the empty string."""
    return F.coalesce(_col(text), F.lit(""))


def is_english(lang) -> Column:
    """True when the supplied language code is exactly 'en' (null is false)."""
    return F.coalesce(_col(lang) == F.lit("en"), F.lit(False))


def has_tag(text) -> Column:
    """True when the text carries a hashtag or mention token (null is false)."""
    return F.coalesce(_col(text).rlike(HAS_TAG_PATTERN), F.lit(False))


def extract_tags(text) -> Column:
    """Lower-cased '#'/'@' tokens of the text, split at U+0020, in order.

    Attached characters stay ('@Bob:' gives '@bob:'), repeats stay, a lone
    '#' counts, and a tag after a newline or a full-width '＃' does not.
    """
    return F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(TAG_TOKEN_PATTERN), 1)


def hashtags(text) -> Column:
    """Distinct lower-cased hashtag tokens of the text (first-seen order)."""
    return F.array_distinct(F.filter(extract_tags(text), lambda t: t.startswith("#")))


def mentions(text) -> Column:
    """Distinct mentions: '@' plus the ASCII word run after it, lower-cased.

    '@bob:' and "@bob's" give '@bob'; a token giving only '@' is dropped.
    """
    at_tokens = F.filter(extract_tags(text), lambda t: t.startswith("@"))
    names = F.transform(at_tokens, lambda t: F.regexp_extract(t, MENTION_PATTERN, 1))
    return F.array_distinct(F.filter(names, lambda m: m != F.lit("")))


def _ascii_words(text, pattern: str) -> Column:
    runs = F.regexp_extract_all(text_or_empty(text), F.lit(pattern), 1)
    return F.array_join(F.array_remove(runs, ""), " ")


def clean_text(text) -> Column:
    """Plain ASCII words (letter first, 2+ characters) joined by one space."""
    return _ascii_words(text, CLEAN_PATTERN)


def clean_text_strict(text) -> Column:
    """As :func:`clean_text`, also dropping words with an inner capital."""
    return _ascii_words(text, STRICT_PATTERN)


def tokens(text) -> Column:
    """Lower-cased runs of ASCII letters, digits and underscore."""
    return F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(TOKEN_PATTERN), 0)


def without_stop_words(token_array, stop_words: list[str]) -> Column:
    """Drop tokens found (ignoring case) in ``stop_words``; order and repeats stay."""
    lowered = sorted({w.lower() for w in stop_words})
    return F.filter(_col(token_array), lambda t: ~F.lower(t).isin(*lowered))


def sentences(text) -> Column:
    """The sentences of the text, in order (null text gives none)."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(SENTENCE_PATTERN), 0)


def label_name(label) -> Column:
    """'POSITIVE' for 1.0, 'NEGATIVE' for 0.0, 'NEUTRAL' otherwise (null too)."""
    c = _col(label)
    return (F.when(c == F.lit(1.0), F.lit("POSITIVE"))
            .when(c == F.lit(0.0), F.lit("NEGATIVE"))
            .otherwise(F.lit("NEUTRAL")))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts) -> Column:
    """A timestamp truncated to the start of its UTC hour, in any session zone."""
    micros = F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    return F.timestamp_micros(micros)
