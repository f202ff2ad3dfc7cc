"""Text ``Column`` expressions: tokens, lexicon scores and entity patterns.

All are JVM-side regular expressions and higher-order array functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokens: maximal runs of Unicode letters, decimal digits and underscores.
WORD_PATTERN = r"[\p{L}\p{Nd}_]+"
# Concept tokens: maximal runs of Unicode letters and decimal digits.
ALNUM_PATTERN = r"[\p{L}\p{Nd}]+"
# E-mail: letters (any script), digits and . _ % + -, then @, then two or more
# dot-separated labels of ASCII letters, digits and -.
EMAIL_PATTERN = r"[\p{L}\p{Nd}._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# Phone: '+', two digits, blank, three digits, blank, four digits.
PHONE_PATTERN = r"\+[0-9]{2} [0-9]{3} [0-9]{4}"
# Candidate IPv4 text: a maximal run of digits and dots.
DIGIT_DOT_RUN = r"[0-9.]+"
IPV4_SHAPE = r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text, pattern: str = WORD_PATTERN) -> Column:
    """Lower-cased tokens of ``text`` (accents kept); NULL text gives an empty array."""
    found = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(pattern), 0)
    return F.transform(found, lambda t: F.lower(t))


def count_in(tokens_col: Column, words: Sequence[str]) -> Column:
    """How many tokens are among ``words``."""
    lexicon = F.array(*[F.lit(w) for w in words])
    return F.size(F.filter(tokens_col, lambda t: F.array_contains(lexicon, t)))


def find_all(text, pattern: str) -> Column:
    """Every non-overlapping match of ``pattern`` in order of occurrence."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(pattern), 0)


def ipv4_addresses(text) -> Column:
    """IPv4 addresses: four 1-3 digit numbers each at most 255, touching no other digit or dot."""

    def is_ip(run: Column) -> Column:
        parts = F.split(run, r"\.")
        return run.rlike(IPV4_SHAPE) & F.forall(parts, lambda p: p.cast("int") <= 255)

    return F.filter(find_all(text, DIGIT_DOT_RUN), is_ip)


def entity_items(kind: str, matches: Column) -> Column:
    """``[ {Type, Text}, ... ]`` for one entity type."""
    return F.transform(matches, lambda m: F.struct(F.lit(kind).alias("Type"), m.alias("Text")))


def entity_summary(entities: Column) -> Column:
    """'Type:Text,' for each entity, trailing comma kept; no entities gives ''."""
    return F.array_join(F.transform(entities, lambda e: F.concat(e["Type"], F.lit(":"), e["Text"], F.lit(","))), "")
