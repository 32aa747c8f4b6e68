"""Column expressions for the text rules of the access model.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The address rule of the accounts table: a local part of ASCII letters, digits and the punctuation
# below, then '@', then dot-separated labels of 1 to 63 letters, digits or inner hyphens.
EMAIL_LOCAL_CHARS = "a-zA-Z0-9.!#$%&'*+/=?^_`{|}~-"
EMAIL_LABEL = "[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
# `\z` anchors at the very end: `$` would also accept a final newline.
EMAIL_PATTERN = f"^[{EMAIL_LOCAL_CHARS}]+@{EMAIL_LABEL}(?:\\.{EMAIL_LABEL})*\\z"

# An id in a path: an optional minus sign and digits, nothing else.
INTEGER_TEXT_PATTERN = "^-?[0-9]+\\z"
# A leading integer as JavaScript's parseInt reads it: spaces, an optional sign, digits.
LEADING_INTEGER_PATTERN = "^ *([+-]?[0-9]+)"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_is_valid(c) -> Column:
    """True when the whole text is a valid address, NULL for a NULL address."""
    return col_of(c).rlike(EMAIL_PATTERN)


def is_integer_text(c) -> Column:
    return F.coalesce(col_of(c).rlike(INTEGER_TEXT_PATTERN), F.lit(False))


def integer_value(c) -> Column:
    """The BIGINT of an integer text, NULL when it is not one or does not fit."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_TEXT_PATTERN), c.try_cast("bigint"))


def leading_integer(c) -> Column:
    """The integer at the start of the text (`12abc` is 12, ` 4` is 4, `1e3` is 1), else NULL."""
    digits = F.regexp_extract(col_of(c), LEADING_INTEGER_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def char_length(c) -> Column:
    """Length in characters (code points), not bytes."""
    return F.char_length(col_of(c))


def is_blank(c) -> Column:
    """NULL or the empty string; spaces are a value."""
    return F.coalesce(col_of(c), F.lit("")) == ""


def query_param(query, name: str) -> Column:
    """The raw text of a query-string parameter, first occurrence, NULL when absent; not decoded."""
    q = col_of(query)
    pattern = f"(?:^|&){name}=([^&]*)"
    return F.when(q.rlike(f"(?:^|&){name}="), F.regexp_extract(q, pattern, 1))
