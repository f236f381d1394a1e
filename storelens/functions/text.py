"""Text helpers: e-mail hashing and variant labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space: tabs, line breaks,
    no-break and other Unicode spaces, and the information separators
    U+001C to U+001F (``trim`` removes only the space character)."""
    return F.regexp_replace(_col(c), r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$", "")


def contact_email(c: str | Column) -> Column:
    """An e-mail as contacts are compared by it: stripped and lower-cased; NULL
    when nothing is left."""
    return F.nullif(F.lower(strip_unicode_space(c)), F.lit(""))


def email_hash(c: str | Column) -> Column:
    """Hex SHA-256 of a stripped, lower-cased e-mail, as ad platforms match it.

    NULL for a NULL or empty address. An address of only blanks is not empty,
    so it hashes the empty string.
    """
    c = _col(c)
    digest = F.sha2(F.lower(strip_unicode_space(c)), 256)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("string")).otherwise(digest)


def variant_label_sql(values: str) -> str:
    """SQL for ``variant_label`` over the SQL text of an option list."""
    pick = "coalesce(nullif(try_element_at(o, 'es'), ''), nullif(try_element_at(o, 'en'), ''), '')"
    return f"coalesce(array_join(transform({values}, o -> {pick}), ', '), '')"


def variant_label(values: str | Column) -> Column:
    """Variant name from its option values: for each option the Spanish text,
    else the English text, else ''; joined with ', ', empty parts kept.
    A NULL or empty option list gives ''."""

    def pick(option: Column) -> Column:
        es = F.try_element_at(option, F.lit("es"))
        en = F.try_element_at(option, F.lit("en"))
        return F.coalesce(F.nullif(es, F.lit("")), F.nullif(en, F.lit("")), F.lit(""))

    joined = F.array_join(F.transform(_col(values), pick), ", ")
    return F.coalesce(joined, F.lit(""))
