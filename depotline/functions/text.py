"""Text helpers: blank tests, trimming, code decoding, splitting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode included (U+3000, U+00A0, ...), plus the ASCII
# separators that Python's str.strip also removes.
_EDGE_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.regexp_replace(col_(c), _EDGE_WS, "")


def is_blank(c: str | Column) -> Column:
    """True for NULL, empty, or only white space (the ideographic space included)."""
    c = col_(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def is_present(c: str | Column) -> Column:
    """Negation of :func:`is_blank`; never NULL."""
    return ~is_blank(c)


def decode_codes(c: str | Column, mapping: Mapping[str, str], fallback: str = "code") -> Column:
    """Map codes to labels, first match wins.

    ``fallback`` decides unknown codes: ``"code"`` passes the code through (cast to string),
    ``"null"`` gives NULL, anything else is used as a constant label (NULL codes included).
    """
    c = col_(c)
    expr = None
    for code, label in mapping.items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if fallback == "code":
        return expr.otherwise(c.cast("string"))
    if fallback == "null":
        return expr.otherwise(F.lit(None).cast("string"))
    return expr.otherwise(F.lit(fallback))


def decode_flag(c: str | Column, true_code, false_code, yes: str, no: str) -> Column:
    """0/1 style flag to a label; anything else gives NULL."""
    c = col_(c)
    return F.when(c == F.lit(true_code), F.lit(yes)).when(c == F.lit(false_code), F.lit(no))


def normalize_code(c: str | Column, length: int, prefix: str) -> Column:
    """Prefix codes whose value without trailing spaces has exactly ``length`` characters."""
    c = col_(c)
    return F.when(F.length(F.rtrim(c)) == F.lit(length), F.concat(F.lit(prefix), c)).otherwise(c)


def split_levels(c: str | Column) -> tuple[Column, Column]:
    """First two pieces of a cause path: split on '.' if present, else on '_', else (value, '').

    Later pieces are dropped and pieces are not trimmed; NULL gives (NULL, NULL).
    """
    c = col_(c)
    has_dot = F.instr(c, ".") > 0
    has_us = F.instr(c, "_") > 0
    l1 = (
        F.when(has_dot, F.split_part(c, F.lit("."), F.lit(1)))
        .when(has_us, F.split_part(c, F.lit("_"), F.lit(1)))
        .otherwise(c)
    )
    l2 = (
        F.when(has_dot, F.split_part(c, F.lit("."), F.lit(2)))
        .when(has_us, F.split_part(c, F.lit("_"), F.lit(2)))
        .when(c.isNotNull(), F.lit(""))
    )
    return l1, l2


def split_tags(c: str | Column, sep: str = ",") -> Column:
    """Array of trimmed, non-empty pieces of a delimited string; NULL gives an empty array."""
    pieces = F.split(F.coalesce(col_(c), F.lit("")), _regex_literal(sep))
    return F.filter(F.transform(pieces, lambda p: strip_ws(p)), lambda p: p != F.lit(""))


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in s)


def surrogate_key(*parts: str | Column, sep: str = "|", null_text: str = "") -> Column:
    """A text key built from several columns, each cast to string and joined by ``sep``.

    NULL parts become ``null_text``. With a separator that cannot occur in the values,
    ``('1', '23')`` and ``('12', '3')`` give different keys; ``sep=""`` gives plain
    concatenation, where they collide.
    """
    return F.concat_ws(sep, *[F.coalesce(col_(p).cast("string"), F.lit(null_text)) for p in parts])


def filter_values(c: str | Column, include=None, exclude=None) -> Column:
    """Predicate: value in ``include`` (if given) and not in ``exclude`` (if given).

    As with SQL's ``<>`` and ``NOT IN``, a NULL value never passes an exclusion; the predicate
    is never NULL.
    """
    c = col_(c)
    pred = F.lit(True)
    if include is not None:
        pred = pred & F.coalesce(c.isin(*include), F.lit(False))
    if exclude is not None:
        pred = pred & c.isNotNull() & F.coalesce(~c.isin(*exclude), F.lit(False))
    return pred
