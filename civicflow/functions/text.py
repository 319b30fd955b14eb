"""Text expressions.

The operational systems compare strings without regard to letter case or
trailing spaces, so the reports do too. All such comparisons go through
``fold`` so that the rule lives in one place. Grouped labels show the smallest
stored spelling of the group (``min``), which keeps results deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Comparison key: upper case with trailing spaces removed."""
    return F.upper(F.rtrim(col(c)))


def fold_literal(value: str) -> str:
    return value.rstrip(" ").upper()


def text_eq(c: Column | str, value: str) -> Column:
    """``c = value`` ignoring case and trailing spaces; NULL when c is NULL."""
    return fold(c) == F.lit(fold_literal(value))


def text_ne(c: Column | str, value: str) -> Column:
    """``c <> value`` with the same folding; NULL (so rejecting) when c is NULL."""
    return fold(c) != F.lit(fold_literal(value))


def text_in(c: Column | str, values: Iterable[str]) -> Column:
    return fold(c).isin([fold_literal(v) for v in values])


def contains_ci(c: Column | str, needle: str) -> Column:
    """Substring test ignoring case (a ``LIKE '%needle%'`` on a folded collation)."""
    return F.lower(col(c)).contains(needle.lower())


def contains_any_ci(c: Column | str, needles: Iterable[str]) -> Column:
    needles = list(needles)
    out = contains_ci(c, needles[0])
    for n in needles[1:]:
        out = out | contains_ci(c, n)
    return out


def is_blank(c: Column | str) -> Column:
    """True for NULL, '' or spaces only."""
    c = col(c)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def left(c: Column | str, n: int) -> Column:
    """First n characters."""
    return F.substring(col(c), 1, n)


def text_before_digit(c: Column | str) -> Column:
    """Characters before the first ASCII digit; the whole string without one."""
    return F.regexp_extract(col(c), r"^[^0-9]*", 0)


def section_group(section: Column | str) -> Column:
    """Violation group of a code section: the text before the first '.', the
    whole section without a '.', and 'OTHER' for a missing section."""
    section = col(section)
    return F.when(section.isNull(), F.lit("OTHER")).otherwise(F.substring_index(section, ".", 1))


# Request-source keywords searched in action-request hints, in priority order,
# with the label each one gives.
SOURCE_KEYWORDS: list[tuple[str, str]] = [
    ("staff", "Staff"),
    ("citizen", "Citizen"),
    ("refer", "Referral"),
    ("anon", "Anonymous"),
]


def source_label(hint: Column | str, otherwise: Column | None = None) -> Column:
    """Label of the first keyword (in priority order) found in a hint."""
    hint = F.lower(col(hint))
    out = None
    for kw, label in SOURCE_KEYWORDS:
        cond = hint.contains(kw)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(otherwise if otherwise is not None else F.lit(None).cast("string"))


def source_rank(hint: Column | str) -> Column:
    """Priority (1 = highest) of the first keyword found in a hint, NULL if none."""
    hint = F.lower(col(hint))
    out = None
    for i, (kw, _label) in enumerate(SOURCE_KEYWORDS, start=1):
        cond = hint.contains(kw)
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out


def label_of_rank(rank: Column | str) -> Column:
    rank = col(rank)
    out = None
    for i, (_kw, label) in enumerate(SOURCE_KEYWORDS, start=1):
        cond = rank == i
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def request_hint(comments: Column | str, default: Column | None = None) -> Column:
    """The 16 characters after the 'Type Of ' prefix of an action-request
    comment (characters 9-24), when the comment starts with 'Type Of' in any
    case; ``default`` otherwise."""
    comments = col(comments)
    starts = F.lower(F.substring(comments, 1, 7)) == F.lit("type of")
    return F.when(starts, F.substring(comments, 9, 16)).otherwise(
        default if default is not None else F.lit(None).cast("string")
    )
