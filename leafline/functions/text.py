"""Text repairs applied to names, emails and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of letters (any script) or of non-letters.
_LETTER_OR_OTHER_RUNS = r"(\p{L}+|\P{L}+)"


def title_case(c: Column) -> Column:
    """Title-case text: a word starts after any non-letter.

    The text is split into maximal runs of letters and of non-letters; each
    letter run gets an upper-case first character and lower-case rest, and
    non-letter runs are kept as they are. So ``stoke-on-trent`` becomes
    ``Stoke-On-Trent`` and ``bird's nest`` becomes ``Bird'S Nest``, unlike
    ``initcap``, which only starts words after spaces. Null stays null.
    """
    runs = F.regexp_extract_all(c, F.lit(_LETTER_OR_OTHER_RUNS), 1)
    cased = F.transform(
        runs,
        lambda w: F.when(
            w.rlike(r"^\p{L}"),
            F.initcap(w),  # unlike upper(), it keeps a letter such as ß one letter
        ).otherwise(w),
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def clean_phone(c: Column) -> Column:
    """Keep ASCII digits and extension marks, writing each mark as `` x``.

    ``+1 (628) 688-6908X23`` becomes ``16286886908 x23``; ``n/a`` becomes
    the empty string. Leading zeros are kept because the value stays text.
    """
    digits = F.regexp_replace(c, r"[^0-9xX]", "")
    return F.trim(F.regexp_replace(digits, r"[xX]", " x"))


def clean_email(c: Column) -> Column:
    """Replace each non-overlapping ``..`` with ``.``, scanning left to right once."""
    return F.replace(c, F.lit(".."), F.lit("."))


def blank_to_null(c: Column) -> Column:
    """The empty string counts as a missing value when loading the store."""
    return F.nullif(c, F.lit(""))
