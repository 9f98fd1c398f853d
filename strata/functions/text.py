"""Text rules: title casing, folding, email shape and column-difference lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word for title casing is a maximal run of Unicode letters, digits and apostrophes; every
# other character is a token of its own and is kept as it is.
WORD_OR_OTHER = r"[\p{L}\p{N}']+|[^\p{L}\p{N}']"


def title_case(text: Column) -> Column:
    """Lower-case the text, then upper-case the first character of every word.

    ``mary-jane o'neil`` gives ``Mary-Jane O'neil``; Spark's initcap would split on spaces only.
    """
    tokens = F.regexp_extract_all(F.lower(text), F.lit(WORD_OR_OTHER), 0)
    cased = F.transform(tokens, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30)))
    return F.array_join(cased, "")


def fold_text(text: Column, collapse_spaces: bool = False) -> Column:
    """Trim surrounding spaces and lower-case; optionally collapse runs of spaces to one."""
    folded = F.lower(F.trim(text))
    if collapse_spaces:
        folded = F.regexp_replace(folded, " +", " ")
    return folded


def valid_email(email: Column) -> Column:
    """True when the trimmed email has exactly one @ with a character before it, and after it a
    dot with a character on each side. NULL input gives NULL."""
    e = F.trim(email)
    at_count = F.length(e) - F.length(F.replace(e, F.lit("@"), F.lit("")))
    domain = F.substring_index(e, "@", -1)
    return (at_count == 1) & (F.instr(e, "@") > 1) & domain.rlike(r"(?s).\..")


def changed_columns(before: Sequence[Column], after: Sequence[Column], labels: Sequence[str]) -> Column:
    """Array of the labels whose before/after values differ, NULL equal to NULL, in label order."""
    flags = [F.when(~b.eqNullSafe(a), F.lit(label)) for b, a, label in zip(before, after, labels)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
