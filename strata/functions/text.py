"""Text expressions: white space, case and word splitting, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for trimming and squashing: space, tab, CR, LF and the other
# Unicode space separators Java's \s covers with the UNICODE_CHARACTER_CLASS flag.
_SPACE_RUN = r"(?U)\s+"


def squash_spaces(col: Column) -> Column:
    """Trim surrounding white space and make every inner run one space."""
    return F.trim(F.regexp_replace(col, _SPACE_RUN, " "))


def is_blank(col: Column) -> Column:
    """Not null and empty or only space, tab, CR and LF."""
    return col.isNotNull() & col.rlike(r"^[ \t\r\n]*$")


# A word: a maximal run of Unicode letters and combining marks.
WORD = r"[\p{L}\p{M}]+"


def words(col: Column) -> Column:
    """Array of lower-cased words (letters and combining marks) in the text."""
    return F.regexp_extract_all(F.lower(col), F.lit(WORD), 0)
