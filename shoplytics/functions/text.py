"""Text normalisation.

Raw text is padded with spaces, tabs and no-break spaces. ``F.trim`` only
removes the ASCII space, so trimming is done with a regular expression over
every Unicode white-space character: the ASCII controls tab to carriage
return, NEL (U+0085) and every separator of category Z (which contains the
no-break spaces U+00A0, U+2007 and U+202F).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: \s (space, \t, \n, \x0B, \f, \r), NEL and category Z.
_WS = r"[\s\x{85}\p{Z}]"
TRIM_PATTERN = rf"^{_WS}+|{_WS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(_col(c), TRIM_PATTERN, "")


def upper_trim(c: Column | str) -> Column:
    """Trim, then upper-case with full Unicode case mapping."""
    return F.upper(trim_ws(c))


def lower_trim(c: Column | str) -> Column:
    """Trim, then lower-case. Used to normalise e-mail addresses."""
    return F.lower(trim_ws(c))
