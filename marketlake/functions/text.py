"""Text functions used by the cleaning steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is blank when it is empty or made only of white space: Unicode
# white space (tab, no-break space, ideographic space, ...) plus the four
# information separators U+001C to U+001F that Python also treats as space.
BLANK_PATTERN = r"(?U)^[\s\x1c-\x1f]*$"

DECIMAL_INTEGER_PATTERN = r"^[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Blank text becomes null; any other text is kept exactly, untrimmed."""
    c = _col(c)
    return F.when(~c.rlike(BLANK_PATTERN), c)


def is_decimal_integer(c: str | Column) -> Column:
    """True when the text is a plain run of decimal digits that fits an int."""
    c = _col(c)
    return c.rlike(DECIMAL_INTEGER_PATTERN) & c.try_cast("int").isNotNull()


def split_list(c: str | Column, separator: str = ", ") -> Column:
    """Split on the exact separator text; parts are not trimmed and a trailing
    separator yields an empty last part."""
    return F.split(_col(c), "\\Q" + separator + "\\E", -1)


def location_country(c: str | Column) -> Column:
    """Country of a ``City; State; Country`` location: the text after the last
    ``"; "``, or the whole text when there is no separator."""
    return F.element_at(split_list(c, "; "), -1)
