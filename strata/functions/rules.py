"""Boolean and typed column rules for raw text fields.

Every rule is a built-in Spark expression, so it runs inside whole-stage
code generation and never calls Python per row.  Rules never raise on bad
text: a value that cannot be read yields NULL, and the ``*_ok`` helpers turn a
NULL outcome into ``False`` so that a split on them can never lose a row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression a hire name must match: one or more ASCII letters or
# spaces.  Java's `$` also matches before one final line break, so a name
# ending in a newline passes; the rule keeps that on purpose.
NAME_PATTERN = "^[A-Za-z ]+$"

# The hire time layout without a zone part.
HIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Whole-text shape of an accepted hire time: the layout above, optionally
# followed by 'Z' or a +HH:MM / -HH:MM offset.  `\z` is the absolute end of
# the text, so a trailing line break does not pass.
HIRE_TIME_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# Same layout with a mandatory zone, used after a missing zone became 'Z'.
_ZONED_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

# Text of a 32-bit integer: white space, optional sign, ASCII digits, white space.
INT_TEXT = r"^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_value(c: Column | str) -> Column:
    """Integer value of integer text, or NULL.

    Accepts surrounding white space and an optional sign ('+7', ' 63 ');
    rejects decimals ('1.5', '64.0'), hex, empty text and values outside the
    32-bit range ('3000000000').  The regular expression keeps the outcome
    independent of the session's ANSI setting.
    """
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def is_int(c: Column | str) -> Column:
    """True when the text is a valid 32-bit integer; never NULL."""
    return int_value(c).isNotNull()


def present(c: Column | str) -> Column:
    """True when the value is not NULL (empty text counts as present)."""
    return _col(c).isNotNull()


def non_empty(c: Column | str) -> Column:
    """True when the text is neither NULL nor ''; nothing is trimmed."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def matches(c: Column | str, pattern: str) -> Column:
    """True when the Java regular expression finds a match; NULL text is False."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def name_ok(c: Column | str, pattern: str = NAME_PATTERN) -> Column:
    """Hire name rule: ASCII letters and spaces (pattern is a parameter)."""
    return matches(c, pattern)


def parse_hire_time(c: Column | str) -> Column:
    """Instant denoted by a hire time text, or NULL.

    The text must be exactly ``yyyy-MM-ddTHH:mm:ss`` forming a real calendar
    date and time, optionally followed by 'Z' or an offset.  Without a zone
    the time is UTC, so the result does not depend on the session time zone.
    """
    c = _col(c)
    zone = F.substring(c, 20, 6)
    zoned = F.concat(F.substring(c, 1, 19), F.when(zone == "", F.lit("Z")).otherwise(zone))
    return F.when(c.rlike(HIRE_TIME_SHAPE), F.try_to_timestamp(zoned, F.lit(_ZONED_FORMAT)))


def at_or_before(ts: Column | str, instant: datetime) -> Column:
    """True when the instant is known and not after ``instant``; never NULL."""
    return F.coalesce(_col(ts) <= F.lit(instant), F.lit(False))


def all_true(*conditions: Column) -> Column:
    """Conjunction that treats a NULL operand as False."""
    out = F.lit(True)
    for cond in conditions:
        out = out & F.coalesce(cond, F.lit(False))
    return out
