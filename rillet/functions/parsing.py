"""Column expressions that parse raw lines.

All rules are plain Spark SQL expressions, so they run inside whole-stage
code generation on batch and streaming plans alike.

Integer rule: an optional ``+`` or ``-`` then ASCII digits, nothing else (no
white space, no carriage return), within the 32-bit range.  Leading zeros are
allowed.  ``\\A`` and ``\\z`` anchor the whole string; ``$`` would also accept a
trailing line terminator.

Pair rule: split the line at every comma and drop trailing empty fields; at
least two fields must remain.  Field 0 is the key exactly as received, field 1
must pass the integer rule, further fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(line) -> Column:
    """The 32-bit value of an integer line, or null when the line breaks the rule."""
    line = _col(line)
    return F.when(line.rlike(INT_PATTERN), line.try_cast("int"))


def is_int(line) -> Column:
    """True when the line passes the integer rule (never null for non-null input)."""
    return parse_int(line).isNotNull()


def pair_has_two_fields(line) -> Column:
    """True when at least two fields remain after trailing empty fields are dropped."""
    return F.instr(F.regexp_replace(_col(line), r",+\z", ""), ",") > 0


def pair_key(line) -> Column:
    """Field 0 of a pair line, untouched."""
    return F.substring_index(_col(line), ",", 1)


def pair_value_text(line) -> Column:
    """Field 1 of a pair line as text (null when the line has no comma)."""
    return F.get(F.split(_col(line), ",", -1), 1)


def parse_pair_value(line) -> Column:
    """The 32-bit value of a pair line, or null when the line breaks the pair rule."""
    return F.when(pair_has_two_fields(line), parse_int(pair_value_text(line)))


def pair_error(line) -> Column:
    """Why a pair line fails: ``missing_field``, ``not_integer``, or null when valid."""
    return (F.when(~pair_has_two_fields(line), F.lit("missing_field"))
             .when(parse_int(pair_value_text(line)).isNull(), F.lit("not_integer")))


def int_error(line) -> Column:
    """Why an integer line fails (``not_integer``), or null when valid."""
    return F.when(parse_int(line).isNull(), F.lit("not_integer"))


def words(line) -> Column:
    """The words of a line as an array.

    Only U+0020 separates.  An empty line is one empty word; a line of only
    spaces has none; otherwise trailing spaces are dropped and every single
    space splits, so doubled spaces give empty words.  Tabs, carriage returns
    and other white space stay inside words.
    """
    line = _col(line)
    trimmed = F.rtrim(line)
    return (F.when(line.isNull(), F.array().cast("array<string>"))
             .when((line != "") & (trimmed == ""), F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ", -1)))


def upper_line(line) -> Column:
    """Full Unicode upper case, independent of locale (``ß`` -> ``SS``, ``ﬁ`` -> ``FI``)."""
    return F.upper(_col(line))


def render_pair(key, n) -> Column:
    """The text a console prints for a pair: ``(key,n)``."""
    return F.concat(F.lit("("), _col(key), F.lit(","), _col(n).cast("string"), F.lit(")"))
