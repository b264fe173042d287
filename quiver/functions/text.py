"""Text rules for keys, readings and paths, as Spark column expressions.

Everything here stays inside the JVM (no Python UDFs), so the expressions
take part in whole-stage code generation and filter pushdown.

Java regular expressions treat ``$`` as "end of input or before a final line
terminator", which would accept ``"1.5\\r"``. Patterns here anchor with ``\\z``
so a trailing carriage return or newline is never ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell is addressed by these three columns.
CELL_KEY = ["row_key", "family", "qualifier"]

# Condition labels a record may carry, compared exactly.
STATUSES = ("normal", "inner", "outer")

# Non-finite readings written the way the JVM prints them.
SPECIAL_READINGS = ("NaN", "Infinity", "-Infinity")

# A plain decimal reading: optional sign, digits, optional fraction and
# optional exponent; no spaces, commas or other characters.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_DIGITS = r"^[0-9]+\z"
_SEPARATORS = r"[/\\]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits; false for null."""
    c = _col(c)
    return F.coalesce(c.rlike(_DIGITS), F.lit(False))


def is_reading(c: Column | str) -> Column:
    """True for a finite decimal within double range, or NaN/Infinity/-Infinity.

    Null text is not a reading. A decimal that overflows a double (such as
    ``1e400`` or a 3,000-digit integer) is rejected.
    """
    c = _col(c)
    finite = c.rlike(DECIMAL_PATTERN) & (F.abs(c.try_cast("double")) != F.lit(float("inf")))
    return F.coalesce(finite | c.isin(*SPECIAL_READINGS), F.lit(False))


def parse_reading(c: Column | str) -> Column:
    """The reading as a double when :func:`is_reading` holds, else null."""
    c = _col(c)
    return (
        F.when(c == "NaN", F.lit(float("nan")))
        .when(c == "Infinity", F.lit(float("inf")))
        .when(c == "-Infinity", F.lit(float("-inf")))
        .when(is_reading(c), c.try_cast("double"))
    )


def reading_text(c: Column | str) -> Column:
    """A double as text that parses back to the same double.

    Spark prints non-finite values as NaN, Infinity and -Infinity.
    """
    return _col(c).cast("string")


def pad_seq(c: Column | str) -> Column:
    """Position as decimal text zero-padded to at least 7 digits.

    Longer numbers keep all their digits (``10000000`` stays 8 digits). A null
    position gives null rather than the text ``null``.
    """
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%07d", c))


def base_name(path: Column | str) -> Column:
    """The last path component; both ``/`` and ``\\`` separate components."""
    return F.element_at(F.split(_col(path), _SEPARATORS, -1), -1)


def strip_mat_suffix(name: Column | str) -> Column:
    """Remove one final ``.mat`` (case-sensitive); other names stay unchanged."""
    return F.regexp_replace(_col(name), r"\.mat\z", "")


def recording_name(path: Column | str) -> Column:
    """Recording named by a file: its base name with one final ``.mat`` removed."""
    return strip_mat_suffix(base_name(path))


def parent_dir(path: Column | str) -> Column:
    """The path up to (not including) its last separator; empty if it has none."""
    return F.regexp_extract(_col(path), r"(?s)^(.*)[/\\]", 1)


def ends_with_mat(path: Column | str) -> Column:
    """True when the path ends in ``.mat`` exactly (``.MAT`` and ``.mat.bak`` do not)."""
    return F.coalesce(_col(path).endswith(".mat"), F.lit(False))


def ancestor_dirs(path: Column | str) -> Column:
    """Every proper directory prefix of a path, ending just before a separator.

    ``E:\\a\\b/c.mat`` gives ``E:``, ``E:\\a`` and ``E:\\a\\b``. Joining these
    prefixes against directory names turns a "path lies under directory"
    theta join into an equi-join.
    """
    p = _col(path)
    parts = F.split(p, _SEPARATORS, -1)
    # The prefix ending before separator i is the first i parts, their
    # lengths summed, plus the i - 1 separators between them.
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda i: F.substring(
            p,
            1,
            F.aggregate(F.slice(parts, 1, i), F.lit(0), lambda acc, x: acc + F.length(x)) + i - 1,
        ),
    )
    # sequence(1, 0) counts down, so a path without separators needs a guard.
    return F.when(F.size(parts) > 1, prefixes).otherwise(F.array().cast("array<string>"))
