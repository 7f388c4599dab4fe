"""Column expressions for the line, field and token rules.

Sensor lines are ``id,temperature,timestamp`` without quoting or header. Text
lines are split into words at every single white-space character. Both rules
follow the JVM string semantics the producing systems use, expressed with
built-in Spark functions so that they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the JVM treats as white space (``Character.isWhitespace``), which is
# what ``String.strip`` removes: U+0009-U+000D, U+001C-U+001F, and the Unicode
# space, line and paragraph separators except the no-break ones (U+00A0, U+2007,
# U+202F). U+FEFF is not white space.
JVM_WHITESPACE = (
    "\t\n\u000b\u000c\r"
    "\u001c\u001d\u001e\u001f"
    " \u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a"
    "\u2028\u2029\u205f\u3000"
)

# Word delimiters of the token rule: space, tab, line feed, vertical tab, form
# feed and carriage return (the JVM regex class ``\s``).
WORD_DELIMITERS = " \t\n\u000b\u000c\r"
WORD_DELIMITER_PATTERN = "[ \\t\\n\\x0B\\f\\r]"

# JVM double literal grammar (``Double.valueOf``): optional sign, then NaN,
# Infinity, a decimal literal with optional exponent, or a hexadecimal literal
# with binary exponent; decimal and hex forms may end in a d/D/f/F suffix.
DOUBLE_LITERAL = (
    "[+-]?(NaN|Infinity|("
    "([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    "|0[xX]([0-9a-fA-F]+\\.?|[0-9a-fA-F]*\\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
    ")[fFdD]?)"
)
JVM_DOUBLE_PATTERN = "^" + DOUBLE_LITERAL + "\\z"

# JVM long literal grammar (``Long.parseLong``): optional sign and ASCII digits.
LONG_LITERAL = "[+-]?[0-9]+"
JVM_LONG_PATTERN = "^" + LONG_LITERAL + "\\z"


def jvm_strip(col: Column) -> Column:
    """Remove leading and trailing JVM white space, as ``String.strip`` does."""
    return F.btrim(col, F.lit(JVM_WHITESPACE))


def split_keep_inner(col: Column, delimiters: str, pattern: str) -> Column:
    """Split like the JVM's ``String.split(regex)`` with a one-character pattern.

    An empty string gives one empty element; otherwise trailing delimiters are
    dropped, a string that is then empty gives no element, and the rest is split
    at every single delimiter, keeping inner and leading empty elements.
    """
    body = F.rtrim(col, F.lit(delimiters))
    return (
        F.when(col == F.lit(""), F.array(F.lit("")))
        .when(body == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(body, pattern, -1))
    )


def split_words(col: Column) -> Column:
    """Tokens of a text line: split at each single white-space delimiter."""
    return split_keep_inner(col, WORD_DELIMITERS, WORD_DELIMITER_PATTERN)


def split_fields(col: Column) -> Column:
    """Raw comma-separated fields of a line, neither stripped nor typed."""
    return split_keep_inner(col, ",", ",")


def jvm_double(text: Column) -> Column:
    """The double a JVM parser reads from ``text``; NULL when it would throw.

    The grammar check comes first because Spark's cast also accepts forms the
    JVM rejects (``inf``, ``nan``, surrounding blanks).
    """
    return F.when(text.rlike(JVM_DOUBLE_PATTERN), text.try_cast("double"))


def jvm_long(text: Column) -> Column:
    """The long a JVM parser reads from ``text``; NULL when it would throw."""
    return F.when(text.rlike(JVM_LONG_PATTERN), text.try_cast("bigint"))
