"""The line, field and token rules as plain Python, for user functions.

These are the per-record forms of the column expressions in ``text_rules``,
for operators that apply a caller's function to each line (``map_records`` and
friends). They share the same literal grammars.
"""

from __future__ import annotations

import re

from thermoline.functions.text_rules import DOUBLE_LITERAL, JVM_WHITESPACE, LONG_LITERAL, WORD_DELIMITERS

_DOUBLE = re.compile(DOUBLE_LITERAL)
_LONG = re.compile(LONG_LITERAL)
_WORD_SPLIT = re.compile("[" + re.escape(WORD_DELIMITERS) + "]")
_LONG_MIN, _LONG_MAX = -(1 << 63), (1 << 63) - 1


class LineRejected(ValueError):
    """Raised by a record function to send its input to the quarantine output."""

    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def split_keep_inner(value: str, delimiter_pattern: re.Pattern, delimiters: str) -> list[str]:
    """JVM ``String.split`` with a one-character pattern: trailing empties dropped."""
    if value == "":
        return [""]
    body = value.rstrip(delimiters)
    return delimiter_pattern.split(body) if body else []


def split_fields(value: str) -> list[str]:
    """Raw comma-separated fields of a line."""
    if value == "":
        return [""]
    body = value.rstrip(",")
    return body.split(",") if body else []


def split_words(value: str) -> list[str]:
    """Tokens of a text line at each single white-space delimiter."""
    return split_keep_inner(value, _WORD_SPLIT, WORD_DELIMITERS)


def jvm_strip(text: str) -> str:
    return text.strip(JVM_WHITESPACE)


def parse_double(text: str) -> float | None:
    """The double a JVM parser reads from ``text``, or None if it would throw."""
    if not _DOUBLE.fullmatch(text):
        return None
    body = text[:-1] if text[-1] in "dDfF" and "Infinity" not in text and "NaN" not in text else text
    unsigned = body.lstrip("+-")
    negative = body.startswith("-")
    if unsigned == "NaN":
        return float("nan")
    if unsigned == "Infinity":
        return float("-inf") if negative else float("inf")
    if unsigned[:2] in ("0x", "0X"):
        try:
            value = float.fromhex(unsigned)
        except OverflowError:
            value = float("inf")
        return -value if negative else value
    return float(body)


def parse_long(text: str) -> int | None:
    """The long a JVM parser reads from ``text``, or None if it would throw."""
    if not _LONG.fullmatch(text):
        return None
    digits = text.lstrip("+-").lstrip("0")
    if len(digits) > 19:
        return None
    value = int(digits or "0") * (-1 if text.startswith("-") else 1)
    return value if _LONG_MIN <= value <= _LONG_MAX else None


def parse_sensor_line(value: str) -> tuple[str, float, int]:
    """``(id, temperature, ts_ms)`` of a sensor line, or ``LineRejected(reason)``."""
    fields = split_fields(value)
    if len(fields) < 3:
        raise LineRejected("too_few_fields")
    temperature = parse_double(jvm_strip(fields[1]))
    if temperature is None:
        raise LineRejected("bad_temperature")
    ts_ms = parse_long(jvm_strip(fields[2]))
    if ts_ms is None:
        raise LineRejected("bad_timestamp")
    return jvm_strip(fields[0]), temperature, ts_ms
