"""JVM text of doubles: ``Double.toString`` layout with shortest round-trip digits.

Spark renders doubles through the JVM it runs on, and before Java 19 that output
is not always the shortest (``1.0E23`` prints as ``9.999999999999999E22``). The
rendering here takes the shortest digits that read back to the same double, as
Python's ``repr`` does, and lays them out as the JVM does: plain decimal for
magnitudes in [10^-3, 10^7), otherwise ``d.dddE<exp>``; at least one digit after
the point; ``NaN``, ``Infinity``, ``-Infinity``, ``0.0`` and ``-0.0`` spelled out.

``jvm_double_text`` is a column expression; ``format_jvm_double`` is the same rule for
callers' own Python functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_jvm_double(x: float) -> str:
    """Render one double in JVM ``Double.toString`` layout with shortest digits."""
    if x != x:
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    mantissa, _, exp_text = repr(abs(x)).partition("e")
    whole, _, frac = mantissa.partition(".")
    digits = (whole + frac).lstrip("0")
    # Decimal exponent of the first significant digit.
    if whole != "0":
        exponent = len(whole) - 1
    else:
        exponent = -(len(frac) - len(frac.lstrip("0"))) - 1
    exponent += int(exp_text) if exp_text else 0
    digits = digits.rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if exponent < 0:
            text = "0." + "0" * (-exponent - 1) + digits
        elif len(digits) <= exponent + 1:
            text = digits + "0" * (exponent + 1 - len(digits)) + ".0"
        else:
            text = digits[: exponent + 1] + "." + digits[exponent + 1 :]
    else:
        text = digits[0] + "." + (digits[1:] or "0") + "E" + str(exponent)
    return sign + text


#: The smallest double of full precision, and the digits with which any two decimals of it are told apart.
SMALLEST_NORMAL, SURE_DIGITS = 2.2250738585072014e-308, 15


def _fewest_digits(magnitude: Column) -> Column:
    """Text of a positive double below 10^-3 or from 10^7 on, with as few digits as read back to it.

    The JVM's own digits read back, but may be too many. They are cut to shorter lengths, once
    down and once up; the first result that reads back is taken. Below 15 digits nothing needs to be
    tried, since a shorter number that reads back is also found with zeros at its end.
    """

    def shortest(given: Column) -> Column:
        digits, exponent, size = given["digits"], given["exponent"], F.length(given["digits"])

        def cut(length: Column) -> Column:
            kept, up = F.left(digits, length).cast("long"), (F.substr(digits, length + 1) >= "5").cast("long")
            unit = (exponent - length + 1).alias("unit")
            return F.array(*[F.struct(n.cast("string").alias("digits"), unit) for n in (kept + up, kept + 1 - up)])

        def reads_back(number: Column) -> Column:
            return F.concat(number["digits"], F.lit("E"), number["unit"].cast("string")).cast("double") == given["value"]

        first = F.when(given["value"] < SMALLEST_NORMAL, 1).otherwise(F.least(F.lit(SURE_DIGITS), size))
        return F.get(F.filter(F.flatten(F.transform(F.sequence(first, size), cut)), reads_back), F.lit(0))

    def written(best: Column) -> Column:
        shown = F.rtrim(best["digits"], F.lit("0"))
        power = best["unit"] + F.length(best["digits"]) - 1
        fraction = F.when(F.length(shown) > 1, F.substr(shown, F.lit(2))).otherwise("0")
        return F.concat(F.left(shown, F.lit(1)), F.lit("."), fraction, F.lit("E"), power.cast("string"))

    parts = F.split(magnitude.cast("string"), "E")
    # A double from 10^16 on is a whole number, whose digits are known exactly while it fits a long.
    exact = F.when(magnitude.between(1e16, 9e18), magnitude.cast("long").cast("string"))
    digits = F.rtrim(F.coalesce(exact, F.replace(F.get(parts, F.lit(0)), F.lit("."), F.lit(""))), F.lit("0"))
    given = F.struct(magnitude.alias("value"), digits.alias("digits"), F.get(parts, F.lit(1)).cast("int").alias("exponent"))
    # Each step is an array of one element, so that what it uses several times is computed once.
    return F.get(F.transform(F.transform(F.array(given), shortest), written), F.lit(0))


def jvm_double_text(col: Column) -> Column:
    """JVM text of a DOUBLE column; NULL stays NULL.

    From 10^-3 to 10^16 the JVM's own text has the fewest digits. Below and from 10^19 on, the last
    digit is in about one of 200,000 cases not the closest of those that read back.
    """
    magnitude = F.abs(col)
    corrected = ((magnitude >= 1e16) & (magnitude < float("inf"))) | ((magnitude < 1e-3) & (magnitude > 0))
    sign = F.when(col < 0, "-").otherwise("")
    return F.when(corrected, F.concat(sign, _fewest_digits(magnitude))).otherwise(col.cast("string"))
