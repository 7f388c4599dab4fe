"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust their score.

``spans`` is a column expression of built-in functions. Each text is judged where it is read:
nothing is shuffled, and no row goes to a Python worker.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters before and after a span in which words adjust its score, and by how much.
NEARBY_CHARS, RAISED, LOWERED = 40, 0.3, 0.1
#: Spans of a lower score are left out.
THRESHOLD = 0.5

#: Length of an IBAN by country, from the public registry.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS", 23: "AE GI IL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT",
    26: "IS TR", 27: "FR GR IT MC SM", 28: "AL AZ CY DO GT HU LB PL", 29: "BR PS QA UA", 30: "JO KW MU", 31: "MT SC",
}
IBAN = "|".join(f"(?:{'|'.join(names.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, names in IBAN_LENGTHS.items())
PHONE_WORDS = "phone|tel|call|fax|mobile|cell|telefon|handy|t[ée]l[ée]phone|appel|tel[ée]fono|m[óo]vil"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def anything(value: Column) -> Column:
    return F.lit(True)


def card_number(value: Column) -> Column:
    """14 to 19 digits whose last one is the Luhn check digit of the others."""
    return F.length(digits(value)).between(14, 19) & F.call_function("luhn_check", digits(value))


def address_parts(value: Column) -> Column:
    """Four parts of at most 255."""
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def phone_digits(value: Column) -> Column:
    return F.length(digits(value)).between(10, 15)


def iban_number(value: Column) -> Column:
    """With its first four characters at the end and letters as 10 to 35, the number is 1 modulo 97."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    remainder = F.aggregate(
        F.split(turned, ""), F.lit(0),
        lambda r, c: F.when(c.between("0", "9"), r * 10 + F.ascii(c) - 48).otherwise(r * 100 + F.ascii(c) - 55) % 97,
    )
    return remainder == 1


class Kind(NamedTuple):
    """A kind of personal data. Patterns run in time proportional to the text, also on long runs of one character."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    #: Words nearby that raise and that lower the score.
    raising: str
    lowering: str = "example|sample|version|order|invoice|serial|isbn"


#: In the order in which spans that start at the same character are listed. A confirmed span of the
#: first four kinds is kept whatever stands near it; the others need a checksum or a word nearby.
KINDS = [
    Kind(
        "email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", anything, 0.6,
        "e-?mail|mail|contact|kontakt|courriel|correo",
    ),
    Kind("ip", r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", address_parts, 0.6, "ip|address|adresse|direcci[óo]n|server|host"),
    Kind(
        "card", r"(?=[0-9])(?<![0-9][ -]?)[0-9](?:[ -]?[0-9]){13,}+", card_number, 0.6,
        "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
    ),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", phone_digits, 0.6, PHONE_WORDS),
    Kind("iban", rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])", iban_number, 0.7, "iban|bank|account|konto|compte|cuenta"),
    Kind("ssn", r"(?=[0-9]{3}-)(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", anything, 0.3, "ssn|social security"),
    Kind(
        "local_phone", r"(?=[0-9(][0-9]{2})(?<![0-9+().-])(?<![0-9][ ])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])", anything, 0.3,
        PHONE_WORDS,
    ),
]

#: Numbers that are summed at a time, see ``running_sums``.
SUMMED = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _appended_sums(values: Column) -> Column:
    nothing = F.struct(F.lit(0).cast("long").alias("last"), F.array().cast("array<bigint>").alias("sums"))

    def add(state: Column, value: Column) -> Column:
        total = state["last"] + value
        return F.struct(total.alias("last"), F.concat(state["sums"], F.array(total)).alias("sums"))

    return F.aggregate(values, nothing, add, lambda state: state["sums"])


def running_sums(values: Column) -> Column:
    """Running sums of an array of longs that is not empty.

    Appending copies an array, so sums are appended within runs of SUMMED numbers, and
    those of earlier runs are added afterwards.
    """
    run_numbers = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / SUMMED).cast("int"))
    runs = F.transform(run_numbers, lambda n: _appended_sums(F.slice(values, n * SUMMED + 1, F.lit(SUMMED))))

    def shifted(sums: Column) -> Column:
        upto = _appended_sums(F.transform(sums, lambda s: F.element_at(s, -1)))
        return let(upto, lambda u: F.flatten(F.transform(
            sums, lambda s, n: F.transform(s, lambda x: x + F.get(u, n) - F.element_at(s, -1))
        )))

    return let(runs, shifted)


def _near(words: str, before: Column, after: Column) -> Column:
    pattern = rf"(?i)(?<!\p{{L}})(?:{words})(?!\p{{L}})"
    return (before.rlike(pattern) | after.rlike(pattern)).cast("double")


def _kind_spans(text: Column, place: int, kind: Kind) -> Column:
    """Spans of one kind that reach the threshold."""

    def judged(found: Column, between: Column) -> Column:
        steps = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda f, b: (F.length(f) + F.length(b)).cast("long"))
        parts = F.arrays_zip(
            found.alias("value"), F.slice(between, F.lit(1), F.size(found)).alias("before"),
            F.slice(between, F.lit(2), F.size(found)).alias("after"), running_sums(steps).alias("end"),
        )

        def span(p: Column) -> Column:
            before, after = F.right(p["before"], F.lit(NEARBY_CHARS)), F.left(p["after"], F.lit(NEARBY_CHARS))
            score = kind.score + RAISED * _near(kind.raising, before, after) - LOWERED * _near(kind.lowering, before, after)
            return F.struct(
                (p["end"] - F.length(p["value"])).alias("start"), F.lit(place).alias("place"), p["end"].alias("end"),
                F.lit(kind.name).alias("kind"), F.round(score, 2).alias("score"),
            )

        spans = F.transform(F.filter(parts, lambda p: kind.confirmed(p["value"])), span)
        return F.filter(spans, lambda s: s["score"] >= THRESHOLD)

    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    spans = let(found, lambda f: let(F.split(text, kind.pattern, -1), lambda b: judged(f, b)))
    return F.when(text.rlike(kind.pattern), spans)


def spans(text: Column | str) -> Column:
    """Personal data in a text: an array of ``start``, ``end`` (characters from 0, end exclusive), ``kind`` and ``score`` (0 to 1).

    Spans are ordered by start, then as KINDS lists them. Those of one kind never overlap;
    those of different kinds may. Words count as nearby up to the next match of the same
    kind. Null and empty texts have no spans.
    """
    text = F.col(text) if isinstance(text, str) else text
    kinds = F.array(*[_kind_spans(text, n, kind) for n, kind in enumerate(KINDS)])
    ordered = F.sort_array(F.flatten(F.filter(kinds, lambda k: k.isNotNull())))
    return F.transform(ordered, lambda s: F.struct(s["start"], s["end"], s["kind"], s["score"]))
