"""Detect email addresses, IP addresses, payment card numbers and phone numbers in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from weekmart.llm.spans import find_match_spans

# Regex for each identifier kind. Possessive quantifiers and lookbehinds do not change what matches; they
# prevent quadratic time and stack overflows on very long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)


def find_identifiers(text: Column) -> Column:
    """Return an array of ``(start, rank, end, kind, value, replacement)``, sorted by start, then ``KINDS`` order.

    Each kind is matched independently, so spans of different kinds may overlap. A match that fails
    validation is dropped without retrying a shorter match. Null text yields an empty array.
    """
    matches = sort_array(concat(*(_find_matches(text, kind) for kind in KINDS)))
    return when(text.rlike("[0-9@]"), matches).otherwise(array())


def _find_matches(text: Column, kind: str) -> Column:
    def to_identifier_struct(match: Column) -> Column:
        return struct(
            match["start"].alias("start"),
            lit(KINDS.index(kind)).alias("rank"),
            match["end"].alias("end"),
            lit(kind).alias("kind"),
            _normalise_identifier(kind, match["value"]).alias("value"),
            lit(f"[{kind}]").alias("replacement"),
        )

    return transform(
        F.filter(
            find_match_spans(text, PATTERNS[kind]),
            lambda match: _is_valid(kind, match["value"]),
        ),
        to_identifier_struct,
    )


def _normalise_identifier(kind: str, value: Column) -> Column:
    """Return the canonical form of an identifier: digits only for cards and phones, otherwise lowercase."""
    return (
        regexp_replace(value, "[^0-9]", "")
        if kind in ("card", "phone")
        else lower(value)
    )


def _is_valid(kind: str, value: Column) -> Column:
    value = _normalise_identifier(kind, value)
    if kind == "ip":
        return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)
    if kind == "card":
        return when(length(value).between(12, 19), _passes_luhn(value))
    if kind == "phone":
        return length(value).between(9, 15)
    return lit(True)


def _passes_luhn(digits: Column) -> Column:
    def checksum_term(digit: Column, index: Column) -> Column:
        # Double every second digit from the right and sum the digits of the result.
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(digits), ""), checksum_term)
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10 == 0
