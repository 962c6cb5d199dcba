"""Checksum and format validation for identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    substr,
    substring,
    transform,
    when,
)

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Return whether a string's digits pass the Luhn checksum used by payment cards."""

    def compute_term(character: Column, index: Column) -> Column:
        digit = F.ascii(character) - ord("0")
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), compute_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Return whether a string's uppercase letters and digits pass the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(value, lit(5)), substring(value, 1, 4))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


def has_four_octets(value: Column) -> Column:
    """Return whether a string is four octets (0-255) separated by ``.`` or ``[.]``."""
    return value.rlike(rf"^(?>{_OCTET}(?:\.|\[\.\])){{3}}{_OCTET}$")
