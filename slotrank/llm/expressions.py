"""Column expressions shared by the corpus operators. All are evaluated in the JVM."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    char_length,
    coalesce,
    from_json,
    lit,
    lower,
    octet_length,
    sequence,
    split,
    transform,
    translate,
    when,
)

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimiser may otherwise inline a column into the lambda that uses it, recomputing it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def constant(value: list | dict, spark_type: str) -> Column:
    """Build a nested literal, sending it to the JVM in one call. ``lit`` needs several calls per element."""
    return from_json(lit(json.dumps(value)), spark_type, {"mode": "FAILFAST"})


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which gives the same result much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == char_length(text), lower(text)).otherwise(
        translated
    )


def normalized_words(text: Column) -> Column:
    """Tokenize text into runs of digits, ASCII letters and non-ASCII characters, lowercasing A to Z.

    Null text yields an empty array.
    """
    return array_remove(
        split(ascii_lower(coalesce(text.cast("string"), lit(""))), _SEPARATORS), ""
    )


def indices(count: Column) -> Column:
    """Return the integers 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )
