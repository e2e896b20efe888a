"""Parsing of delimited lists and free-text fields in action and catalogue rows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    regexp_replace,
    split,
    substring_index,
    when,
)

from slotrank.functions.columns import ColumnOrName, as_column

PRICE_DIGITS = 9


def split_list(text: ColumnOrName) -> Column:
    """Split pipe-delimited text, keeping elements as is. Null or empty text yields an empty array."""
    return when(as_column(text) != "", split(text, r"\|")).otherwise(array())


def split_tags(text: ColumnOrName) -> Column:
    """Split pipe-delimited text and drop empty elements."""
    return array_remove(split_list(text), "")


def is_digits(text: Column, max_digits: int) -> Column:
    return text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z")


def is_numeric(text: ColumnOrName) -> Column:
    """Return whether the text consists only of Unicode numeric characters, as item ids do."""
    return as_column(text).rlike(r"\A\p{N}+\z")


def parse_price(text: Column) -> Column:
    """Parse an unsigned integer price; return null for anything else."""
    return when(is_digits(text, PRICE_DIGITS), text.try_cast("int"))


def extract_country(city: ColumnOrName) -> Column:
    """Return the trimmed text after the last comma of ``City, Country``, or the whole trimmed text if it has none."""
    return regexp_replace(
        substring_index(city, ",", -1), r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""
    )
