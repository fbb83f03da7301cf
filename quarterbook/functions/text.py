"""Column expressions for cleaning and comparing cell text and organisation names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    btrim,
    coalesce,
    greatest,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    translate,
    trim,
    when,
)

from quarterbook.conventions import FOOTNOTE_PATTERN

from quarterbook.functions import ColumnOrName, as_column

# Code points with the Unicode White_Space property. Spark's `trim` removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# The suffix that disambiguates same-named organisations in the history: " - 2017 iteration".
ITERATION_PATTERN = r"(?U)\s*-\s*\d{4}\s*iteration\s*"


def strip_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace from `text`, including non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def blank_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def strip_footnote(name: ColumnOrName, pattern: str = FOOTNOTE_PATTERN) -> Column:
    """Strip `name` and remove its last footnote marker: "Office 2 3" becomes "Office 2"."""
    return strip_text(regexp_replace(strip_text(name), pattern, ""))


def _substitute(name: Column, old: Column, new: Column) -> Column:
    replaced = strip_text(replace(name, old, coalesce(new, lit(""))))
    return when(name.contains(old), replaced).otherwise(name)


def remove_literals(name: Column, removals: ColumnOrName) -> Column:
    """Remove an array of literals from a stripped `name` in order, stripping after each."""
    return aggregate(
        coalesce(removals, array()),
        name,
        lambda acc, old: _substitute(acc, old, lit("")),
    )


def replace_literals(name: Column, replacements: ColumnOrName) -> Column:
    """Apply `(old_text, new_text)` rules to a stripped `name` in order, stripping after each."""
    return aggregate(
        coalesce(replacements, array()),
        name,
        lambda acc, rule: _substitute(acc, rule["old_text"], rule["new_text"]),
    )


def strip_iteration_suffix(name: ColumnOrName) -> Column:
    """Remove suffixes such as " - 2017 iteration" wherever they occur in `name`."""
    name = as_column(name)
    stripped = regexp_replace(name, ITERATION_PATTERN, "")
    return when(name.contains("iteration"), stripped).otherwise(name)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def snake_case(header: ColumnOrName) -> Column:
    """A header as a column name: "Ministerial department?" gives "ministerial_department"."""
    return btrim(regexp_replace(ascii_lower(header), "[^a-z0-9]+", "_"), lit("_"))


def plain_form(name: ColumnOrName) -> Column:
    """Normalise `name`: lowercase ASCII, replace "&" with "and", collapse and trim whitespace."""
    expanded = replace(ascii_lower(name), lit("&"), lit("and"))
    return trim(regexp_replace(expanded, r"(?U)\s+", " "))


def words(plain: ColumnOrName) -> Column:
    """Extract the distinct alphanumeric tokens from `plain`."""
    return array_distinct(regexp_extract_all(plain, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def trigrams(plain: ColumnOrName) -> Column:
    """Extract the distinct trigrams from `plain`; empty if it has fewer than three code points."""
    return array_distinct(regexp_extract_all(plain, lit("(?s)(?=(...))."), 1))


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Jaccard similarity of two duplicate-free arrays; 0 if both are empty."""
    overlap = size(array_intersect(left, right))
    return overlap / greatest(size(left) + size(right) - overlap, lit(1))
