"""Parse labels from JSON arrays and normalize them for comparison in reports.

A label is a string element with surrounding spaces (U+0020 only) trimmed and A-Z lowercased.
Tabs, non-breaking spaces and the case of accented letters remain significant. Empty
labels are dropped, and null, malformed or non-array input yields no labels.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from downrange.functions import ColumnOrName
from downrange.functions.json_text import string_elements


def as_label(text: ColumnOrName) -> Column:
    """Normalize a label by trimming spaces and lowercasing only A-Z."""
    is_ascii = F.length(text) == F.octet_length(text)
    ascii_lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.trim(F.when(is_ascii, F.lower(text)).otherwise(ascii_lowercased))


def parse_labels(json_array: ColumnOrName) -> Column:
    """Parse a JSON array into labels, keeping duplicates; return null for other input."""
    names = F.filter(string_elements(json_array), lambda name: F.trim(name) != "")
    return F.transform(names, as_label)


def parse_distinct_labels(json_array: ColumnOrName) -> Column:
    """Parse a JSON array into deduplicated labels; return null for other input."""
    return F.array_distinct(parse_labels(json_array))
