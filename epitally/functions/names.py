"""Normalize and parse `item/unit` names, which producers format inconsistently."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, translate, trim, when

# The full-width forms of printable ASCII are U+FF01 to U+FF5E; the full-width space is U+3000.
_ASCII = "".join(map(chr, range(0x21, 0x7F))) + " "
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F))) + "　"


def normalize_name(name: Column | str) -> Column:
    """Convert full-width characters to ASCII, lowercase ASCII letters and trim spaces."""
    return trim(
        translate(
            name,
            _FULL_WIDTH + string.ascii_uppercase,
            _ASCII.lower() + string.ascii_lowercase,
        )
    )


def extract_unit(name: Column) -> Column:
    """Return the substring after the last slash, or an empty string if `name` has no slash."""
    return when(name.contains("/"), substring_index(name, "/", -1)).otherwise("")
