"""Normalisation of free-text addresses."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def single_line_address(address: str = "address") -> Column:
    """Replace each line feed in the address with a comma and a space."""
    return F.expr(f"replace({address}, chr(10), ', ')")


def address_key(address: str = "address") -> Column:
    """Build an address matching key by normalising line breaks, spacing and ASCII case."""
    lowercased = F.translate(
        single_line_address(address),
        string.ascii_uppercase + "\r",
        string.ascii_lowercase,
    )
    return F.trim(F.regexp_replace(lowercased, " {2,}", " "))
