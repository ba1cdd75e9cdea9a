"""The room address key shared by the run and location models."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The seven address parts of a course run, in the order the key concatenates them.
ADDRESS_PARTS = (
    "address_block", "address_street", "address_floor", "address_unit",
    "address_building", "address_postal_code", "address_room",
)


def address_key(*parts) -> Column:
    """Lower-case hex MD5 of the parts joined with no separator; NULL if any part is NULL.

    With no separator, (1, 23) and (12, 3) share a key, so the key is not unique
    per address. ``concat`` already returns NULL when any input is NULL.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in (parts or ADDRESS_PARTS)]
    return F.md5(F.concat(*cols))


def complete_address():
    """True when all seven parts are non-NULL; blank parts pass."""
    cond = F.lit(True)
    for part in ADDRESS_PARTS:
        cond = cond & F.col(part).isNotNull()
    return cond
