"""Pseudonymisation and membership expressions."""

from __future__ import annotations

import os

from pyspark.sql import Column
from pyspark.sql import functions as F

from livetally.constants import NON_MEMBER, UNKNOWN_MEMBERSHIP


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def publishing_salt(salt: str | None) -> str:
    """The given salt, or else that of the environment variable LIVETALLY_SALT.
    There is no default: whoever knows the salt can match pseudonyms to ids."""
    found = salt or os.environ.get("LIVETALLY_SALT")
    if not found:
        raise ValueError("publishing needs a secret salt: pass one or set LIVETALLY_SALT")
    return found


def pseudonym(value: str | Column, salt: str) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 bytes of the value followed by the
    salt. A null value gives null (``concat`` keeps nulls)."""
    if not salt:
        raise ValueError("a pseudonymisation salt is required")
    return F.sha1(F.concat(_col(value), F.lit(salt)).cast("binary"))


def member_flag(membership: str | Column) -> Column:
    """Null for 'unknown', false for 'non-member', true for any other label
    (a null label included)."""
    m = _col(membership)
    return (
        F.when(m.eqNullSafe(F.lit(UNKNOWN_MEMBERSHIP)), F.lit(None).cast("boolean"))
        .when(m.eqNullSafe(F.lit(NON_MEMBER)), F.lit(False))
        .otherwise(F.lit(True))
    )


def is_member_chat(membership: str | Column) -> Column:
    """True unless the label is exactly 'non-member' or 'unknown'; never null."""
    m = _col(membership)
    return ~(m.eqNullSafe(F.lit(NON_MEMBER)) | m.eqNullSafe(F.lit(UNKNOWN_MEMBERSHIP)))
