"""Helpers for quoting column names and normalising spreadsheet headers."""

from __future__ import annotations

import re
import unicodedata
import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def snake_case(header: str) -> str:
    """The table name of a header: ``' Fecha Revisión'`` gives ``fecha_revision``."""
    unaccented = "".join(
        ch
        for ch in unicodedata.normalize("NFKD", header)
        if not unicodedata.combining(ch)
    )
    return re.sub(r"\W+", "_", unaccented.lower()).strip("_") or header.strip()


def extra_name(header: str) -> str:
    """Return the column name for a report's extra header, such as ``extra_latencia_e8528c19`` for ``Latencia``.

    The checksum prevents collisions between headers that differ only in case, whitespace or accents, regardless of
    arrival order.
    """
    return snake_case(f"extra {header} {zlib.crc32(header.encode()):08x}")


def is_extra(name: str) -> bool:
    return re.fullmatch(r"extra_(.*_)?[0-9a-f]{8}", name) is not None
