"""Fixed parts of a corpus by document id, for held-out measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_part(doc_id: Column, part: int, parts: int) -> Column:
    """Whether a document is in one of ``parts`` equal parts; one without an id is in none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
