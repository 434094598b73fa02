"""Surrogate key generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(namespace: str, source_id: Column | str) -> Column:
    """Generate a deterministic, name-based UUID from ``namespace`` and ``source_id``.

    A random UUID would change whenever a task is retried or a batch replayed. This one depends only
    on its arguments; ``namespace`` prevents id collisions between feeds.
    """
    digest = F.md5(F.concat_ws(":", F.lit(namespace), source_id))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
