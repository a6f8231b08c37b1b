"""Join helpers.

Only dimensions whose size is bounded by construction (the source date
dimension, the generated calendar, household and income-band lookups) are
broadcast, and even then only after a row count confirms the bound. Larger
sides fall back to Spark's own choice (sort-merge, or an adaptive broadcast
when runtime statistics show a small side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension we broadcast by hand; at ~100 bytes a row this is a few MB.
MAX_BROADCAST_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else return it unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def left_lookup(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str, spread: str) -> DataFrame:
    """Left join ``df`` to ``lookup`` on ``left_key == right_key``, with NULL keys spread by column ``spread``.

    A NULL key never matches, yet a sort-merge join would send every such row to one partition. Each
    gets a text of its own as key instead, which no lookup key equals.
    """
    own = F.coalesce(df[left_key].cast("string"), F.concat(F.lit("none-"), df[spread].cast("string")))
    return df.join(lookup, own == lookup[right_key].cast("string"), "left")
