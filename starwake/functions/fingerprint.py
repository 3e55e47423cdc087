"""Row hash for detecting changes in tracked columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwake.sources.schemas import TRACKED_COLUMNS


def fingerprint(columns: Sequence[str] = TRACKED_COLUMNS) -> Column:
    """Return the MD5 hex digest of the columns, each encoded as `<length>:<value>` or `~` if null.

    The length prefix distinguishes ("ab", "c") from ("a", "bc"), and null from an empty string.
    """
    string_cols = [F.col(column).cast("string") for column in columns]
    encoded_cols = [
        F.coalesce(
            F.concat(F.length(value).cast("string"), F.lit(":"), value), F.lit("~")
        )
        for value in string_cols
    ]
    return F.md5(F.concat(*encoded_cols))
