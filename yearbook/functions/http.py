"""HTTP status predicates for downloads. A null status indicates a transport error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rate limiting and transient server errors, where a retry may succeed.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
MAX_ATTEMPTS = 5


def is_success_status(status_col: str = "status") -> Column:
    """Return true if the status is below 400. The result is never null."""
    return F.isnotnull(status_col) & (F.col(status_col) < 400)


def is_retryable_status(status_col: str = "status") -> Column:
    """Return true for transport errors and retryable statuses. The result is never null."""
    return F.isnull(status_col) | F.col(status_col).isin(*RETRYABLE_STATUSES)
