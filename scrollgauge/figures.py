"""Job metrics, reported through the ``scrollgauge`` logger."""

import logging
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger("scrollgauge")

Metrics = dict[str, Any]


def log_metrics(step: str, **figures: Any) -> Metrics:
    """Log a step's metrics at INFO level and return them.

    Handlers that export metrics can read the log record's ``step`` and ``figures`` attributes.
    """
    message = ", ".join(f"{name}={value}" for name, value in figures.items())
    log.info("%s: %s", step, message, extra={"step": step, "figures": figures})
    return figures


def count_rows_by_class(df: DataFrame, column: str) -> dict[Any, int]:
    """Count rows per value of a low-cardinality column, such as a tier, label or split."""
    return dict(df.groupBy(column).count().collect())
