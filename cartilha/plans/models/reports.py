"""Report model evaluation metrics for the holdout year."""

import logging

from pyspark.sql import DataFrame

from cartilha.sources.lake import Lake

log = logging.getLogger(__name__)


def write_accuracy_report(lake: Lake, name: str, metrics: DataFrame) -> DataFrame:
    """Write the metrics, one row per method, to `reports/NAME` and log them."""
    report = lake.store(metrics, "reports", name)
    if log.isEnabledFor(logging.INFO):
        for row in report.collect():
            log.info("%s: %s", name, row.asDict())
    return report
