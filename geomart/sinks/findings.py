"""Reporting of validation findings for input files."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def report_findings(findings: DataFrame, path: str) -> int:
    """Append ``file_name`` and ``problem`` rows to ``path`` as JSON Lines, log the first, and return the row count."""
    metrics = Observation()
    first_finding = F.min(F.concat_ws(": ", "file_name", "problem"))
    observed = findings.observe(
        metrics, F.count("*").alias("files"), first_finding.alias("first")
    )
    observed.withColumn("reported_at", F.current_timestamp()).write.json(path, "append")
    if metrics.get["files"]:
        log.warning(
            "%(files)s file(s) with problems, listed in %(path)s; %(first)s",
            {**metrics.get, "path": path},
        )
    return metrics.get["files"]
