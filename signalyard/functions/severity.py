"""Log severity vocabulary: logger level words and OTLP severity numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Logger level words and the OTLP severity (number, text) each one maps to.
LEVEL_SEVERITY = {
    "verbose": (1, "TRACE"),
    "debug": (5, "DEBUG"),
    "log": (9, "INFO"),
    "warn": (13, "WARN"),
    "error": (17, "ERROR"),
    "fatal": (21, "FATAL"),
}
# Severity given to a level word outside the vocabulary (and to a null level).
DEFAULT_SEVERITY = (9, "INFO")

# Records at or above this severity number are errors (ERROR 17-20, FATAL 21-24).
ERROR_SEVERITY = 17


def _level_map(index: int) -> Column:
    pairs = []
    for word, sev in LEVEL_SEVERITY.items():
        pairs += [F.lit(word), F.lit(sev[index])]
    return F.create_map(*pairs)


def severity_number(level: Column) -> Column:
    """Severity number of a level word, matched exactly (case and spaces count)."""
    return F.coalesce(F.try_element_at(_level_map(0), level),
                      F.lit(DEFAULT_SEVERITY[0])).cast("int")


def severity_text(level: Column) -> Column:
    """Severity text of a level word; unknown words and null become INFO."""
    return F.coalesce(F.try_element_at(_level_map(1), level), F.lit(DEFAULT_SEVERITY[1]))
