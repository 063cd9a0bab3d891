"""Series identity and label helpers for metric samples.

A series is a metric name plus its whole label set. Labels arrive as text
``{k="v",...}``; they are parsed into a map once and rendered back with keys
sorted, so equal label sets always give the same series text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metric-name suffixes of cumulative counter series.
COUNTER_SUFFIXES = ("_count", "_sum", "_bucket", "_total")


def labels_map(labels: Column) -> Column:
    """map<string,string> from label text ``{k="v",...}`` (values hold no
    quotes or commas)."""
    inner = F.regexp_replace(labels, r"^\{|\}$", "")
    raw = F.str_to_map(inner, F.lit(","), F.lit("="))
    unquoted = F.transform_values(raw, lambda k, v: F.regexp_replace(v, r'^"|"$', ""))
    return F.map_filter(unquoted, lambda k, v: k != F.lit(""))


def render_labels(m: Column) -> Column:
    """Label map as ``{k="v",...}`` with keys in byte order."""
    entries = F.array_sort(F.map_entries(m))
    parts = F.transform(entries, lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"')))
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def label(m: Column, name: str) -> Column:
    """Value of one label, or the empty string when the series lacks it."""
    return F.coalesce(F.try_element_at(m, F.lit(name)), F.lit(""))


def full_match(value: Column, pattern: str) -> Column:
    """True when the whole of ``value`` matches ``pattern``; '.' also matches
    a newline."""
    return value.rlike(f"^(?s:{pattern})\\z")


def is_counter(metric: Column) -> Column:
    cond = None
    for suffix in COUNTER_SUFFIXES:
        c = metric.endswith(suffix)
        cond = c if cond is None else cond | c
    return cond


def is_5xx(status: Column) -> Column:
    """Status label of exactly three characters starting with '5'."""
    return status.rlike(r"^5..\z") & (F.length(status) == 3)
