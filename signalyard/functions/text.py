"""Text functions over log bodies: trace-ID links, templates, compact JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the log-to-trace link: the key word trace_id, traceID or traceid,
# an optional double quote, ':' or '=', an optional double quote, then 32 hex
# digits, which are captured.
TRACE_ID_IN_BODY = r'(?:trace_id|traceID|traceid)"?[:=]"?([0-9a-fA-F]{32})'


def trace_id_in_body(body: Column) -> Column:
    """First trace ID written in ``body`` in lower case, or null."""
    return F.lower(F.nullif(F.regexp_extract(body, TRACE_ID_IN_BODY, 1), F.lit("")))


def line_template(body: Column) -> Column:
    """Template of a log line: its first line, trimmed, with hex runs of eight
    or more digits masked as ``<hex>`` and then decimal runs as ``<n>``."""
    first_line = F.regexp_extract(body, r"^([^\r\n]*)", 1)
    trimmed = F.regexp_replace(first_line, r"(?U)^\s+|\s+$", "")
    hexed = F.regexp_replace(trimmed, r"[0-9a-fA-F]{8,}", "<hex>")
    return F.regexp_replace(hexed, r"[0-9]+", "<n>")


def compact_json(text: Column) -> Column:
    """JSON text with the white space between tokens removed.

    Strings are kept byte for byte (escapes included), numbers as written and
    object keys in their order, which a parse-and-print round trip would not do.
    The repeats are possessive, so a string of any length needs no deep stack.
    """
    return F.regexp_replace(text, r'("(?:[^"\\]++|\\.)*+")|[ \t\n\r]+', "$1")
