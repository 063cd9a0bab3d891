"""What failed requests have in common: combinations of values in which a service's failures concentrate."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.requests import distinct_requests, is_error
from signalyard.session import checkpointed

DIMENSIONS = ["instance", "http_method", "http_route", "user_id", "hour"]
PATTERN = ["service_name", "fixed", *DIMENSIONS]
ALL_FIXED = 2 ** len(DIMENSIONS) - 1
# Patterns that are sent to every task, at most; more meet the requests in a shuffle.
BROADCAST_PATTERNS = 200_000


def _patterns() -> Column:
    """All patterns that a row matches; bit i of ``fixed`` tells whether dimension i counts."""
    return F.array(*[F.struct(F.lit(fixed).alias("fixed"), *[
        (F.col(name) if fixed >> i & 1 else F.when(F.lit(False), F.col(name))).alias(name) for i, name in enumerate(DIMENSIONS)])
        for fixed in range(1, ALL_FIXED + 1)])


SAME_PATTERN = " AND ".join(f"a.{name} <=> b.{name}" for name in PATTERN)  # null is a value


def _matching(rows: DataFrame, *counts: str) -> DataFrame:
    return rows.select("service_name", *counts, F.explode(_patterns()).alias("p")).select("service_name", "p.*", *counts)


def failure_patterns(requests: DataFrame, min_share: float = 0.01, min_ratio: float = 3.0) -> DataFrame:
    """The most general patterns with at least ``min_share`` of a service's failed requests, which fail at
    least ``min_ratio`` times as often as its other requests.

    Failed requests come first: as each pattern needs its share of them, at most
    31 / ``min_share`` patterns per service are left, and only these are counted
    among all requests. Equal requests are added up before they are matched.
    """
    failed = F.coalesce(is_error(F.col("status_code")), F.lit(False))
    narrow = requests.select("request_id", "service_name", *DIMENSIONS[:-1], F.date_trunc("hour", "ts").alias("hour"), failed.alias("failed"))
    count = lambda rows: rows.groupBy("service_name", *DIMENSIONS).agg(F.count(F.lit(1)).alias("requests"), F.count_if("failed").alias("failed"))
    cells, bad = count(distinct_requests(narrow)), count(distinct_requests(narrow.where("failed")))
    services = (distinct_requests(narrow).groupBy("service_name")
                .agg(F.count(F.lit(1)).alias("all_requests"), F.count_if("failed").alias("all_failed")))
    share, ratio = F.lit(Decimal(repr(min_share))), F.lit(Decimal(repr(min_ratio)))
    exact = lambda column: column.cast("decimal(15,0)")

    common = (_matching(bad, "failed").groupBy(*PATTERN).agg(F.sum("failed").alias("failed"))
              .join(services, "service_name").where(exact(F.col("failed")) >= share * exact(F.col("all_failed"))))
    common = checkpointed(common.withColumn("pattern", F.monotonically_increasing_id()))
    wanted = common.select("pattern", *PATTERN)
    if common.count() <= BROADCAST_PATTERNS:
        wanted = F.broadcast(wanted)
    rows = _matching(cells, "requests")
    sizes = rows.alias("a").join(wanted.alias("b"), F.expr(SAME_PATTERN)).groupBy("pattern").agg(F.sum("requests").alias("requests"))

    others, others_failed = F.col("all_requests") - F.col("requests"), F.col("all_failed") - F.col("failed")
    often = exact(F.col("failed")) * exact(others) >= ratio * (exact(others_failed) * exact(F.col("requests")))
    rate = (F.col("failed") / F.col("requests")) / F.nullif(others_failed / F.nullif(others, F.lit(0)), F.lit(0.0))
    found = checkpointed(common.join(sizes, "pattern").where(others > 0).where((others_failed == 0) | often).withColumn("ratio", rate))

    wider = (found.select("pattern", F.col("fixed").alias("own"), "service_name", F.explode(_patterns()).alias("p"))
             .where("p.fixed <> own and (p.fixed & own) = p.fixed").select("pattern", "service_name", "p.*"))
    covered = wider.alias("a").join(found.select(*PATTERN).alias("b"), F.expr(SAME_PATTERN), "left_semi").select("pattern").distinct()
    names = F.concat_ws(",", *[F.when(F.col("fixed").bitwiseAND(F.lit(1 << i)) != 0, F.lit(name)) for i, name in enumerate(DIMENSIONS)])
    return (found.join(covered, "pattern", "left_anti")
            .select("service_name", names.alias("dims"), *DIMENSIONS, "requests", "failed", "ratio"))
