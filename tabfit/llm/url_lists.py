"""Check crawled pages against URL lists as they stood when each page was fetched.

A list changes over time: dated entries add domains and remove them again. Entries become intervals in which a
domain is listed, and an as-of join finds, for the domain of a page and all domains above it, the intervals that hold the
page's fetch time. Intervals are spread over the months that they touch, so the join is on equal keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def listed_intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``domain``, ``listed_from`` and ``listed_until`` (excluded; null: still listed) from dated entries.

    ``entries`` has ``list``, ``domain``, ``dated`` (timestamp) and ``listed`` (true: added, false: removed). Entries that repeat the state before them change
    nothing. Of two entries for one moment, the addition counts. Rows with a null are left out.
    """
    known = entries.where("list is not null and domain is not null and dated is not null and listed is not null")
    states = known.groupBy("list", F.lower("domain").alias("domain"), "dated").agg(F.max("listed").alias("listed"))
    history = Window.partitionBy("list", "domain").orderBy("dated")
    changes = states.withColumn("before", F.lag("listed", 1, False).over(history)).where("listed != before")
    return changes.withColumn("listed_until", F.lead("dated").over(history)).where("listed").select("list", "domain", F.col("dated").alias("listed_from"), "listed_until")


def host_of(url: str | Column) -> Column:
    """Lower-case host of a URL, without user, port and final dot; null if it has none."""
    url = F.col(url) if isinstance(url, str) else url
    host = F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.lower(F.regexp_replace(host, r"\.$", "")), F.lit(""))


def filter_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``fetched_at``, ``lists`` (sorted names of the lists that held the page's host) and ``blocked`` of every capture.

    ``captures`` has ``page_id`` (unique), ``url`` and ``fetched_at``. A listed domain covers its subdomains. A capture without a host or fetch time is
    on no list.
    """
    month = lambda time: F.year(time) * 12 + F.month(time)
    pages = captures.select("page_id", host_of("url").alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = pages.where("host is not null and fetched_at is not null").select("page_id", "fetched_at", month("fetched_at").alias("month"), F.explode(above).alias("domain"))
    last = captures.agg(month(F.max("fetched_at"))).first()[0] or 0
    monthly = (intervals.withColumn("last", F.least(month(F.coalesce("listed_until", "listed_from")), F.lit(last)))
               .withColumn("last", F.when(F.col("listed_until").isNull(), F.lit(last)).otherwise(F.col("last")))
               .where(month("listed_from") <= F.col("last")).withColumn("month", F.explode(F.sequence(month("listed_from"), "last"))))
    matched = (asked.join(monthly, ["domain", "month"]).where("fetched_at >= listed_from and (listed_until is null or fetched_at < listed_until)")
               .groupBy("page_id").agg(F.array_sort(F.collect_set("list")).alias("lists")))
    return pages.join(matched, "page_id", "left").select("page_id", "host", "fetched_at", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), F.col("lists").isNotNull().alias("blocked"))
