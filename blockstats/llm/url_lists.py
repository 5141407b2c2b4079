"""URL filtering by lists whose entries come and go.

Every list keeps dated additions and removals of hosts. Each addition becomes an interval that ends at
the entry's next event, and an as-of join gives every capture the entries that were active when it was
fetched, not those of today.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port or final dot; empty for anything else."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.rtrim(F.lower(host), F.lit("."))


def host_and_parents(host: Column) -> Column:
    """``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``: an entry for a host covers all hosts below it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def entry_intervals(events: DataFrame) -> DataFrame:
    """(list, host, active_from, active_to) from dated events (list, host, action, at).

    An ``add`` is active from its time until the host's next event on the list, or without end. Events
    at the same time count as one, and a removal among them wins. Events without a list, host or time
    are ignored, as are actions other than ``add`` and ``remove``.
    """
    known = events.filter("list is not null and host is not null and at is not null and action in ('add', 'remove')") \
        .groupBy("list", F.lower("host").alias("host"), "at").agg(F.max("action").alias("action"))
    following = F.lead("at").over(Window.partitionBy("list", "host").orderBy("at"))
    return known.withColumn("active_to", following).filter("action = 'add'") \
        .select("list", "host", F.col("at").alias("active_from"), "active_to")


def match_lists(captures: DataFrame, events: DataFrame) -> DataFrame:
    """``captures`` (with url and fetched_at) plus ``matches``: the (list, host) entries active at fetch time.

    Each distinct host is looked up once, however many captures it has, so an entry for a whole top-level
    domain meets hosts and not captures. ``matches`` is empty, never null, where no entry applies, where the
    URL is null or has no host, and where the fetch time is null. Repeated rows each get a row; a column of
    ``captures`` called ``matches`` is replaced.
    """
    captures = captures.drop("matches").select(F.struct("*").alias("capture"), url_host(F.col("url")).alias("visited"),
                                               F.col("fetched_at").alias("visited_at"))
    visits = captures.filter("visited <> '' and visited_at is not null").select("visited", "visited_at").distinct()
    hosts = visits.select("visited").distinct().withColumn("host", F.explode(host_and_parents(F.col("visited"))))
    listed = hosts.join(entry_intervals(events), "host")
    active = (F.col("visited_at") >= F.col("active_from")) & \
        (F.col("active_to").isNull() | (F.col("visited_at") < F.col("active_to")))
    found = visits.join(listed, "visited").filter(active).groupBy("visited", "visited_at") \
        .agg(F.sort_array(F.collect_set(F.struct("list", "host"))).alias("matches"))
    none = F.array().cast("array<struct<list:string,host:string>>")
    return captures.join(found, ["visited", "visited_at"], "left").select("capture.*", F.coalesce("matches", none).alias("matches"))
