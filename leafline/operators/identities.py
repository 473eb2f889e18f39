"""People behind contact details: emails and phones that records join, directly or through others, are one person's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours, and for the smaller ones itself, to the smallest of its neighbourhood."""
    around = _both_ways(links) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"))
    moved = around.join(smallest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("top").alias("b")).unionByName(smallest.select("a", F.col("top").alias("b")))
    return moved.where("a <> b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``top``, the smallest node it is linked to through any chain, for every node of ``links`` (``a``, ``b``).

    Alternating steps hang larger neighbours, then smaller ones, on the smallest node nearby. Each keeps what is
    connected and shortens chains by a factor, until every node hangs on its top. Rounds are checkpointed.
    """
    nodes = _both_ways(links).select(F.col("a").alias("node")).distinct()
    current, before = links.where("a <> b").distinct(), None
    while True:
        current = _to_smallest(_to_smallest(current, larger=True), larger=False).checkpoint(eager=True)
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).collect()[0]
        if state == before:
            break
        before = state
    tops = current.select(F.col("a").alias("node"), F.col("b").alias("top"))
    return nodes.join(tops, "node", "left").select("node", F.coalesce("top", "node").alias("top"))


def merge_identities(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Per email: the person's smallest email, their number of emails, and the rows that carry any email or phone of theirs.

    ``stored`` and ``rows`` have ``botanist_email`` and ``botanist_phone``; only ``rows`` are counted. Text is compared
    exactly, and null or empty text links nothing. Rows are counted for each pair of email and phone first, so a person
    on duty for most rows is a few counts.
    """
    email, phone = (F.nullif(F.col(f"botanist_{name}"), F.lit("")) for name in ("email", "phone"))
    # The prefix keeps an email apart from a phone of the same text, and sorts emails first.
    a, b = F.concat(F.lit("e"), email), F.concat(F.lit("p"), phone)
    pairs = (
        stored.select(a.alias("a"), b.alias("b"), F.lit(0).alias("rows"))
        .unionByName(rows.select(a.alias("a"), b.alias("b"), F.lit(1).alias("rows")))
        .groupBy("a", "b").agg(F.sum("rows").alias("rows"))
        .select(F.coalesce("a", "b").alias("a"), F.coalesce("b", "a").alias("b"), "rows")
        .where("a is not null")
        .checkpoint(eager=True)
    )
    people = smallest_reachable(pairs.select("a", "b")).checkpoint(eager=True)
    counts = pairs.join(people, pairs["a"] == people["node"]).groupBy("top").agg(F.sum("rows").alias("person_readings"))
    emails = people.where("node like 'e%'")
    sizes = emails.groupBy("top").agg(F.count(F.lit(1)).alias("person_emails"))
    return emails.join(sizes, "top").join(counts, "top").select(
        F.substring("node", 2, 2**31 - 1).alias("botanist_email"), F.substring("top", 2, 2**31 - 1).alias("person_email"),
        "person_emails", "person_readings")
