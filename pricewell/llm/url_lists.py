"""Judges web captures by the URL lists that were in force when they were fetched.

List changes become validity intervals. A capture is judged by the entries
valid at its fetch time: the entry for the most specific host decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Host names can't be longer; a longer text in a URL is no name below another.
LONGEST_HOST = 253


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without user, port or final dot; null when it has none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated changes (host, changed_at, action) into intervals (host, action, valid_from, valid_to).

    An action holds from its change until the host's next one; valid_to is
    exclusive and null for the last. The action `remove` ends an entry without
    starting one. Of several changes of a host at one time, the action that
    sorts last wins. Changes without a host, time or action are ignored.
    """
    known = changes.where("host IS NOT NULL AND changed_at IS NOT NULL AND action IS NOT NULL")
    once = known.groupBy(F.lower("host").alias("host"), "changed_at").agg(F.max("action").alias("action"))
    later = Window.partitionBy("host").orderBy("changed_at")
    return (
        once.withColumn("valid_to", F.lead("changed_at").over(later))
        .where("action <> 'remove'")
        .select("host", "action", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def judge_captures(
    captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at"
) -> DataFrame:
    """One row per capture: id_col, url_col, time_col, matched_host, action and kept.

    An entry covers its host and all hosts below it. Without a valid entry,
    matched_host and action are null and the capture is kept; so are captures
    without a URL, host or time. Only the action `block` rejects.

    Captures of one host at one time are judged together, once, so a busy host
    adds little to the join with the lists.
    """
    rows = captures.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("at"), url_host(F.col(url_col)).alias("host")
    )
    asked = rows.where("host IS NOT NULL AND at IS NOT NULL").select("host", "at").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), ".")
    )
    names = F.when(F.length("host") <= LONGEST_HOST, parents).otherwise(F.array("host"))
    entries = validity_intervals(changes).withColumnRenamed("host", "name")
    valid = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    found = (
        asked.select("host", "at", F.explode(names).alias("asked"))
        .join(entries, (F.col("asked") == F.col("name")) & valid)
        .groupBy(F.col("host").alias("judged"), F.col("at").alias("judged_at"))
        .agg(F.max(F.struct(F.length("name").alias("n"), "name", "action")).alias("entry"))
    )
    out = rows.join(found, (F.col("host") == F.col("judged")) & (F.col("at") == F.col("judged_at")), "left")
    return out.select(
        F.col("id").alias(id_col),
        F.col("url").alias(url_col),
        F.col("at").alias(time_col),
        F.col("entry.name").alias("matched_host"),
        F.col("entry.action").alias("action"),
        F.coalesce(F.col("entry.action") != "block", F.lit(True)).alias("kept"),
    )
