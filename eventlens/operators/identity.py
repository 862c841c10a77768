"""Stitching user ids that share an email into one identity, transitively.

Users and normalised emails form a bipartite graph; identities are its
connected components, labelled by their smallest user id. Labels are spread by
alternating minimum steps (user -> email -> user), then each user takes the
label of its label (pointer jumping), until nothing changes. Labels are always
user ids of the same component and only decrease, so the fixpoint is the
component's smallest id; jumping halves chains of labels, so a long chain of
shared emails needs far fewer rounds than its length. Each round is two
grouped joins and one join of the labels with themselves, checkpointed so the
plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import shared_dir


def normalise_email(col: Column | str) -> Column:
    """Email with surrounding (Unicode) white space removed, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def stitch_identities(ev: DataFrame) -> DataFrame:
    """One row per user_id: user_id, identity_id (smallest user id in its group), emails."""
    shared_dir(ev.sparkSession)
    users = ev.select("user_id").distinct()
    links = (
        ev.where(F.col("user_email").isNotNull())
        .select("user_id", normalise_email("user_email").alias("email"))
        .distinct()
        .checkpoint()
    )
    labels = links.select("user_id").distinct().withColumn("label", F.col("user_id")).checkpoint()
    while True:
        per_email = links.join(labels, "user_id").groupBy("email").agg(F.min("label").alias("label"))
        per_user = links.join(per_email, "email").groupBy("user_id").agg(F.min("label").alias("nl"))
        spread = (
            labels.join(per_user, "user_id", "left")
            .select(
                "user_id",
                F.least("label", F.coalesce("nl", "label")).alias("label"),
                F.col("label").alias("_old"),
            )
            .checkpoint()
        )
        # Pointer jumping: take the label of one's label, halving label chains.
        hop = spread.select(F.col("user_id").alias("label"), F.col("label").alias("_hop"))
        updated = (
            spread.join(hop, "label", "left")
            .select("user_id", F.least("label", F.coalesce("_hop", "label")).alias("label"), "_old")
            .checkpoint()
        )
        changed = updated.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = updated.drop("_old")
        if changed == 0:
            break
    emails = links.join(labels, "user_id").groupBy("label").agg(F.count_distinct("email").alias("emails"))
    return (
        users.join(labels, "user_id", "left")
        .withColumn("identity_id", F.coalesce(F.col("label"), F.col("user_id")))
        .join(emails.withColumnRenamed("label", "identity_id"), "identity_id", "left")
        .select("user_id", "identity_id", F.coalesce(F.col("emails"), F.lit(0)).cast("long").alias("emails"))
    )
