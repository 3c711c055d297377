"""Snapshot merges and change feeds.

A source publishes complete snapshots in sequence. Applying them one by one
with a merge gives, for every key, a run of consecutive snapshots in which
it is present; within a run the stored row changes only when the merge rule
says so. ``replay_marker_merge`` computes the stored state after *every*
snapshot in one pass of key-partitioned windows, instead of one
join-and-rewrite per snapshot: the windows are partitioned by (source,
key), so the work spreads over all keys and grows linearly with the number
of snapshot rows. ``merge_on_marker``, ``merge_on_content`` and
``change_feed`` apply a single snapshot to a stored table with a full outer
join, for incremental and streaming runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _blank(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def differs(left: str, right: str, columns: Sequence[str]) -> Column:
    """Any column differs between two structs, NULL read as ''."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | (_blank(F.col(f"{left}.{c}")) != _blank(F.col(f"{right}.{c}")))
    return cond


def replay_marker_merge(rows: DataFrame, part: Sequence[str], key: Sequence[str], seq: str,
                        marker: str, payload: Sequence[str]) -> DataFrame:
    """Stored state of every key after every snapshot it appears in.

    ``rows`` holds one row per (part, key, seq): the key's values in
    snapshot ``seq`` (1, 2, ... per part). A key absent from the previous
    snapshot is inserted; a present key is updated only when ``marker``
    differs from the stored one (NULL equal to ''); otherwise the stored
    row stays. Because an unchanged row keeps a marker equal to the new
    one, the stored marker always equals the latest snapshot's, so the rule
    needs only the previous row of the key.

    Adds ``_op`` (insert, update, unchanged), ``_next_seq`` and ``stored``,
    a struct of ``payload`` plus ``seq`` as of the last insert or update.
    """
    w = Window.partitionBy(*part, *key).orderBy(seq)
    prev_seq = F.lag(seq).over(w)
    new_run = prev_seq.isNull() | (prev_seq != F.col(seq) - 1)
    changed = _blank(F.col(marker)) != _blank(F.lag(marker).over(w))
    op = F.when(new_run, F.lit("insert")).when(changed, F.lit("update")).otherwise(F.lit("unchanged"))
    with_op = rows.withColumn("_op", op).withColumn("_next_seq", F.lead(seq).over(w))
    payload_struct = F.struct(*[F.col(c) for c in payload], F.col(seq).alias("_event_seq"))
    stored = F.last(F.when(F.col("_op") != "unchanged", payload_struct), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return with_op.withColumn("stored", stored)


def dropped_keys(states: DataFrame, part: Sequence[str], key: Sequence[str], seq: str,
                 last_seq: DataFrame) -> DataFrame:
    """Keys deleted by a snapshot: present in ``seq`` but not in ``seq + 1``
    (up to the part's last snapshot, given by ``last_seq`` with columns
    ``part`` + ``_last_seq``). Returns the state row with ``seq`` set to the
    deleting snapshot."""
    gone = (F.col("_next_seq").isNull() & (F.col(seq) < F.col("_last_seq"))) | \
        (F.col("_next_seq") != F.col(seq) + 1)
    return (states.join(last_seq, list(part), "inner").filter(gone)
            .withColumn(seq, F.col(seq) + 1).drop("_last_seq"))


def view_change_feed(states: DataFrame, deletions: DataFrame, part: Sequence[str],
                     key: Sequence[str], seq: str, present: Column, values: Column,
                     columns: Sequence[str]) -> DataFrame:
    """Change feed of a view derived row by row from the stored states.

    ``present`` says whether a state row is in the view and ``values`` is
    its view row (a struct of ``columns``). Between consecutive snapshots a
    key gives ``insert``, ``delete``, or an ``update_preimage`` and
    ``update_postimage`` pair when any column differs (NULL equal to '').
    Returns ``part, key, seq, change_type, image`` rows.
    """
    s = states.select(*part, *key, seq, present.alias("_in"), values.alias("_v"),
                      F.lit(False).alias("_gone"))
    d = deletions.select(*part, *key, seq, F.lit(False).alias("_in"),
                         F.lit(None).cast(s.schema["_v"].dataType).alias("_v"),
                         F.lit(True).alias("_gone"))
    both = s.unionByName(d)
    w = Window.partitionBy(*part, *key).orderBy(seq, "_gone")
    prev_seq, prev_in, prev_v = F.lag(seq).over(w), F.lag("_in").over(w), F.lag("_v").over(w)
    t = both.select("*",
                    (F.coalesce(prev_seq == F.col(seq) - 1, F.lit(False))
                     & F.coalesce(prev_in, F.lit(False))).alias("_before"),
                    prev_v.alias("_pv"))
    changed = differs("_pv", "_v", columns)
    images = F.when(~F.col("_before") & F.col("_in"),
                    F.array(F.struct(F.lit("insert").alias("change_type"), F.col("_v").alias("image"))))
    images = images.when(F.col("_before") & ~F.col("_in"),
                         F.array(F.struct(F.lit("delete").alias("change_type"), F.col("_pv").alias("image"))))
    images = images.when(F.col("_before") & F.col("_in") & changed,
                         F.array(F.struct(F.lit("update_preimage").alias("change_type"), F.col("_pv").alias("image")),
                                 F.struct(F.lit("update_postimage").alias("change_type"), F.col("_v").alias("image"))))
    return (t.select(*part, *key, seq, F.explode(images).alias("c"))
            .select(*part, *key, seq, "c.change_type", "c.image"))


# ------------------------------------------------------ single-step merges

def merge_on_marker(target: DataFrame, source: DataFrame, key: Sequence[str], marker: str,
                    columns: Sequence[str]) -> DataFrame:
    """Apply one complete snapshot ``source`` to the stored ``target``:
    insert new keys, update a key only when ``marker`` differs (NULL equal
    to ''), keep the stored row otherwise, delete keys absent from the
    snapshot. Adds ``_op`` (insert, update, unchanged) for counting."""
    t = target.select(*key, F.struct(*columns).alias("_t"))
    s = source.select(*key, F.struct(*columns).alias("_s"))
    j = t.join(s, list(key), "full_outer").filter(F.col("_s").isNotNull())
    op = (F.when(F.col("_t").isNull(), F.lit("insert"))
          .when(_blank(F.col(f"_t.{marker}")) != _blank(F.col(f"_s.{marker}")), F.lit("update"))
          .otherwise(F.lit("unchanged")))
    row = F.when(op == "unchanged", F.col("_t")).otherwise(F.col("_s"))
    return j.select(*key, row.alias("_r"), op.alias("_op")).select(*key, "_r.*", "_op")


def merge_on_content(target: DataFrame, source: DataFrame, key: Sequence[str],
                     columns: Sequence[str]) -> DataFrame:
    """Apply one snapshot: update a key when any column differs as text
    (NULL equal to ''), insert new keys, delete missing ones."""
    t = target.select(*key, F.struct(*columns).alias("_t"))
    s = source.select(*key, F.struct(*columns).alias("_s"))
    j = t.join(s, list(key), "full_outer").filter(F.col("_s").isNotNull())
    row = F.when(F.col("_t").isNull() | differs("_t", "_s", columns), F.col("_s")).otherwise(F.col("_t"))
    return j.select(*key, row.alias("_r")).select(*key, "_r.*")


def change_feed(before: DataFrame, after: DataFrame, key: Sequence[str],
                columns: Sequence[str]) -> DataFrame:
    """Row changes from ``before`` to ``after``: insert, delete, and an
    update pre/post-image pair where any column differs (NULL equal to '')."""
    b = before.select(*key, F.struct(*columns).alias("_b"))
    a = after.select(*key, F.struct(*columns).alias("_a"))
    j = b.join(a, list(key), "full_outer")
    images = (F.when(F.col("_b").isNull(), F.array(F.struct(F.lit("insert").alias("change_type"), F.col("_a").alias("image"))))
              .when(F.col("_a").isNull(), F.array(F.struct(F.lit("delete").alias("change_type"), F.col("_b").alias("image"))))
              .when(differs("_b", "_a", columns),
                    F.array(F.struct(F.lit("update_preimage").alias("change_type"), F.col("_b").alias("image")),
                            F.struct(F.lit("update_postimage").alias("change_type"), F.col("_a").alias("image")))))
    return (j.select(*key, F.explode(images).alias("c"))
            .select(*key, "c.change_type", "c.image"))
