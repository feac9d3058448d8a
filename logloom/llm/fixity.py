"""Fixity audit of archive replicas by Merkle trees.

Every record of an archive is hashed.  The archive's offsets are cut into ranges;
a range's hash covers the hashes of its records in order, and ranges are joined,
``FAN_OUT`` at a time, up to one root an archive.  Two replicas are compared from
their roots down, and only the branches that differ are followed, so that sound
archives cost one comparison and damage is located to the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.storage import staged

# Bytes of offsets in one of the lowest ranges, and ranges joined on each level.
RANGE_BYTES = 1 << 20
FAN_OUT = 32


def record_hashes(records: DataFrame) -> DataFrame:
    """archive, offset and the hash of each record.

    ``records`` has archive, offset and content (text or bytes).  A null content
    hashes unlike an empty one.
    """
    content = F.coalesce(F.sha2(F.col("content").cast("binary"), 256), F.lit("missing"))
    return records.select("archive", F.col("offset").cast("long").alias("offset"), content.alias("hash"))


def _join_hashes(level: DataFrame, parent: Column) -> DataFrame:
    """The level above: hashes under one parent, in order, hashed together."""
    ordered = F.sort_array(F.collect_list(F.struct("place", "hash")))
    text = F.concat_ws(",", F.transform(ordered, lambda x: F.concat_ws(":", x["place"], x["hash"])))
    return level.groupBy("archive", parent.alias("up")).agg(F.sha2(text, 256).alias("hash")).withColumnRenamed("up", "place")


def hash_tree(hashes: DataFrame, height: int, name: str) -> list[DataFrame]:
    """Levels of the tree: records (place is the offset), their ranges, and so on up to one root an archive.

    Ranges are few against records; they are kept, so that no level above hashes anew.
    """
    levels = [hashes.withColumnRenamed("offset", "place")]
    levels.append(staged(_join_hashes(levels[0], F.floor(F.col("place") / RANGE_BYTES)), name))
    for _ in range(height):
        levels.append(_join_hashes(levels[-1], F.floor(F.col("place") / FAN_OUT)))
    return levels


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Places whose hashes differ or that only one side has."""
    a = left.select(F.col("archive").alias("a_archive"), F.col("place").alias("a_place"), F.col("hash").alias("a_hash"))
    b = right.select(F.col("archive").alias("b_archive"), F.col("place").alias("b_place"), F.col("hash").alias("b_hash"))
    same = F.col("a_archive").eqNullSafe(F.col("b_archive")) & F.col("a_place").eqNullSafe(F.col("b_place"))
    both = a.join(b, same, "full").where(~F.col("a_hash").eqNullSafe(F.col("b_hash")))
    return both.select(
        F.coalesce("a_archive", "b_archive").alias("archive"), F.coalesce("a_place", "b_place").alias("place"), "a_hash", "b_hash"
    )


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records in which two replicas differ.

    Both have archive, offset and content.  Returns archive, offset, ``damage``
    (``changed``, ``missing`` from the second, ``extra`` in it) and both hashes.
    A null archive is an archive of its own; records without an offset belong to a
    range of their own; empty replicas agree.  A record repeated at its offset is
    reported when the copies at that offset differ between the replicas.
    """
    hashed = [staged(_one_per_place(record_hashes(x)), f"record-hashes-{i}") for i, x in enumerate((first, second))]
    last = max((h.agg(F.max("offset")).first()[0] or 0) for h in hashed)
    height, ranges = 1, last // RANGE_BYTES + 1
    while FAN_OUT**height < ranges:
        height += 1
    trees = [hash_tree(h, height, f"ranges-{i}") for i, h in enumerate(hashed)]
    open_ = _differing(trees[0][-1], trees[1][-1]).select("archive", "place")
    for level in range(height, -1, -1):
        width = FAN_OUT if level else RANGE_BYTES
        open_ = staged(open_.select(F.col("archive").alias("up_archive"), F.col("place").alias("up_place")), "open-branches")
        below = [
            tree[level].join(
                open_,
                F.col("archive").eqNullSafe(F.col("up_archive")) & F.floor(F.col("place") / width).eqNullSafe(F.col("up_place")),
                "left_semi",
            )
            for tree in trees
        ]
        differing = _differing(*below)
        open_ = differing.select("archive", "place")
    damage = F.when(F.col("b_hash").isNull(), "missing").when(F.col("a_hash").isNull(), "extra").otherwise("changed")
    return differing.select("archive", F.col("place").alias("offset"), damage.alias("damage"), "a_hash", "b_hash")


def _one_per_place(hashes: DataFrame) -> DataFrame:
    """Hashes of records that share an offset, joined in order, so that each place has one."""
    copies = F.sort_array(F.collect_list("hash"))
    together = F.when(F.size(copies) == 1, copies[0]).otherwise(F.sha2(F.concat_ws(",", copies), 256))
    return hashes.groupBy("archive", "offset").agg(together.alias("hash"))
