"""Writing batches into snapshot tables under a key policy, all or nothing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sift.operators.merge import TablePolicy
from sift.sources import snapshots

#: Bytes of one bucket, about: what a single changed row causes to be written again.
BUCKET_BYTES = 256 << 20
#: After so many versions all buckets are written together again, so that readers look through few versions.
WHOLE_EVERY = 100


def rewrite_touched(
    touched: DataFrame, root: str, keys, change: Callable[[DataFrame], DataFrame], version: int, bucket_bytes: int = BUCKET_BYTES
) -> str:
    """Writes version ``version`` of a table, in which only rows with the keys in ``touched`` are new or differ.

    ``change`` gets the stored rows that may be concerned, and returns them with its changes and new
    rows; it removes none. Rows are kept in buckets by hashed key, and only buckets with a touched key are
    read by ``change`` and written again. A table that isn't in buckets of these keys yet is written whole.
    """
    spark = touched.sparkSession
    held = snapshots.newest(spark, root)
    target = snapshots.read_latest(spark, root)
    types = {k: target.schema[k].dataType.simpleString() for k in keys}
    if held.keys != tuple(keys) or held.age >= WHOLE_EVERY:
        buckets = 1 + held.size(spark) // bucket_bytes
        return snapshots.write_buckets(change(target), root, version, types, buckets, whole=True)
    # At most one number per bucket reaches the driver.
    hit = [r[0] for r in touched.select(snapshots.bucket_of(types, held.buckets)).distinct().collect()]
    folders = [held.folders[b] for b in hit if b in held.folders]
    rows = spark.read.schema(target.schema).parquet(*folders) if folders else spark.createDataFrame([], target.schema)
    return snapshots.write_buckets(change(rows), root, version, types, held.buckets, whole=False)


def write_table(batch: DataFrame, root: str, policy: TablePolicy, version: int | None = None, bucket_bytes: int = BUCKET_BYTES) -> str:
    """Applies ``policy`` to the newest snapshot under ``root`` and writes the result as a new one.

    The policy is checked before anything is read or written, so a batch without its key columns
    (or a policy without keys) fails and writes nothing. Readers keep seeing the previous
    snapshot until the new one is complete. Passing the same ``version`` again is a no-op.
    With keys, only the buckets that hold keys of the batch are written (see ``rewrite_touched``).
    """
    spark = batch.sparkSession
    policy.check(batch)
    current = snapshots.latest_version(spark, root)
    if current is None:
        raise FileNotFoundError(f"no snapshot to write into under {root}")
    if version is None:
        version = current + 1
    elif version <= current:
        return snapshots.version_path(root, version)
    if policy.keys:
        return rewrite_touched(batch, root, policy.keys, lambda rows: policy.apply(rows, batch), version, bucket_bytes)
    return snapshots.write_version(policy.apply(snapshots.read_latest(spark, root), batch), root, version)


def create_table(df: DataFrame, root: str) -> str:
    """Writes the first snapshot (version 0) of a table."""
    return snapshots.write_version(df, root, 0)
