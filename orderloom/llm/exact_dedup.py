"""Exact deduplication using an extendible hash index on shared storage.

The index stores each distinct text once. The leading bits of a text's hash select a directory
slot, which points to a bucket: a Parquet file covering one hash range. A bucket that would
overflow is split on its next bit. If its local depth already equals the global depth, the
directory is doubled first (Fagin et al., 1979).

Each bucket is written by a single task, which streams its hash range in sorted order. Hash
collisions are chained and compared byte by byte, so they never cause false duplicates. Duplicates
are combined map-side, so a reducer receives a frequent text about once per input partition.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from math import ceil, log2
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import filesystem
from orderloom.llm.batches import iter_rows, to_batches
from orderloom.llm.columns import text_or_empty
from orderloom.llm.frames import join_as_struct, unique_column_name
from orderloom.scratch import materialize, scratch_path

# The directory is held in memory and broadcast, so it is capped at about a million slots.
# Beyond that, buckets exceed their target size, which costs write time but no extra memory.
MAX_DEPTH = 20

_KEY_BITS = 63
_SPARE_DEPTH = 3
_HELD_BYTES = 8 * 1024**2
_ARRIVALS = "key long, text binary, keep_id long, group_size long"
_ENTRIES = (
    "key long, link int, text binary, n_bytes long, keep_id long, group_size long"
)
_OWNED = pa.schema(
    {
        "bucket": pa.int64(),
        "key": pa.int64(),
        "link": pa.int32(),
        "text": pa.binary(),
        "n_bytes": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
    }
)


def _slot(depth: int) -> Column:
    return F.shiftright("key", _KEY_BITS - depth)


def _local_depth(bucket: int) -> int:
    return bucket.bit_length() - 1


def _bucket_slots(bucket: int, depth: int) -> slice:
    """Return the slots that a bucket covers in a directory of ``depth`` bits."""
    extra_bits = depth - _local_depth(bucket)
    start = (bucket << extra_bits) - (1 << depth)
    return slice(start, start + (1 << extra_bits))


class Directory:
    """Slot-to-bucket mapping. In binary, a bucket id is 1 followed by its hash prefix."""

    def __init__(self, buckets: Iterable[int] = (1,)) -> None:
        buckets = list(buckets)
        self.depth = _local_depth(max(buckets))
        self.slots = np.empty(1 << self.depth, np.int64)
        for bucket in buckets:
            self.slots[_bucket_slots(bucket, self.depth)] = bucket

    def split(self, bucket: int) -> list[int]:
        """Split a bucket in two, doubling the directory if another bit is needed."""
        if _local_depth(bucket) == self.depth:
            self.slots, self.depth = np.repeat(self.slots, 2), self.depth + 1
        children = [2 * bucket, 2 * bucket + 1]
        for child in children:
            self.slots[_bucket_slots(child, self.depth)] = child
        return children

    def relieve(
        self, buckets: Iterable[int], range_bytes: np.ndarray, capacity: int
    ) -> list[int]:
        """Split ``buckets`` to fit ``capacity``, given the bytes per equal-width hash range."""
        max_depth = _local_depth(len(range_bytes))
        pending, final_buckets = list(buckets), []
        while pending:
            bucket = pending.pop()
            if (
                _local_depth(bucket) < max_depth
                and range_bytes[_bucket_slots(bucket, max_depth)].sum() > capacity
            ):
                pending += self.split(bucket)
            else:
                final_buckets.append(bucket)
        return sorted(final_buckets)


def _combine_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine duplicate texts map-side, buffering the most frequent ones across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        merged = (
            pa.Table.from_batches([*buffered, batch])
            .group_by(["key", "text"], use_threads=False)
            .aggregate([("keep_id", "max"), ("group_size", "sum")])
            .rename_columns(batch.schema.names)
            .cast(batch.schema)
            .sort_by([("group_size", "descending")])
        )
        cumulative_bytes = np.cumsum(pc.binary_length(merged["text"]).to_numpy())
        num_buffered = max(1, int(np.searchsorted(cumulative_bytes, _HELD_BYTES)))
        buffered = merged.slice(0, num_buffered).to_batches()
        yield from merged.slice(num_buffered).to_batches()
    yield from buffered


def _merge_sorted_entries(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield one index entry per distinct text from rows sorted by key."""
    for (bucket, key), key_rows in groupby(rows, itemgetter(0, 1)):
        chain: list[list] = []
        for _, _, text, keep_id, group_size in key_rows:
            entry = next((entry for entry in chain if entry[0] == text), None)
            if entry is None:
                chain.append([text, keep_id, group_size])
                continue
            if keep_id is not None and (entry[1] is None or keep_id > entry[1]):
                entry[1] = keep_id
            entry[2] += group_size
        for chain_index, (text, keep_id, group_size) in enumerate(
            sorted(chain, key=itemgetter(0))
        ):
            yield bucket, key, chain_index, text, len(text), keep_id, group_size


def _reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return to_batches(
        _merge_sorted_entries(iter_rows(batches)), _OWNED, size=itemgetter(4)
    )


class HashIndex:
    """Extendible hash index stored under ``path``, which is empty until the first insert.

    An insert writes new files for the affected buckets and then commits a new directory file, so
    a failed insert leaves the index unchanged. Superseded files are not deleted. Only one writer
    is supported at a time, and the index must always be opened with the same ``hasher``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        bucket_bytes: int = 32 * 1024**2,
        hasher: Callable[[Column], Column] = F.xxhash64,
    ) -> None:
        self._spark, self._path = spark, path
        self._bucket_bytes = bucket_bytes
        self._hasher = hasher
        versions = sorted(filesystem.glob(spark, f"{path}/directory-*.json"))
        self._version = len(versions)
        manifest = (
            json.loads(filesystem.read_text(spark, versions[-1]))
            if versions
            else {1: None}
        )
        self._folders: dict[int, str | None] = {
            int(key): name for key, name in manifest.items()
        }

    @property
    def directory(self) -> Directory:
        """The directory as of the last insert."""
        return Directory(self._folders)

    def _key(self, text: Column) -> Column:
        return F.shiftrightunsigned(self._hasher(text), 64 - _KEY_BITS)

    def entries(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Return each distinct text (as UTF-8) with its ``key`` and chain position, ``link``."""
        selected = self._folders if buckets is None else buckets
        paths = [
            f"{self._path}/{self._folders[b]}/bucket={b}"
            for b in selected
            if self._folders[b]
        ]
        if not paths:
            return self._spark.createDataFrame([], _ENTRIES).limit(0)
        return self._spark.read.schema(_ENTRIES).parquet(
            *paths, recursiveFileLookup=True
        )

    def insert(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> None:
        """Upsert ``docs`` into the index, updating each text's ``keep_id`` and ``group_size``."""
        text = text_or_empty(text_col)
        incoming = docs.select(
            self._key(text).alias("key"),
            text.cast("binary").alias("text"),
            F.col(id_col).cast("long").alias("keep_id"),
            F.lit(1).cast("long").alias("group_size"),
        )
        sizes = materialize(
            incoming.select("key", F.length("text").alias("n_bytes")).distinct()
        )
        directory = self.directory
        slots = sizes.select(_slot(directory.depth)).distinct().toArrow()[0].to_numpy()
        affected_buckets = set(directory.slots[slots].tolist())
        if not affected_buckets:
            return
        existing = self.entries(affected_buckets)
        range_bytes = self._loads(
            sizes.union(existing.select(*sizes.columns)), directory.depth
        )
        target_buckets = directory.relieve(
            affected_buckets, range_bytes, self._bucket_bytes
        )
        combined = incoming.mapInArrow(_combine_duplicates, _ARRIVALS)
        folder = self._write(
            combined.union(existing.select(*combined.columns)),
            directory,
            target_buckets,
        )

        folders = {
            bucket: name
            for bucket, name in self._folders.items()
            if bucket not in affected_buckets
        }
        for bucket in target_buckets:
            has_data = range_bytes[
                _bucket_slots(bucket, _local_depth(len(range_bytes)))
            ].any()
            folders[bucket] = folder if has_data else None
        self._publish(folders, draft=f"{self._path}/{folder}/_directory.json")

    def _loads(self, sizes: DataFrame, depth: int) -> np.ndarray:
        """Return the bytes to store in each of up to ``2 ** MAX_DEPTH`` equal-width hash ranges."""
        total_bytes = F.sum(F.col("n_bytes") + 1)
        required_depth = ceil(
            log2(sizes.agg(total_bytes).first()[0] / self._bucket_bytes)
        )
        depth = min(MAX_DEPTH, max(depth, required_depth + _SPARE_DEPTH))
        slots, totals = sizes.groupBy(_slot(depth)).agg(total_bytes).toArrow().columns
        range_bytes = np.zeros(1 << depth, np.int64)
        range_bytes[slots.to_numpy()] = totals.to_numpy()
        return range_bytes

    def _write(
        self, df: DataFrame, directory: Directory, target_buckets: list[int]
    ) -> str:
        """Write ``target_buckets`` with one task per bucket and return the output folder name."""
        slot_lookup = pa.table(
            {
                "slot": np.arange(len(directory.slots)),
                "bucket": directory.slots,
                "owner": np.searchsorted(target_buckets, directory.slots).astype(
                    np.int32
                ),
            }
        )
        folder = f"buckets-{uuid.uuid4().hex}"
        (
            df.withColumn("slot", _slot(directory.depth))
            .join(F.broadcast(self._spark.createDataFrame(slot_lookup)), "slot")
            .repartitionById(len(target_buckets), "owner")
            .sortWithinPartitions("key")
            .select("bucket", *df.columns)
            .mapInArrow(_reduce_bucket, f"bucket long, {_ENTRIES}")
            .write.partitionBy("bucket")
            .parquet(f"{self._path}/{folder}")
        )
        return folder

    def _publish(self, folders: dict[int, str | None], draft: str) -> None:
        filesystem.write_text(self._spark, draft, json.dumps(folders))
        final_path = f"{self._path}/directory-{self._version:08d}.json"
        if filesystem.exists(self._spark, final_path):
            raise FileExistsError(f"Another writer has published {final_path}.")
        filesystem.rename(self._spark, draft, final_path)
        self._folders, self._version = folders, self._version + 1

    def mark(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add ``keep_id``, ``group_size`` and ``kept`` to rows that have been inserted.

        Collisions were resolved byte by byte on insert, so a row is the head of its chain unless
        it matches one of the few later entries. The large join therefore does not need the text.
        """
        text = text_or_empty(text_col)
        entries = self.entries()
        collisions = materialize(
            entries.filter(F.col("link") > 0).select("key", "text", "link")
        )
        join_keys = {"key": self._key(text), "text": text.cast("binary")}
        joined, collision_col = join_as_struct(docs, collisions, join_keys)
        key_col = unique_column_name(joined, "key")
        link_col = unique_column_name(joined, "link")
        keyed_docs = joined.withColumns(
            {
                key_col: self._key(text),
                link_col: F.zeroifnull(F.col(collision_col)["link"]),
            }
        ).drop(collision_col)
        group_stats = entries.select("key", "link", "keep_id", "group_size")
        marked, entry_col = join_as_struct(
            keyed_docs, group_stats, {"key": F.col(key_col), "link": F.col(link_col)}
        )
        keep_id = F.col(entry_col)["keep_id"]
        new_columns = {
            "keep_id": keep_id,
            "group_size": F.col(entry_col)["group_size"],
            "kept": keep_id.eqNullSafe(F.col(id_col)),
        }
        return marked.withColumns(new_columns).drop(key_col, link_col, entry_col)


def mark_exact_duplicates(
    docs: DataFrame,
    index: HashIndex | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Flag exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` to every row.

    Among rows with byte-identical text, the one with the largest integer id is kept. Pass an
    ``index`` to include earlier batches and persist this one; otherwise a temporary index is used.

    Null and empty texts are treated as equal, and texts are never truncated. Any non-null id takes
    precedence over a null id; a group with only null ids has a null ``keep_id`` and is kept. Rows
    with the same id and text all count towards ``group_size`` and get the same result, while the
    index's ``entries`` store their text once. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    index = index or HashIndex(spark, scratch_path(spark, "hash-index"))
    index.insert(docs, id_col=id_col, text_col=text_col)
    return index.mark(docs, id_col=id_col, text_col=text_col)
