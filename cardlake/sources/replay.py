"""Replay an archived topic as a streaming source.

Batch and file sizes are set by the caller rather than derived from the archive or cluster size,
so a replay produces the same micro-batches in every environment.
"""

import math
import time
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.schemas import ARRIVAL_ORDER
from cardlake.session import materialize
from cardlake.sources.folders import Folder
from cardlake.sources.topics import MAX_PER_BATCH, FolderTopic

# Each file is read by one task, so files of this size let small batches be decoded in parallel.
DECODE_ROWS_PER_TASK = 2_500

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def republish(
    archive: DataFrame,
    path: str,
    max_per_batch: int = MAX_PER_BATCH,
    files_per_batch: int = 4,
) -> DataFrame:
    """Stream archived messages via a new topic at `path`, with no shuffle or ordering guarantee."""
    rows_per_file = max(max_per_batch // files_per_batch, 1)
    archive.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return FolderTopic(archive.sparkSession, path, rows_per_file).stream(max_per_batch)


def replay(
    archive: DataFrame,
    path: str,
    max_per_batch: int = MAX_PER_BATCH,
    min_batches: int = 1,
    max_per_file: int = MAX_PER_BATCH,
) -> DataFrame:
    """Stream archived messages in arrival order via a new directory at `path`.

    Every batch except the last has `max_per_batch` messages, or fewer if needed to reach
    `min_batches`. Spark orders files by modification time, so the storage must support setting it.
    """
    indexed, n_messages = _index_by_arrival(archive)
    batch_size = max_per_batch
    if min_batches > 1:
        avg_size = math.ceil(n_messages / min_batches)
        max_size = (n_messages - 1) // (min_batches - 1)
        batch_size = max(min(batch_size, avg_size, max_size), 1)

    files_per_batch = math.ceil(batch_size / max_per_file)
    n_files = max(n_messages - 1, 0) * files_per_batch // batch_size + 1
    file_index = F.expr(f"int(position * {files_per_batch} div {batch_size})")
    indexed.repartitionById(n_files, file_index).drop("position").write.parquet(path)
    _set_sequential_mtimes(Folder(archive.sparkSession, path))

    rows_per_file = math.ceil(batch_size / files_per_batch)
    return FolderTopic(archive.sparkSession, path, rows_per_file).stream(
        files_per_batch * rows_per_file
    )


def _index_by_arrival(archive: DataFrame) -> tuple[DataFrame, int]:
    """Return the messages with a zero-based `position` in arrival order, and the message count."""
    sorted_df = archive.orderBy(
        *[name for name in ARRIVAL_ORDER if name in archive.columns]
    )
    with_ids = materialize(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    row_counts = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
        ),
    ]
    position = F.get(F.lit(offsets), partition_id) + F.col("position") % 2**_ROW_BITS
    return with_ids.withColumn("position", position), offsets[-1]


def _set_sequential_mtimes(folder: Folder) -> None:
    files = sorted(folder.glob("part-*"), key=lambda name: int(name.split("-")[1]))
    start_millis = int(time.time() * 1000) - len(files)
    folder.touch_all({name: mtime for mtime, name in enumerate(files, start_millis)})
