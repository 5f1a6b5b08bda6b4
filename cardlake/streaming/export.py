"""Resumable publishing of a large CSV export to the transaction topic."""

import logging

from pyspark.sql import functions as F

from cardlake.operators.decode import encode_unkeyed_messages
from cardlake.sources.csv_parts import CsvParts
from cardlake.sources.folders import Folder, OwnFolder
from cardlake.sources.topics import Topic
from cardlake.streaming.job import CheckpointMismatchError, bind_outputs_to_checkpoint

log = logging.getLogger(__name__)

# Gives 512 tasks per part at Spark's default split size.
PART_BYTES = 64 * 1024**3

_PLAN_FILE = "plan.json"


class ExportPublisher:
    """Publishes a file in parts, checkpointing each completed part under `path`.

    The first run stages a compressed copy of the file's lines there. This keeps part boundaries
    stable on any cluster that resumes the work, and lets each part be read independently. A run
    that completes without interruption deletes its staging copy.
    """

    def __init__(self, topic: Topic, path: str, part_bytes: int = PART_BYTES):
        if part_bytes < 1:
            raise ValueError("A part needs at least one byte.")
        self.topic = topic
        self.progress = Folder(topic.spark, path)
        self.part_bytes = part_bytes

    def run(self, export_path: str) -> list[int]:
        """Publish the pending parts and return their part numbers.

        Each record after the header becomes an unkeyed JSON object that maps column names to string
        values. If a column name is duplicated, its last occurrence is used. Missing fields become
        nulls and extra fields are dropped. Resuming an interrupted part republishes it on Kafka,
        but produces no duplicates in a folder topic.
        """
        bind_outputs_to_checkpoint(self.progress, *self.topic.folders)
        owned_staging_dir = (
            None if self.progress.has(_PLAN_FILE) else self._plan(export_path)
        )
        plan = self.progress.read_note(_PLAN_FILE)
        if plan["file"] != self._describe(export_path):
            raise CheckpointMismatchError(
                f"The progress in {self.progress.path} is that of another file, or {export_path} has "
                "changed since. Publish it with new progress."
            )

        parts = CsvParts(self.progress / plan["copy"])
        fields = {
            name: F.get("cells", index) for index, name in enumerate(plan["header"])
        }
        pending_parts = [
            part
            for part in plan["parts"]
            if not self.progress.has(_done_marker_path(part))
        ]
        for part in pending_parts:
            records = parts.records(part).filter(F.col("line") != plan["header_line"])
            messages = encode_unkeyed_messages(
                records, fields, "split", "line", F.current_timestamp()
            )
            self.topic.publish(messages, part)
            self.progress.write_note(_done_marker_path(part), True)
            log.info("Published part %d of %s", part, export_path)
        if owned_staging_dir:
            owned_staging_dir.remove()
        return pending_parts

    def _plan(self, export_path: str) -> OwnFolder:
        """Stage the file in parts. The plan is written last, so a partial copy is never used."""
        file_metadata = self._describe(export_path)
        staging_dir = self.progress.new_child("copy-")
        parts = CsvParts(staging_dir)
        try:
            parts.load(export_path, self.part_bytes)
            header_line, header = parts.first_record()
        except Exception:
            staging_dir.remove()
            raise
        plan = {
            "file": file_metadata,
            "copy": staging_dir.name,
            "header": header,
            "header_line": header_line,
            "parts": parts.numbers() if header else [],
        }
        self.progress.write_note(_PLAN_FILE, plan)
        return staging_dir

    def _describe(self, export_path: str) -> dict:
        """Return metadata that identifies the file, without reading its contents."""
        listing = self.topic.spark.read.load(export_path, format="binaryFile")
        files = listing.selectExpr(
            "path", "length", "unix_millis(modificationTime) time"
        ).take(2)
        if len(files) > 1:
            raise ValueError(f"{export_path} is not one file.")
        return files[0].asDict() if files else {"path": export_path, "length": 0}


def _done_marker_path(part: int) -> str:
    return f"published/{part:012d}.done"
