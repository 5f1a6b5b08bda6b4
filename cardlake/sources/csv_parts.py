"""Read a large CSV file in parallel, as numbered partitions of complete records.

In multiline mode, Spark's CSV reader assigns each file to a single task, because a task starting
mid-file cannot tell whether it is inside a quoted field. This module reads the file once as text
and computes each line's ending quote state for both possible starting states. Accumulating these
transitions, within each split and then across splits, identifies the record boundaries. Only the
text of multiline records is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardlake.functions.csv_text import csv_cells, ends_within_quotes
from cardlake.operators.frames import with_computed
from cardlake.operators.joins import hint_by_size
from cardlake.operators.ordered import running_sum, with_running_aggregates
from cardlake.session import materialize
from cardlake.sources.folders import Folder

# Identifies a line by its split's byte offset and an ID that increases within the split.
_LINE_KEY = ["split", "line"]
_TEXT_SCHEMA = "split bigint, line bigint, text string"
_LINE_SCHEMA = f"{_TEXT_SCHEMA}, opens boolean, stays_open boolean, part bigint"


class CsvParts:
    """A CSV file's partitioned lines, plus patches (`mends`) that reassemble multiline records."""

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._lines = folder / "lines"
        self._mends = folder / "mends"

    def load(self, path: str, part_bytes: int) -> None:
        """Stage a file in partitions of about `part_bytes`, each at least one Spark input split.

        Raises ValueError if the file ends inside a quoted field, which indicates truncation.
        """
        text = F.col("value")
        split = F.col("_metadata.file_block_start")
        self._spark.read.text(path, lineSep="\n").select(
            split.alias("split"),
            F.monotonically_increasing_id().alias("line"),
            text.alias("text"),
            ends_within_quotes(text).alias("opens"),
            ends_within_quotes(text, starts_within=True).alias("stays_open"),
            F.floor(split / part_bytes).alias("part"),
        ).write.parquet(self._lines.path, partitionBy="part")

        lines = self._spark.read.schema(_LINE_SCHEMA).parquet(self._lines.path)
        if not lines.filter("opens").isEmpty():
            _mends(lines).write.parquet(self._mends.path, partitionBy="part")

    def numbers(self) -> list[int]:
        """Return the partition numbers in file order."""
        return sorted(
            int(name.removeprefix("part=")) for name in self._lines.glob("part=*")
        )

    def records(self, part: int) -> DataFrame:
        """Return `split`, `line` and `cells` for each record that starts in the given partition.

        Supports LF and CRLF line endings. Blank lines are skipped and field values are preserved.
        """
        part_dir = f"part={part}"
        reader = self._spark.read.schema(_TEXT_SCHEMA)
        lines = reader.parquet((self._lines / part_dir).path)
        if self._mends.has(part_dir):
            patches = reader.parquet((self._mends / part_dir).path).withColumnRenamed(
                "text", "mended"
            )
            joined = lines.join(hint_by_size(patches), _LINE_KEY, "left")
            lines = joined.withColumn("text", F.coalesce("mended", "text"))
        records = with_computed(lines, record=F.rtrim("text", F.lit("\r"))).filter(
            "record != ''"
        )
        return with_computed(records, cells=csv_cells("record")).select(
            *_LINE_KEY, "cells"
        )

    def first_record(self) -> tuple[int | None, Sequence[str]]:
        """Return the header's `line` ID and fields, or `(None, [])` if the file has no records."""
        for part in self.numbers():
            if header := self.records(part).orderBy(*_LINE_KEY).first():
                return header.line, header.cells
        return None, []


def _mends(lines: DataFrame) -> DataFrame:
    """Build patches that merge each multiline record into its first line and blank the rest."""
    fragments = lines.join(
        hint_by_size(_find_multiline_records(lines.drop("text"))), _LINE_KEY
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct(*_LINE_KEY, "part", "text"))
    )

    def patch_line(fragment: Column, index: Column) -> Column:
        text = F.when(index == 0, F.array_join("pieces.text", "\n")).otherwise("")
        return fragment.withField("text", text)

    records = fragments.groupBy("record").agg(sorted_fragments.alias("pieces"))
    return records.select(F.inline(F.transform("pieces", patch_line))).hint(
        "rebalance", "part"
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the line key and `record` number of every line in a multiline record."""
    split_window = Window.partitionBy("split").orderBy("line")
    line_states = materialize(_accumulate_quote_state(lines, split_window))
    ends_in_quotes = F.when(F.col("split_is_open"), F.col("stays_open")).otherwise(
        F.col("opens")
    )
    starts_in_quotes = F.coalesce(
        F.lag(ends_in_quotes).over(split_window), "split_is_open"
    )
    fragments = (
        line_states.join(
            hint_by_size(_compute_split_quote_states(line_states)), "split"
        )
        .select(
            *_LINE_KEY,
            starts_in_quotes.alias("starts_open"),
            ends_in_quotes.alias("ends_open"),
        )
        .filter("starts_open OR ends_open")
    )
    record_number = running_sum((~F.col("starts_open")).cast("int"))
    numbered = with_running_aggregates(fragments, [], _LINE_KEY, record=record_number)
    return materialize(numbered.select(*_LINE_KEY, "record"))


def _compute_split_quote_states(line_states: DataFrame) -> DataFrame:
    """Determine whether each split starts inside a quoted field.

    The unpartitioned window only processes one row per split.
    """
    end_states = (
        F.max_by(name, "line").alias(name) for name in ("opens", "stays_open")
    )
    file_window = Window.orderBy("split")
    splits = materialize(
        _accumulate_quote_state(
            line_states.groupBy("split").agg(*end_states), file_window
        ).withColumn("split_is_open", F.lag("opens", 1, False).over(file_window))
    )
    if splits.agg(F.max_by("opens", "split")).first()[0]:
        raise ValueError("The file ends within a quoted cell.")
    return splits.select("split", "split_is_open")


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace the per-row `opens` and `stays_open` flags with cumulative values over `window`.

    Each transition preserves the quote state, toggles it, or resets it to a fixed value. The
    current state follows from the last reset (or the initial state) and the toggle count since.
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flips = F.col("flips")
    last_reset = F.last(
        F.when(opens == stays_open, opens.cast("int") + flips), ignorenulls=True
    )

    def is_in_quotes(initial_state: int) -> Column:
        return (F.coalesce("settled", F.lit(initial_state)) + flips) % 2 == 1

    return (
        transitions.withColumn("flips", F.count_if(opens & ~stays_open).over(window))
        .withColumn("settled", last_reset.over(window))
        .withColumns({"opens": is_in_quotes(0), "stays_open": is_in_quotes(1)})
        .drop("flips", "settled")
    )
