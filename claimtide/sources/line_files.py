"""Read and write line-delimited files, plain or compressed: claim files and CSV exports.

These files are also archived in tables with one row per line. :func:`restore_files` converts an archive
back into files. To avoid writing a large file in a single task, it splits each file into parts, in folders named
``part=<time sent>_<first line>_<file name>.d``, which the readers in this module reassemble. Lines that can't form
a part because their numbers have gaps go to the fallback partition ``part=loose``, each prefixed with its own part name.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from claimtide.runtime.folders import Folder
from claimtide.runtime.scratch import materialized

# The ``.d`` suffix prevents Spark from skipping the folder when the file name ends in ``._COPYING_``.
_PART_PATTERN = r"\Apart=(-?\d+)_(-?\d+)_([^/]*)\.d/"
_LOOSE = "loose"

# File systems limit folder names to 255 bytes.
_MAX_PART_NAME_LENGTH = 250


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the files at or under ``path`` as ``line_text``, with ``file_name`` and source metadata."""
    return _load_lines(spark, spark.read, path)


def stream_lines(
    spark: SparkSession, path: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Like :func:`read_lines`, but as a stream that processes each new file once."""
    return _load_lines(
        spark,
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger),
        path,
    )


@contextmanager
def numbered(lines: DataFrame) -> Iterator[DataFrame]:
    """Add ``line_no`` and the file timestamp ``sent_at``. The input must not have been filtered or shuffled.

    Each task numbers the lines in its file block, and the cumulative line counts give each block's offset in the
    file. The lines are materialized first because a second scan might split the files differently.
    """
    with materialized(
        lines.drop("file_name").withColumn("_seq", F.monotonically_increasing_id())
    ) as indexed_df:
        preceding_window = (
            Window.partitionBy("_path")
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        first_line = F.coalesce(_extract_part_field(2).try_cast("long"), F.lit(1))
        blocks_df = (
            indexed_df.groupBy("_path", "_block", "_modified_at")
            .agg(F.min("_seq").alias("_first_seq"), F.count("*").alias("lines"))
            .select(
                "_path",
                "_block",
                "_first_seq",
                (
                    first_line
                    + F.coalesce(F.sum("lines").over(preceding_window), F.lit(0))
                ).alias("_first_line"),
                _file_name().alias("file_name"),
                F.coalesce(
                    F.timestamp_micros(_extract_part_field(1).try_cast("long")),
                    "_modified_at",
                ).alias("sent_at"),
            )
        )
        # Materializing the block offsets gives them a known size, so Spark broadcasts them when they are small.
        with materialized(blocks_df) as offsets_df:
            line_no = F.col("_first_line") + (F.col("_seq") - F.col("_first_seq"))
            joined_df = indexed_df.join(offsets_df, ["_path", "_block"]).withColumn(
                "line_no", line_no
            )
            yield joined_df.select(
                [name for name in joined_df.columns if not name.startswith("_")]
            )


def restore_files(
    archive_df: DataFrame,
    output_dir: str,
    timestamp_col: str,
    lines_per_part: int = 100_000,
) -> str:
    """Write archived lines (``file_name``, ``line_no``, ``line_text``) as files to a new folder and return its path.

    ``timestamp_col`` names the file timestamp column. Each line's file name, number and timestamp survive a round trip.
    """
    line_no = F.col("line_no")
    first_line = F.col("first_line")
    encoded_name = F.translate(
        F.replace(F.url_encode("file_name"), F.lit("*"), F.lit("%2A")), "%", "~"
    )

    def build_part_name(start_line: Column) -> Column:
        return F.concat(
            F.concat_ws("_", F.unix_micros(timestamp_col), start_line, encoded_name),
            F.lit(".d"),
        )

    part = F.col("part")
    part_window = Window.partitionBy("part")
    count = F.count("*").over(part_window)
    has_gaps = count <= F.max(line_no - first_line).over(part_window)
    is_isolated = (count == 1) & (line_no != 1)
    needs_fallback = F.col("is_loose")
    text = _escape_newlines()
    lines_df = (
        archive_df.withColumn(
            "first_line", line_no - F.pmod(line_no - 1, F.lit(lines_per_part))
        )
        .withColumn("part", build_part_name(first_line))
        .withColumn(
            "is_loose",
            has_gaps | is_isolated | (F.octet_length(part) > _MAX_PART_NAME_LENGTH),
        )
        .withColumn(
            "text",
            F.when(
                needs_fallback, F.concat_ws("/", build_part_name(line_no), text)
            ).otherwise(text),
        )
        .withColumn("part", F.when(needs_fallback, _LOOSE).otherwise(part))
    )
    sorted_df = lines_df.sortWithinPartitions(part, line_no).select(part, "text")
    sorted_df.write.partitionBy("part").text(output_dir, lineSep="\r\n")
    return output_dir


def dump_lines(archive_df: DataFrame, output_dir: str) -> str:
    """Write archived lines to a new folder and return its path. Ignores file boundaries to avoid a shuffle."""
    archive_df.select(_escape_newlines()).write.text(
        output_dir, compression="gzip", lineSep="\r\n"
    )
    return output_dir


def _escape_newlines() -> Column:
    # An embedded line feed would split the record. A carriage return doesn't, and JSON treats both the same.
    return F.replace("line_text", F.lit("\n"), F.lit("\r"))


def _load_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    root = Folder(spark, path).uri + "/"
    raw_line = F.col("value")
    file_path = F.col("_metadata.file_path")
    # Treat each line in the fallback partition as a single-line part.
    is_fallback = file_path.contains(f"/part={_LOOSE}/")
    part_name = F.substring_index(raw_line, "/", 1)
    text = F.when(is_fallback, F.substr(raw_line, F.length(part_name) + 2)).otherwise(
        raw_line
    )
    source_path = (
        F.when(is_fallback, F.concat(F.lit("part="), part_name, F.lit("/")))
        .when(file_path.startswith(root), F.substr(file_path, F.lit(len(root) + 1)))
        .otherwise(file_path)
    )
    lines_df = reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.when(raw_line.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line_text"),
        source_path.alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_modified_at"),
    )
    return lines_df.withColumn("file_name", _file_name())


def _file_name() -> Column:
    """Return a restored file's original name, or any other file's path relative to the input folder."""
    encoded_name = F.when(
        _path_suffix().rlike(_PART_PATTERN),
        F.replace(_extract_part_field(3), F.lit("~"), F.lit("%")),
    )
    return F.url_decode(
        encoded_name.otherwise(F.replace("_path", F.lit("+"), F.lit("%2B")))
    )


def _extract_part_field(group_index: int) -> Column:
    return F.regexp_extract(_path_suffix(), _PART_PATTERN, group_index)


def _path_suffix() -> Column:
    return F.substring_index("_path", "/", -2)
