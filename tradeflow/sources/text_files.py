"""Read delivered text files into the line-table shape.

Source systems deliver headerless, single-byte-encoded text files. Spark's
text source splits them into lines (``\\n``, ``\\r\\n`` or ``\\r``) and keeps
each line's bytes unchanged, so the line can be decoded later in the
source's own encoding. Line numbers are rebuilt without gathering a file in
one place: every split of a file is read by one task in order, so a line's
number is the count of lines in the file's earlier splits plus its position
in its split. Both come from a small aggregate with one row per split.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.text import split_fields
from tradeflow.sources.lines import LINE_SCHEMA, NoReadableFile
from tradeflow.specs import SourceSpec

log = logging.getLogger(__name__)

# Suffixes by which Spark knows compressed text.
COMPRESSED = r"\.(gz|bz2|zst|deflate|lz4|snappy)$"

# Consecutive lines that one task looks through for open quotes.
PART_LINES = 10_000


def existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths that exist, warning about each missing one; raises when
    none does."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        if hpath.getFileSystem(conf).exists(hpath):
            found.append(p)
        else:
            log.warning("source file %s not found; skipped", p)
    if not found:
        raise NoReadableFile("none of the source files could be found")
    return found


def complete_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths whose files can be read to their end, warning about each other one.

    Only compressed files can tell that a part of them is missing. They are
    read together; if that fails, each half is tried, so a few damaged files
    among many are found with few reads.
    """
    compressed = [p for p in paths if re.search(COMPRESSED, p)]
    kept = set(paths) - set(compressed)

    def check(group: list[str]) -> None:
        try:
            spark.read.text(group).count()
            kept.update(group)
        except Exception as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            if len(group) == 1:
                log.warning("source file %s is damaged; skipped whole", group[0])
            else:
                check(group[: len(group) // 2])
                check(group[len(group) // 2 :])

    if compressed:
        check(compressed)
    if not kept:
        raise NoReadableFile("none of the source files could be read to its end")
    return [p for p in paths if p in kept]


def _numbered_lines(spark: SparkSession, paths: str | list[str], **options: str) -> DataFrame:
    """Every physical line with its file and its number."""
    paths = complete_paths(spark, existing_paths(spark, [paths] if isinstance(paths, str) else list(paths)))
    raw = spark.read.text(paths, **options).select(
        F.input_file_name().alias("_path"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").cast("binary").alias("line"),
    )
    splits = raw.groupBy("_path", "_block").agg(
        F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    # One row per split of a file reaches this window.
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    name = F.regexp_replace(F.element_at(F.split(F.col("_path"), "/"), -1), COMPRESSED, "")
    # Broadcast, as a join by split would send all lines of a split to one task.
    return raw.join(F.broadcast(offsets), ["_path", "_block"], "inner").select(
        "_path", "line_id", name.alias("file_name"),
        (F.col("_before") + F.col("line_id") - F.col("_first") + 1).alias("line_no"), "line",
    )


def _as_line_table(lines: DataFrame) -> DataFrame:
    return lines.select(*[F.col(f.name).cast(f.dataType) for f in LINE_SCHEMA.fields])


def read_line_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the given text files: ``line_id`` (unique),
    ``file_name`` (base name, without a compression suffix), ``line_no``
    (1-based within its file) and ``line`` (the raw bytes, without terminator).
    Blank lines are kept. Missing paths and damaged compressed files are
    skipped with a warning; none left is an error."""
    return _as_line_table(_numbered_lines(spark, paths))


def _state_before(rows: DataFrame, part: list[str], order: str, name: str) -> DataFrame:
    """Add ``name``: whether a quoted field is open before each row, null while that depends on what precedes the part.

    ``after_open`` and ``after_closed`` tell whether one is open after the row,
    if one was open before it and if none was. Rows where both agree settle the
    matter; after them only rows that turn it round count, and these are summed.
    ``name_turns`` holds the turns so far.
    """
    before = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = F.coalesce(F.sum((F.col("after_closed") & ~F.col("after_open")).cast("int")).over(before), F.lit(0))
    settled = F.when(F.col("after_open") == F.col("after_closed"), (F.col("after_open").cast("int") + F.col(f"{name}_turns")) % 2)
    counted = rows.withColumn(f"{name}_turns", turns).withColumn("_settled", settled)
    return counted.withColumn(name, (F.last("_settled", True).over(before) + F.col(f"{name}_turns")) % 2 == 1).drop("_settled")


def read_record_files(spark: SparkSession, paths: str | list[str], spec: SourceSpec) -> DataFrame:
    """Like :func:`read_line_files`, but line breaks inside quoted fields belong to the record.

    A quoted field begins with a quote and ends at the next single one; quotes
    inside other fields are plain text. Whether a line begins inside a quoted
    field is found out within parts of ``PART_LINES`` lines, and then across the
    parts of a file from one row for each. So large files are shared out among
    many tasks, even if they are compressed and can't be split.

    A line that has all fields of ``spec`` by itself always begins a record.
    So a quote that is never closed spoils its own record, not the rest of
    the file.
    """
    separator = re.escape(spec.separator)
    other = f"[^{separator}]*+"
    field = f'(?:"(?:[^"]++|"")*+"{other}|[^"{separator}]{other})?+'
    rest = f"(?:{separator}{field})*+\\z"
    text = F.decode("line", spec.encoding)
    lines = _numbered_lines(spark, paths, lineSep="\n").withColumn("text", text).withColumn("closed", F.col("text").rlike(f"^{field}{rest}"))
    lines = lines.withColumn("complete", F.col("closed") & (F.size(split_fields(F.col("text"), spec.separator)) >= spec.min_fields))
    single = lines.where("complete").select("line_id", "file_name", "line_no", "text")
    lines = lines.withColumn("after_closed", ~F.col("closed")).withColumn(
        "after_open", ~F.col("complete") & ~F.col("text").rlike(f'^(?:[^"]++|"")*+"{other}{rest}')
    )
    # Complete lines are records already; of them, the search for open quotes only needs the place.
    lines = lines.withColumn("text", F.when(~F.col("complete"), F.col("text"))).withColumn("_part", F.floor(F.col("line_no") / PART_LINES))
    lines = _state_before(lines, ["_path", "_part"], "line_no", "open")

    # What a whole part does to an open and to a closed quote, and where its last record begins if none was open before it.
    begins = lambda open_: F.when(F.col("complete") | ~open_, F.col("line_no"))
    known = lambda start: F.coalesce("open", (F.lit(start) + F.col("open_turns")) % 2 == 1)
    after = lambda start: F.max_by(F.when(known(start), F.col("after_open")).otherwise(F.col("after_closed")), "line_no")
    parts = lines.groupBy("_path", "_part").agg(
        after(1).alias("after_open"), after(0).alias("after_closed"), F.max(begins(known(1))).alias("last_open"), F.max(begins(known(0))).alias("last_closed")
    )
    parts = _state_before(parts, ["_path"], "_part", "start").withColumn("start", F.coalesce("start", F.col("start_turns") % 2 == 1))
    earlier = Window.partitionBy("_path").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.col("start"), F.col("last_open")).otherwise(F.col("last_closed"))
    parts = parts.withColumn("last", last).select("_path", "_part", "start", F.max("last").over(earlier).alias("before"))

    lines = lines.join(parts, ["_path", "_part"])
    open_ = F.coalesce("open", (F.col("start").cast("int") + F.col("open_turns")) % 2 == 1)
    so_far = Window.partitionBy("_path", "_part").orderBy("line_no")
    lines = lines.withColumn("begins", begins(open_)).withColumn("record", F.coalesce(F.max("begins").over(so_far), "before"))
    pieces = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    others = lines.where(~F.col("complete")).groupBy("_path", "file_name", "record").agg(F.min("line_id").alias("line_id"), F.array_join(pieces["text"], "\n").alias("text"))
    records = single.unionByName(others.withColumnRenamed("record", "line_no").drop("_path"))
    # Files from Windows end each line with a carriage return as well.
    return _as_line_table(records.withColumn("line", F.encode(F.regexp_replace("text", "\r\\z", ""), spec.encoding)))
