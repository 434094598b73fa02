"""Read and write the CRM import format: semicolon-delimited UTF-8 CSV with a header and minimal quoting."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions.delimited import split_cells, unquote
from leadflow.functions.times import utc_now
from leadflow.schema import NAME_COLUMNS, PHONE_COLUMNS
from leadflow.sources.filesystem import Files
from leadflow.sources.scratch import materialize

SEPARATOR = ";"

RECORDS_PER_FILE = 250_000

_COMPLETE = "_SUCCESS"
_PART_NAME = "contacts-{:06d}.csv"
_PART_PATTERN = re.compile(r"contacts-\d{6,}\.csv")

_WRITER_OPTIONS = {
    "header": True,
    "sep": SEPARATOR,
    "lineSep": "\n",
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes a record that starts with the comment character, so pick one that is quoted anyway.
    "comment": "\r",
}


def default_export_name(export_date: date, single_file: bool = False) -> str:
    return f"crm_contacts_{export_date:%Y%m%d}" + (".csv" if single_file else "")


def write_crm_file(
    contacts_df: DataFrame, path: str, single_file: bool = False
) -> None:
    """Write ``contacts_df`` in row order, replacing any single-file or multi-file export at ``path``.

    By default, ``path`` is a directory of numbered files, each with a header, and a ``_SUCCESS`` marker signals
    completion. With ``single_file`` it is one file written by a single task, which suits only small exports.

    New files are staged first, so a failed job leaves the previous export intact. That export is then archived
    under ``<path>.superseded`` before any new file is published, so old and new contacts never mix.
    Nothing is deleted. Unrelated files at ``path`` are preserved, and the export fails if they conflict with it.
    """
    fs, path = Files(contacts_df.sparkSession, path), path.rstrip("/")
    existing_paths = _existing_export_paths(fs, path, single_file)
    writer = (contacts_df.coalesce(1) if single_file else contacts_df).write.options(
        **_WRITER_OPTIONS
    )
    with fs.temporary_folder(fs.parent(path)) as temp_dir, ThreadPoolExecutor() as pool:
        writer.option("maxRecordsPerFile", 0 if single_file else RECORDS_PER_FILE).csv(
            f"{temp_dir}/staged"
        )
        staged_files = sorted(
            (name for name in fs.names(f"{temp_dir}/staged") if name.endswith(".csv")),
            key=_part_file_sort_key,
        )
        archive_dir = f"{path}.superseded/{utc_now():%Y%m%dT%H%M%S.%f}"
        for old_path in existing_paths:
            fs.publish(old_path, f"{archive_dir}/{old_path.rpartition('/')[2]}")
        targets = (
            [path]
            if single_file
            else [f"{path}/{_PART_NAME.format(i)}" for i in range(len(staged_files))]
        )
        list(
            pool.map(
                fs.publish,
                (f"{temp_dir}/staged/{name}" for name in staged_files),
                targets,
            )
        )
    if not single_file:
        fs.write_text(f"{path}/{_COMPLETE}", "")


def read_crm_file(spark: SparkSession, path: str) -> DataFrame:
    """Read exported contacts, with their raw text in ``record``. Phone columns are null if the file omits them.

    Files are read line by line, and large files are split across tasks. A line continues the previous record
    if an odd number of quotes precede it in its file.
    """
    reader = spark.read.option("lineSep", "\n")
    if Files(spark, path).is_folder(path):
        reader = reader.option("pathGlobFilter", "contacts-*.csv")
    lines_df = reader.text(path).select(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
        F.regexp_count("value", F.lit('"')).alias("quotes"),
    )
    lines_df = _with_preceding_sum(materialize(lines_df), "quotes", "earlier_quotes")
    lines_df = _with_preceding_sum(
        lines_df.withColumn("ends", F.expr("1 - (earlier_quotes + quotes) % 2")),
        "ends",
        "number",
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("file_block_start", "place", "value"))
    )
    columns = NAME_COLUMNS + PHONE_COLUMNS
    cells = F.coalesce(
        *(
            split_cells("record", SEPARATOR, len(layout))
            for layout in (columns, NAME_COLUMNS)
        )
    )
    return (
        lines_df.filter(F.col("number") > 0)
        .groupBy("file_path", "number")
        .agg(F.array_join(sorted_lines["value"], "\n").alias("record"))
        .withColumn("cells", cells)
        .select(
            *(unquote(F.get("cells", i)).alias(name) for i, name in enumerate(columns)),
            "record",
        )
    )


def _with_preceding_sum(lines_df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``, the running sum of ``column`` over the preceding lines of the same file.

    The sum is computed per block, so no single task has to process a whole multi-block file.
    """
    block_key = ["file_path", "file_block_start"]
    frame = (Window.unboundedPreceding, -1)
    file_window = (
        Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(*frame)
    )
    block_window = Window.partitionBy(*block_key).orderBy("place").rowsBetween(*frame)
    offsets_df = (
        lines_df.groupBy(*block_key)
        .agg(F.sum(column).alias(name))
        .withColumn(name, F.sum(name).over(file_window))
    )
    return lines_df.join(offsets_df, block_key).withColumn(
        name, F.zeroifnull(name) + F.zeroifnull(F.sum(column).over(block_window))
    )


def _existing_export_paths(fs: Files, path: str, single_file: bool) -> list[str]:
    """Return the paths to archive, success marker first. Exports are identified by file names or header."""
    if not fs.exists(path):
        return []
    if not fs.is_folder(path):
        if not fs.starts_with(path, SEPARATOR.join(NAME_COLUMNS)):
            raise ValueError(f"{path} exists and is not an export")
        return [path]
    file_names = fs.names(path)
    part_files = list(filter(_PART_PATTERN.fullmatch, file_names))
    export_files = (
        [_COMPLETE, *part_files]
        if part_files and _COMPLETE in file_names
        else part_files
    )
    if single_file and len(export_files) < len(file_names):
        raise ValueError(f"{path} is a folder with other files than an export's")
    return [path] if single_file else [f"{path}/{name}" for name in export_files]


def _part_file_sort_key(name: str) -> tuple[int, int]:
    """Parse the task and file numbers from a name like ``part-00012-<id>-c003.csv``."""
    task_number, file_number = re.fullmatch(r"part-(\d+)-.*c(\d+)\.csv", name).groups()
    return int(task_number), int(file_number)
