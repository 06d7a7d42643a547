"""Text file I/O: reading lines and writing reports."""

import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from jsoncells.functions.batched import pickle_module_by_value
from jsoncells.operators.counts import sort_by_key
from jsoncells.sources import filesystem

TEXT_OPTIONS = {"pathGlobFilter": "[!_.]*", "ignoreCorruptFiles": "false"}
DECODED_LINE_EXPR = "make_valid_utf8(value) AS line"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a file or directory into a ``line`` column, including blank lines.

    Hidden files are skipped and compressed files are decompressed. A leading byte order mark is dropped,
    lines end at LF, CR or CRLF, and invalid UTF-8 is replaced with U+FFFD.
    """
    return spark.read.options(**TEXT_OPTIONS).text(path).selectExpr(DECODED_LINE_EXPR)


def read_lines_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like ``read_lines``, adding each line's position and a ``well_encoded`` flag for valid UTF-8.

    A large file is read in several splits. ``split_start`` identifies the split, and ``ordinal``
    increases by one per line within a split.
    """
    return (
        spark.read.options(**TEXT_OPTIONS)
        .text(path)
        .selectExpr(
            "_metadata.file_path AS file_path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS ordinal",
            "is_valid_utf8(value) AS well_encoded",
            DECODED_LINE_EXPR,
        )
    )


def fail_if_exists(spark: SparkSession, output_dir: str) -> None:
    """Fail fast if the output directory already exists."""
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} already exists")


def write_report(counts: DataFrame, output_dir: str, single_file: bool = True) -> None:
    """Write ``key, n`` to a new directory as unquoted, tab-separated lines sorted by key.

    With ``single_file``, one task writes the report, which suits low-cardinality keys. Otherwise tasks
    write in parallel, and concatenating their files in name order gives the same report.
    """
    sorted_counts = (
        counts.repartition(1).sortWithinPartitions("key")
        if single_file
        else sort_by_key(counts)
    )
    lines = sorted_counts.selectExpr(r"concat(key, '\t', string(n))")
    lines.write.text(output_dir, compression="none", lineSep="\n")


def unpack_files(archive: DataFrame, output_dir: str) -> int:
    """Write each ``file_name, body`` row as a file in a new directory and return the file count.

    Names are percent-encoded to prevent path traversal and avoid unsupported characters. All but ``.gz``
    files get a ``.txt`` extension, so that Spark infers nothing else from a file's name.
    """
    spark = archive.sparkSession
    fail_if_exists(spark, output_dir)
    filesystem.make_folder(spark, output_dir)
    write_partition = partial(
        pickle_module_by_value(_write_files),
        quote(filesystem.qualify_path(spark, output_dir), safe="/:@"),
    )
    file_counts = archive.selectExpr("file_name", "body").mapInArrow(
        write_partition, "n bigint"
    )
    return file_counts.selectExpr("coalesce(sum(n), 0)").first()[0]


def decode_file_name(uri_expr: str) -> str:
    """Build a SQL expression for a file's name before ``unpack_files``; its URI adds a second layer of encoding."""
    encoded_name_expr = (
        rf"regexp_replace(substring_index({uri_expr}, '/', -1), r'\.txt\z', '')"
    )
    return f"url_decode(url_decode({encoded_name_expr}))"


def _write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, output_dir = pyarrow.fs.FileSystem.from_uri(folder_uri)
    for batch in batches:
        for name, body in zip(batch["file_name"].to_pylist(), batch["body"]):
            # A failed task leaves at most a hidden temporary file, and retries are idempotent.
            temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(body.as_buffer())
            fs.move(
                temp_path,
                f"{output_dir}/{quote(name, safe='')}{'' if name.endswith('.gz') else '.txt'}",
            )
        yield pa.record_batch({"n": [batch.num_rows]})
