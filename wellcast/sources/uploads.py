"""Uploaded CSV files, as delivered.

A file's whole text is one value, from a stored table or from files in a
folder. Uploads are limited to some megabytes each, so a file is the unit of
work and many files are read in parallel.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A comma outside double quotes.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
SINGLE_COLUMN_WITH_COMMA = "Header parsed to a single column containing a comma"

READINGS, RAINFALL = "readings", "rainfall"
CELLS = ["well_id", "region_id", "timestamp", "water_level", "amount_mm", "source"]
ROWS_AT_A_TIME = 20_000


def header_names(line: Column) -> Column:
    """Header fields split on unquoted commas, unquoted and trimmed."""
    fields = F.split(line, FIELD_SEPARATOR)
    return F.transform(fields, lambda f: F.regexp_replace(F.regexp_replace(f, r'^\s*"|"\s*$', ""), r"^\s+|\s+$", ""))


def with_headers(files: DataFrame) -> DataFrame:
    """``files`` with ``header_columns`` and ``refused``, read from their ``content``.

    An empty file has no names. A single name with a comma in it means that
    whole lines were quoted; such a file is refused.
    """
    text = F.regexp_replace(F.coalesce("content", F.lit("")), "^\ufeff", "")
    first = F.split(text, "\r\n|\n", 2)[0]
    names = F.when(text == "", F.array().cast("array<string>")).otherwise(header_names(first))
    refused = (F.size("header_columns") == 1) & F.get("header_columns", F.lit(0)).contains(",")
    return files.withColumn("header_columns", names).withColumn("refused", refused)


def delivered_headers(files: DataFrame) -> DataFrame:
    """(file_id, refused, header_columns) of files whose whole text is in ``content``."""
    return with_headers(files).select("file_id", "refused", "header_columns")


def folder_files(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """(upload_id, kind, arrived_at, content) of the files in a folder.

    The upload id is the path and a digest of the content, so a changed file
    is an upload of its own.
    """
    texts = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    digest = F.substring(F.sha2("value", 256), 1, 16)
    return texts.select(
        F.concat_ws("#", "_metadata.file_path", digest).alias("upload_id"), F.lit(kind).alias("kind"),
        F.col("_metadata.file_modification_time").alias("arrived_at"), F.col("value").alias("content"),
    )


def _records(content: str, trimmed: bool) -> Iterator[list[str | None]]:
    """The known cells of every data row of a file, in the order of ``CELLS``."""
    rows = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    names = {name.strip() if trimmed else name: i for i, name in enumerate(next(rows, []))}
    places = [names.get(cell, sys.maxsize) for cell in CELLS]
    for row in rows:
        if row:
            yield [row[i] if i < len(row) else None for i in places]


def file_lines(files: DataFrame) -> DataFrame:
    """Upload lines (upload_id, line_no, cells as text, arrived_at) of whole files.

    Double quotes enclose cells with commas, line breaks or doubled quotes.
    The header, which is line 1, names the columns in any order; around the
    names of rain files blanks don't count. Cells that a file or a line lacks
    are null, other columns are left out, and empty lines are not counted.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for upload_id, kind, arrived_at, content in batch.itertuples(index=False):
                held, line_no = [], 1
                for line_no, cells in enumerate(_records(content or "", kind == RAINFALL), start=2):
                    held.append((upload_id, line_no, *cells, arrived_at))
                    if len(held) == ROWS_AT_A_TIME:
                        yield pd.DataFrame(held, columns=columns)
                        held = []
                if held:
                    yield pd.DataFrame(held, columns=columns)

    columns = ["upload_id", "line_no", *CELLS, "arrived_at"]
    schema = f"upload_id string, line_no int, {', '.join(f'{c} string' for c in CELLS)}, arrived_at timestamp"
    return files.select("upload_id", "kind", "arrived_at", "content").mapInPandas(run, schema)
