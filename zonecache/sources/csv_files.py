"""Headered CSV files whose columns are bound by header name, file by file.

Spark's CSV reader takes one header for all files and then binds columns by position,
which silently misreads a file whose columns come in another order. Here every file's own
first line is read, files are grouped by their trimmed header, and each group is read with
its own column order. Large files are read by several tasks unless quoted values hold line breaks. All values stay text; empty fields stay empty.
"""

from __future__ import annotations

import csv
import io
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quote and escape as Python's csv module writes them: '"' doubled inside quoted fields, which may
# hold line breaks. A file with such breaks is read by one task, so written files are kept to a
# bounded size; any other file is split among tasks.
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
# Writing keeps values byte for byte (Spark's writer trims them unless told not to).
CSV_WRITE_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false", "header": "true", "maxRecordsPerFile": "1000000"}


def file_layouts(spark: SparkSession, paths: str | list[str]) -> dict[str, tuple[str, bool]]:
    """First line of every file under ``paths``, and whether each of its lines is a record.

    A line that leaves a quoted field open holds an odd number of quotes. Lines of white space are
    records that only the reader of whole files keeps. Every split gives one partial row per file.
    Rows of one split arrive in file order, so the first line of a file is the row with the
    smallest generated id in its first split.
    """
    value = F.col("value")
    quotes = F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))
    in_first = F.col("_metadata.file_block_start") == 0
    found = (
        spark.read.text(paths)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.when(in_first, F.monotonically_increasing_id()).alias("seq"),
            value,
            ((quotes % 2 == 0) & ~value.rlike(r"^\s+$")).alias("whole"),
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "seq").alias("header"), F.min("whole").alias("whole"))
    )
    return {r["file_path"]: (r["header"], r["whole"]) for r in found.collect()}


def split_header(line: str) -> list[str]:
    """Column names of a header line, each with surrounding white space removed."""
    line = line.lstrip("﻿")
    names = next(csv.reader(io.StringIO(line)), [])
    return [n.strip() for n in names]


def read_csv_by_header(
    spark: SparkSession,
    paths: str | list[str],
    columns: list[str],
    required: list[str] | None = None,
    keep_file=None,
) -> DataFrame | None:
    """Read headered CSV files and return ``columns`` (text) plus ``file_path`` and ``file_name``.

    Files whose trimmed header lacks any of ``required`` are skipped, as are files for which
    ``keep_file(path)`` is false. Columns a kept file does not have are empty text. Returns
    None when no file is kept.
    """
    required = required or []
    groups: dict[tuple[tuple[str, ...], bool], list[str]] = defaultdict(list)
    for path, (line, whole) in sorted(file_layouts(spark, paths).items()):
        if keep_file is not None and not keep_file(path):
            continue
        names = tuple(split_header(line or ""))
        if all(r in names for r in required):
            groups[names, whole].append(path)

    parts = []
    for (names, whole), files in sorted(groups.items()):
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        raw = (
            spark.read.options(**CSV_OPTIONS)
            .option("multiLine", not whole)
            .option("header", "true")
            .option("enforceSchema", "true")
            .schema(schema)
            .csv(files)
        )
        picked = []
        for name in columns:
            if name in names:
                picked.append(F.coalesce(F.col(f"c{names.index(name)}"), F.lit("")).alias(name))
            else:
                picked.append(F.lit("").alias(name))
        parts.append(
            raw.select(
                *picked,
                F.col("_metadata.file_path").alias("file_path"),
                F.col("_metadata.file_name").alias("file_name"),
            )
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_stem(file_name: str | F.Column) -> F.Column:
    """File name without folder and last extension ('zipf_lru_50mb.csv' -> 'zipf_lru_50mb')."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    c = F.regexp_replace(c, r"\.(gz|bz2|zst|snappy)$", "")
    return F.regexp_replace(c, r"\.[^.]*$", "")
