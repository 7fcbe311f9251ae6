"""Delivered CSV files, parsed as text.

A delivery is many files of some thousand records, so each task parses whole files.
Fields may then hold line breaks, and the number of fields tells a short record from
an over-long one.  Types are never inferred: that drops leading zeros from identifiers
and turns ``3`` into ``3.0``.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The tokens pandas reads as missing by default.
DEFAULT_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def csv_files(spark: SparkSession, path: str) -> DataFrame:
    """The files at ``path`` as rows of (file_name, content)."""
    return (spark.read.format("binaryFile").load(path)
            .select(F.col("_metadata.file_name").alias("file_name"), "content"))


def _records(content: bytes, encoding: str, errors: str = "strict") -> Iterator[list[str]]:
    """Records of a file, without empty lines, decoded as they are read."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    return filter(None, csv.reader(io.TextIOWrapper(io.BytesIO(content), encoding, errors, newline="")))


def check_headers(files: DataFrame, columns: list[str], encoding: str = "utf-8-sig") -> None:
    """Fail when a file's header lacks one of ``columns``; a file without any line passes.
    Headers are looked for in a file's first megabyte."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = [next(_records(start, encoding, "replace"), columns) for start in batch["start"]]
            lacking = [", ".join(c for c in columns if c not in have) for have in names]
            found = pd.DataFrame({"file_name": batch["file_name"], "lacking": lacking})
            yield found[found["lacking"] != ""]

    starts = files.select("file_name", F.substring("content", 1, 1 << 20).alias("start"))
    broken = starts.mapInPandas(run, "file_name string, lacking string").take(5)
    if broken:
        raise ValueError("mapped columns missing: " + "; ".join(f"{f}: {lacking}" for f, lacking in broken))


def parse_csv(files: DataFrame, columns: list[str], encoding: str = "utf-8-sig", skip_long: bool = False,
              missing: tuple[str, ...] = ("",), keep: tuple[str, ...] = ("file_name",),
              long_record: str | None = None) -> DataFrame:
    """The records of ``files`` (file_name, content): ``columns`` as text, and the file's
    own columns in ``keep``.

    Every file starts with a header line; columns it lacks are NULL.  Short records are
    filled up with NULL and empty lines are skipped.  A record with more fields than the
    header fails the job, or is left out with ``skip_long``.  If ``long_record`` names a
    column, such records are returned as well: as a list of all their fields in that
    column, which is NULL for all others.  Fields that equal one of ``missing`` become NULL.
    """
    absent = frozenset(missing)

    def rows(file: dict) -> Iterator[list]:
        records = _records(file["content"], encoding)
        names = next(records, [])
        places = [names.index(c) if c in names else len(names) for c in columns]
        for record in records:
            extra = [file[c] for c in keep] + [None] * bool(long_record)
            if len(record) <= len(names):
                yield [record[i] if i < len(record) and record[i] not in absent else None for i in places] + extra
            elif long_record:
                yield [None] * len(places) + extra[:-1] + [record]
            elif not skip_long:
                raise ValueError(f"{file['file_name']}: a record has {len(record)} fields, the header {len(names)}")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.to_dict("records"):
                for part in batched(rows(file), 10_000):
                    yield pd.DataFrame(part, columns=schema.names, dtype=object)

    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns]
                          + [T.StructField(c, files.schema[c].dataType) for c in keep])
    if long_record:
        schema = schema.add(long_record, T.ArrayType(T.StringType()))
    return files.select(*dict.fromkeys(["file_name", "content", *keep])).mapInPandas(run, schema)
