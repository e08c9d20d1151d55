"""CSV text: land text blobs as files and read CSV folders as all-text tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_text_files(df: DataFrame, content: str, key: str | list[str], path: str) -> None:
    """Write each row's ``content`` as one file under ``<path>/<key>=<value>/``
    (one folder level per key column; the last one must tell the rows apart).

    Rows are shuffled by ``key`` so that each key is written by exactly one task
    and becomes exactly one file. The text is written as it is, followed by one
    line break, which a CSV reader skips as a blank line. Executors write in
    parallel; nothing passes through the driver. The folder is replaced if it
    exists.
    """
    keys = [key] if isinstance(key, str) else key
    (
        df.select(*keys, F.col(content).alias("value"))
        .repartition(*keys)
        .write.mode("overwrite")
        .partitionBy(*keys)
        .text(path)
    )


class HeaderError(ValueError):
    """Raised when a header has empty or repeated names."""


def check_header(names: Sequence[str]) -> None:
    """Raise :class:`HeaderError` naming the cells that are empty or repeat a name."""
    places: dict[str, list[int]] = {}
    for place, name in enumerate(names, 1):
        places.setdefault(name.strip().lower(), []).append(place)
    problems = [f"header cell {', '.join(map(str, at))} is empty" if not name else f"header name {names[at[0] - 1]!r} stands in cells {', '.join(map(str, at))}"
                for name, at in places.items() if not name or len(at) > 1]
    if problems:
        raise HeaderError("; ".join(problems))


def read_text_csv(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    header: bool = True,
) -> DataFrame:
    """Read CSV files with a header into a table of text columns.

    Quoted fields may hold commas, line breaks and doubled quotes (``""`` is one
    quote); a backslash is an ordinary character; LF and CRLF both end a record;
    an empty cell, quoted or bare, is NULL; a line break inside quotes is read as
    LF. No type is inferred. All files need the same header: a file whose columns
    have another order or other names is an error, never read by position. So is a header with
    an empty name or with one that repeats without regard to case (:class:`HeaderError`), whatever columns are
    used later. Multi-line files cannot be split, so parallelism comes from the number of files.
    """
    text = spark.read.options(inferSchema=False, multiLine=multiline, quote='"', escape='"', mode="PERMISSIVE")
    records = text.csv(path)
    first = records.first() if header else None
    if first is None:
        return records
    names = [first[c] or "" for c in first.__fields__ if c.startswith("_c")]
    check_header(names)
    schema = StructType([StructField(name, StringType()) for name in names])
    return text.options(header=True, enforceSchema=False).schema(schema).csv(path)
