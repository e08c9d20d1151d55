"""Queries over raw export files and headers: CSV landing, header cleaning and table shapes.

CSV exports arrive as text blobs (``listing_csv_files.content``). They are
landed as one file each by the executors and read back with Spark's CSV reader,
so files are parsed in parallel, one task per file, and records never pass
through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.names import clean_name_expr
from tabfit.functions.parsers import parse_money, parse_number
from tabfit.operators.cleaning import sanitize_columns
from tabfit.operators.profiling import table_shape
from tabfit.plans.listings import prepare_listings
from tabfit.plans.preset import MODEL_COLUMNS
from tabfit.sources.csv import read_text_csv, write_text_files
from tabfit.sources.tables import read_table
from tabfit.sources.workspace import work_path

# --- header names -----------------------------------------------------------------------------


def sanitize_columns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export header cell with its clean column name."""
    df = read_table(spark, tables_dir, "export_headers")
    return df.select("export_id", "position", "raw_name", clean_name_expr("raw_name").alias("clean_name"))


SANITIZE_COLUMNS_SQL = r"""
SELECT export_id, position, raw_name,
       regexp_replace(replace(replace(replace(replace(raw_name, ' ', '_'), '-', '_'), '/', '_'), '&', 'and'),
                      '[^\p{L}\p{Nd}_]', '', 'g') AS clean_name
FROM export_headers
"""


def header_problems(headers: DataFrame) -> DataFrame:
    """Per export, clean names that are empty or that clash ignoring case, with their positions.

    Copies of a header cell (same export and position) count once. Groups are
    the cells of one export, so ``collect_list`` holds one header at most.
    """
    cells = headers.dropDuplicates(["export_id", "position"]).select(
        "export_id", "position", F.lower(clean_name_expr("raw_name")).alias("clean_name"))
    groups = cells.groupBy("export_id", "clean_name").agg(
        F.count(F.lit(1)).alias("cells"), F.array_sort(F.collect_list("position")).alias("positions"))
    problem = (F.when(F.col("clean_name") == F.lit(""), F.lit("empty"))
               .when(F.col("cells") >= 2, F.lit("collision")))
    return groups.select("export_id", "clean_name", problem.alias("problem"), "positions") \
        .where(F.col("problem").isNotNull())


def header_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty or clashing clean header names within each export."""
    return header_problems(read_table(spark, tables_dir, "export_headers"))


HEADER_COLLISIONS_SQL = r"""
WITH cells AS (
  SELECT DISTINCT ON (export_id, position) export_id, position,
         lower(regexp_replace(replace(replace(replace(replace(raw_name, ' ', '_'), '-', '_'), '/', '_'), '&', 'and'),
                              '[^\p{L}\p{Nd}_]', '', 'g')) AS clean_name
  FROM export_headers
), g AS (
  SELECT export_id, clean_name, count(*) AS cells, list_sort(list(position)) AS positions FROM cells GROUP BY ALL
)
SELECT export_id, clean_name, CASE WHEN clean_name = '' THEN 'empty' ELSE 'collision' END AS problem, positions
FROM g WHERE clean_name = '' OR cells >= 2
"""


# --- table shapes -------------------------------------------------------------------------------

# Listing tables profiled by the table_shape query.
LISTING_TABLES = ["listing_scrapes", "listing_features", "scored_listings", "listing_csv_files",
                  "export_headers", "model_grids"]


def table_shape_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and top-level columns of each listing table."""
    parts = [table_shape(read_table(spark, tables_dir, t)).select(F.lit(t).alias("table_name"), "rows", "columns")
             for t in LISTING_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _shape_sql() -> str:
    counts = {"listing_scrapes": 57, "listing_features": 21, "scored_listings": 6, "listing_csv_files": 4,
              "export_headers": 3, "model_grids": 5}
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows, {counts[t]} AS columns FROM {t}" for t in LISTING_TABLES)


TABLE_SHAPE_SQL = _shape_sql()


# --- CSV exports ----------------------------------------------------------------------------------

def land_csv_files(spark: SparkSession, files: DataFrame, folder: str, expected: Sequence[str] = ()) -> DataFrame:
    """Write each export's text as one CSV file and read all of them as text records.

    Files are kept apart by their header line, so exports with columns in another
    order, or without some, are read by name; a column that a file lacks is NULL.
    Returns the records with clean column names and ``source_file`` (the
    export's file name). Raises on empty, repeated or clashing names in any header. Without files
    the result is empty and has the ``expected`` columns.
    """
    header = F.regexp_extract("content", "^[^\\r\\n]*", 0)
    keyed = files.select(F.md5(header).alias("header"), "file_id", F.base64(F.encode("file_name", "UTF-8")).alias("source_file"), "content")
    write_text_files(keyed, "content", ["header", "file_id", "source_file"], folder)
    records = None
    for row in keyed.select("header").distinct().orderBy("header").collect():
        same = read_text_csv(spark, f"{folder}/header={row.header}")
        data_cols = [c for c in same.columns if c not in ("file_id", "source_file")]
        clean = sanitize_columns(same.select(*[F.col(f"`{c}`") for c in data_cols])).columns
        renamed = same.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(data_cols, clean)],
                              F.decode(F.unbase64("source_file"), "UTF-8").alias("source_file"))
        records = renamed if records is None else records.unionByName(renamed, allowMissingColumns=True)
    if records is None:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in [*expected, "source_file"]))
    return records


def _csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_csv_files")


def prepare_listings_from_csv(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Model table built from the records of the raw CSV exports (written, replacing the table)."""
    folder = work_path(spark, "landing", "listing_csv", unique=True)
    output = output or work_path(spark, "tables", "model_table_from_csv")
    records = land_csv_files(spark, _csv_files(spark, tables_dir), folder, ["id", *MODEL_COLUMNS]).drop("source_file")
    prepare_listings(records, key="id").write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def typed_exports(records: DataFrame) -> DataFrame:
    """Typed landing table of export records: ids, names, scrape date, price and counts."""
    c = F.col
    return records.select(
        "source_file",
        F.when(c("id").rlike(_INTEGER), c("id").try_cast("bigint")).alias("id"),
        "Host_Name", "neighbourhood_area",
        F.when(c("last_scraped").rlike(_DATE), c("last_scraped").try_cast("date")).alias("last_scraped"),
        parse_money("price").alias("price"),
        parse_number("accommodates").alias("accommodates"),
        parse_number("bedrooms").alias("bedrooms"),
    )


LANDED_COLUMNS = ["source_file", "id", "Host_Name", "neighbourhood_area", "last_scraped", "price",
                  "accommodates", "bedrooms"]


def listing_csv_to_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Land the CSV exports as a typed table partitioned by scrape date."""
    folder = work_path(spark, "landing", "listing_csv", unique=True)
    output = output or work_path(spark, "tables", "listing_exports")
    records = land_csv_files(spark, _csv_files(spark, tables_dir), folder, LANDED_COLUMNS[1:])
    typed = typed_exports(records)
    typed.write.mode("overwrite").partitionBy("last_scraped").parquet(output)
    return spark.read.schema(typed.schema).parquet(output).select(*LANDED_COLUMNS)  # an empty table has no file to take the columns from
