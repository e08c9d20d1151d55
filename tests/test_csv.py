"""Reading CSV exports: quoting, line breaks, gzip and landing text blobs as files."""

from __future__ import annotations

import csv
import gzip
import io
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabfit.plans.exports import land_csv_files, listing_csv_to_table, prepare_listings_from_csv
from tabfit.sources.csv import HeaderError, read_text_csv, write_text_files

# A small CSV export made up for the test: quoted line break, doubled quotes, empty cells, a
# trailing backslash.
SAMPLE = 'id,"a b",c\n1,"x\ny ""q"", z",\n2,"",N/A\n3,"end\\",7\n'
EXPECTED = {("1", 'x\ny "q", z', None), ("2", None, "N/A"), ("3", "end\\", "7")}


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_plain_and_gzip(spark, scratch):
    plain = os.path.join(scratch, "plain")
    os.makedirs(plain)
    with open(os.path.join(plain, "a.csv"), "w", newline="") as f:
        f.write(SAMPLE)
    zipped = os.path.join(scratch, "zipped")
    os.makedirs(zipped)
    with gzip.open(os.path.join(zipped, "a.csv.gz"), "wt", newline="") as f:
        f.write(SAMPLE)
    for folder in (plain, zipped):
        df = read_text_csv(spark, folder)
        assert df.columns == ["id", "a b", "c"]
        assert all(t.dataType.simpleString() == "string" for t in df.schema.fields)
        assert _rows(df) == EXPECTED


def test_crlf_and_missing_final_break(spark, scratch):
    text = SAMPLE.replace("\n", "\r\n").rstrip("\r\n")
    files = spark.createDataFrame([(1, text), (2, SAMPLE)], "file_id long, content string")
    write_text_files(files, "content", "file_id", scratch + "/landed")
    df = read_text_csv(spark, scratch + "/landed")
    got = Counter(tuple(r[c] for c in ["id", "a b", "c"]) for r in df.collect())
    # A line break inside quotes is read as LF, whichever line end the file uses.
    assert got == Counter(list(EXPECTED) * 2)


def test_landed_exports_match_python_csv(spark, odd, scratch):
    files = spark.read.parquet(f"{odd}/listing_csv_files.parquet")
    records = land_csv_files(spark, files, scratch + "/landed")
    got = Counter((r.source_file, r.id, r.price, r.Host_Name) for r in records.collect())
    expected = Counter()
    for f in files.collect():
        rows = list(csv.reader(io.StringIO(f.content, newline="")))
        header = rows[0]
        for rec in rows[1:]:
            if not rec:
                continue
            rec = dict(zip(header, [None if v == "" else v for v in rec]))
            expected[(f.file_name, rec["id"], rec["price"], rec["Host Name"])] += 1
    assert got == expected


def test_each_blob_is_one_file(spark, scratch):
    files = spark.createDataFrame([(i, f"h\n{i}\n") for i in range(5)], "file_id long, content string")
    write_text_files(files, "content", "file_id", scratch + "/out")
    parts = [d for d in os.listdir(scratch + "/out") if d.startswith("file_id=")]
    assert len(parts) == 5
    for d in parts:
        assert len([f for f in os.listdir(f"{scratch}/out/{d}") if f.startswith("part-")]) == 1
    assert spark.read.text(scratch + "/out").where(F.col("value") == "h").count() == 5


@pytest.mark.parametrize(("header", "named"), [("id,price,price", "'price' stands in cells 2, 3"), ("id,,price", "cell 2 is empty"), ("id,Price,price", "'Price'")])
def test_repeated_or_empty_header_names_raise(spark, scratch, header, named):
    good = "id,price,x\n1,$5.00,a\n"
    # Made-up exports: one with a sound header, one without.
    files = spark.createDataFrame([(1, "a.csv", good), (2, "b.csv", header + "\n2,$6.00,$7.00\n")], "file_id long, file_name string, content string")
    with pytest.raises(HeaderError, match=named):
        land_csv_files(spark, files, scratch + "/landed")
    with open(scratch + "/one.csv", "w") as file:
        file.write(header + "\n2,3,4\n")
    with pytest.raises(HeaderError, match=named):
        read_text_csv(spark, scratch + "/one.csv").select("id")


def test_no_files_give_an_empty_table(spark, odd, scratch):
    files = spark.read.parquet(f"{odd}/listing_csv_files.parquet").limit(0)
    files.write.parquet(scratch + "/listing_csv_files.parquet")
    for query in (prepare_listings_from_csv, listing_csv_to_table):
        empty, full = query(spark, scratch, f"{scratch}/{query.__name__}"), query(spark, odd, f"{scratch}/full/{query.__name__}")
        assert not empty.count() and empty.schema == full.schema


@pytest.mark.parametrize("header", ["id,Host Name,host-name\n", "id,%,price\n"])
def test_landing_rejects_clashing_or_empty_names(spark, scratch, header):
    from tabfit.operators.cleaning import ColumnNameError

    # Made-up export: a header whose clean names clash or are empty.
    files = spark.createDataFrame([(1, "a.csv", header + "1,x,y\n")], "file_id long, file_name string, content string")
    with pytest.raises(ColumnNameError):
        land_csv_files(spark, files, scratch + "/landed")
