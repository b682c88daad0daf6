"""Feed files with line breaks in quoted cells, read in splits of any size. All cells are made up for the tests."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from linkedcare.sources import records
from linkedcare.sources.feeds import GP_FEED, SFT_FEED, read_feed_files, write_feed_files
from linkedcare.sources.records import read_records

CELLS = ["", "plain", "O'Brien", "two\nlines", "win\r\nbreak", "\n", "\"quoted\"", 'a,"b",c', '"', ',"', '",\n', "x" * 300, "\n\n\"\n", "é\rü"]


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def rows(seed: int, count: int, width: int) -> list[list[str]]:
    draw = random.Random(seed)
    return [[f"{seed}-{k}", *draw.choices(CELLS, weights=[20, 20, 20] + [1] * 11, k=width - 1)] for k in range(count)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_records_equal_a_whole_file_reader(spark, small_splits, tmp_path, ending):
    want = {}
    for seed in range(6):
        text = io.StringIO()
        text.write(f'a "stray quote{ending}head{ending}')
        csv.writer(text, lineterminator=ending).writerows(rows(seed, 80, 5))
        (tmp_path / f"f{seed}.csv").write_bytes(text.getvalue().encode())
        lines, at = [], 3
        for row in rows(seed, 80, 5):
            lines.append((at, row))
            at += 1 + sum(c.count("\n") for c in row)
        want[f"f{seed}.csv"] = lines
    got = read_records(spark, str(tmp_path), "*.csv", 2)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > len(want)
    assert got.count() == sum(len(v) + 2 for v in want.values())
    found: dict = {name: [] for name in want}
    for r in got.where("line_no > 2").collect():
        found[r.feed_file.rsplit("/", 1)[1]].append((r.line_no, next(csv.reader(io.StringIO(r.text, newline="")))))
    assert {name: sorted(v) for name, v in found.items()} == want


def test_a_stray_quote_takes_no_other_line(spark, tmp_path):
    (tmp_path / "f.csv").write_text('h\n1,a"b,c\n2,"x"y,\n3,p,q\n4,"open\nend",r\n5,,\n')
    got = read_records(spark, str(tmp_path), head_lines=1).orderBy("line_no").collect()
    assert [(r.line_no, r.text) for r in got] == [(1, "h"), (2, '1,a"b,c'), (3, '2,"x"y,'), (4, "3,p,q"), (5, '4,"open\nend",r'), (7, "5,,")]


@pytest.mark.parametrize("spec", [GP_FEED, SFT_FEED], ids=["gp", "hospital"])
def test_written_feeds_read_back_equal(spark, small_splits, tmp_path, spec):
    data = [(f"day/f{k % 3}.csv", k, *row) for k, row in enumerate(rows(9, 90, len(spec.cells)))]
    lines = spark.createDataFrame(data, ["feed_file", "line_no", *spec.cells])
    write_feed_files(lines, lines.select("feed_file"), spec, str(tmp_path / "out"))
    back = read_feed_files(spark, str(tmp_path / "out"), spec, glob="*")
    got = {r[spec.cells[0]]: [c or "" for c in r[2:]] for r in back.select(F.col("feed_file"), "line_no", *spec.cells).collect()}
    assert got == {row[2]: list(row[2:]) for row in data} and back.count() == len(data)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_small_files_are_cut_into_the_records_that_splits_give(spark, tmp_path, monkeypatch, ending):
    for seed in range(6):
        text = io.StringIO()
        text.write(f'a "stray quote{ending}head{ending}')
        csv.writer(text, lineterminator=ending).writerows(rows(seed, 80, 5))
        (tmp_path / f"f{seed}.csv").write_bytes(text.getvalue().encode())
    for k, text in enumerate(["", "x", '"x', "x\n", "\n", "a\nb", 'a\n"b\n', "a\nb\n\n\nc\n\n", 'a\nb\n1,"open\n\nto the end\n', 'a\nb\n1,a"b,c\n"x"y,\n,"p\nq"r,\n,,']):
        (tmp_path / f"g{k}.csv").write_text(text.replace("\n", ending), newline="")
    whole = [tuple(r) for r in read_records(spark, str(tmp_path), "*.csv", 2).collect()]
    monkeypatch.setattr(records, "WHOLE_BYTES", -1)
    split = [tuple(r) for r in read_records(spark, str(tmp_path), "*.csv", 2).collect()]
    assert sorted(whole) == sorted(split) and len(whole) > 6 * 80


def test_cells_are_parsed_once_whatever_filters_follow(spark, tmp_path):
    (tmp_path / "f.csv").write_text("\n\nhead\n" + ",".join("x" for _ in GP_FEED.cells) + "\n")
    found = read_feed_files(spark, str(tmp_path), GP_FEED).where("length(trim(nhs_number)) > 0 and upper(sex) <> 'Y'")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 1 and plan.count("from_csv") == 1
