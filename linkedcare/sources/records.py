"""Records of CSV files whose quoted cells may hold line breaks, read in splits of any size.

Whether a line starts a record depends on all lines before it. But each line can only do one of four things to the
state "inside a quoted cell": keep it, flip it, or set it to one of its two values. These effects add up, first
within each split of a file, then over the splits of each file, so no task has to see a whole file. Files no larger
than one split need none of this: a task takes such a file as one text and cuts it into its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The inside of a quoted cell up to where it may end, and a whole cell, quoted or not.
QUOTED = r'[^"]*+(?:""[^"]*+)*+'
CELL = rf'(?:"{QUOTED}"[^,]*+|[^",][^,]*+|)'
#: Lines that end within a quoted cell, if they start outside of one, and if they start inside.
OPENS = rf'^(?s:(?:{CELL},)*+"{QUOTED})$'
STAYS_OPEN = rf'^(?s:{QUOTED}(?:",(?:{CELL},)*+"{QUOTED})?)$'
#: A whole record within a text of many, up to its line break; a quoted cell that is never closed takes the rest.
CELL_OF_MANY = rf'(?:"{QUOTED}(?:"[^,\n]*+|\z)|[^",\n][^,\n]*+|)'
RECORD = rf'(?!\z)({CELL_OF_MANY}(?:,{CELL_OF_MANY})*+)(?:\n|\z)'
#: Larger files are read in splits even if one split could hold them, as a task has a few copies of a whole text in memory.
WHOLE_BYTES = 16 << 20


def _effects(rows: DataFrame, window, from_outside: Column, from_inside: Column) -> DataFrame:
    """Add ``flips`` and ``fixed``: what the rows up to each one do to the state, see :func:`_after`."""
    flips = F.sum((from_outside & ~from_inside).cast("int")).over(window)
    rows = rows.withColumn("flips", flips)
    known = F.when(from_outside == from_inside, F.pmod(from_outside.cast("int") + F.col("flips"), F.lit(2)))
    return rows.withColumn("fixed", F.last(known, ignorenulls=True).over(window))


def _after(inside: Column) -> Column:
    """Whether the state after a row is "inside", given the state before the first one."""
    return F.pmod(F.coalesce("fixed", inside.cast("int")) + F.col("flips"), F.lit(2)) == 1


def read_records(spark: SparkSession, path: str | list[str], glob: str = "*", head_lines: int = 0) -> DataFrame:
    """Records of the files under ``path``: feed_file, line_no (of its first line, from 1), received_at and text.

    The first ``head_lines`` lines of each file are records of their own whatever quotes they hold. Lines end
    with LF or CRLF; line breaks within a record stay as they are. A quote within an unquoted cell is text.
    """
    limit = min(WHOLE_BYTES, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    size = F.col("_metadata.file_size")
    small = _records_of_whole_files(files.text(path, wholetext=True).where(size <= limit), head_lines)
    return small.unionByName(_records_of_splits(files.text(path, lineSep="\n").where(size > limit), head_lines))


def _records_of_whole_files(files: DataFrame, head_lines: int) -> DataFrame:
    """Records of files that come as one text each."""
    head = F.regexp_extract("value", rf"\A(?:[^\n]*+\n){{0,{head_lines}}}", 0)
    texts = files.select(F.col("_metadata.file_path").alias("feed_file"), F.col("_metadata.file_modification_time").alias("received_at"), "value", head.alias("head"))
    body = F.substr("value", F.length("head") + 1)
    records = F.concat(F.regexp_extract_all("head", F.lit(r"([^\n]*+)\n"), F.lit(1)), F.regexp_extract_all(body, F.lit(RECORD), F.lit(1)))
    # A record stands at the place of its first line, with nulls at those of its other lines.
    lines = F.flatten(F.transform(records, lambda r: F.when(F.contains(r, F.lit("\n")), F.concat(
        F.array(r), F.array_repeat(F.lit(None).cast("string"), F.regexp_count(r, F.lit("\n"))))).otherwise(F.array(r))))
    record = F.col("record")
    text = F.when(record.endswith("\r") | record.endswith("\n"), F.regexp_replace(record, r"\r?\n\z|\r$", "")).otherwise(record)
    return (texts.select("feed_file", "received_at", F.posexplode(lines).alias("at", "record")).where("record is not null")
            .select("feed_file", (F.col("at") + 1).cast("bigint").alias("line_no"), "received_at", text.alias("text")))


def _records_of_splits(files: DataFrame, head_lines: int) -> DataFrame:
    """Records of files that come line by line, in splits."""
    raw = files.select("value", F.col("_metadata.file_path").alias("feed_file"), F.col("_metadata.file_block_start").alias("split"),
                       F.col("_metadata.file_modification_time").alias("received_at"), F.monotonically_increasing_id().alias("seq"))
    line = F.regexp_replace("value", "\r$", "")
    split = Window.partitionBy("feed_file", "split").orderBy("seq")
    quoted = F.contains("value", F.lit('"')) & ~((F.col("split") == 0) & (F.col("row") <= head_lines))
    # A line without a quote keeps the state; lines of the head are always outside.
    head = (F.col("split") == 0) & (F.col("row") <= head_lines)
    lines = (raw.withColumn("row", F.row_number().over(split))
             .withColumn("from_outside", quoted & line.rlike(OPENS))
             .withColumn("from_inside", ~head & (~quoted | line.rlike(STAYS_OPEN))))
    lines = _effects(lines, split.rowsBetween(Window.unboundedPreceding, 0), F.col("from_outside"), F.col("from_inside"))

    def starts(inside: bool) -> Column:
        """Whether a line starts a record if its split starts ``inside``."""
        return ~F.coalesce(F.lag(_after(F.lit(inside))).over(split), F.lit(inside))

    lines = lines.withColumns({"starts_outside": starts(False), "starts_inside": starts(True)})
    splits = lines.groupBy("feed_file", "split").agg(
        F.max("row").alias("rows"), F.max_by(_after(F.lit(False)), "seq").alias("from_outside"), F.max_by(_after(F.lit(True)), "seq").alias("from_inside"),
        F.max(F.when(F.col("starts_outside"), F.col("row"))).alias("last_outside"), F.max(F.when(F.col("starts_inside"), F.col("row"))).alias("last_inside"))
    file = Window.partitionBy("feed_file").orderBy("split")
    before = file.rowsBetween(Window.unboundedPreceding, -1)
    splits = _effects(splits, file.rowsBetween(Window.unboundedPreceding, 0), F.col("from_outside"), F.col("from_inside"))
    splits = splits.select(
        "feed_file", "split", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("lines_before"),
        F.coalesce(F.lag(_after(F.lit(False))).over(file), F.lit(False)).alias("inside"), "last_outside", "last_inside")
    last = F.when(F.col("inside"), F.col("last_inside")).otherwise(F.col("last_outside")) + F.col("lines_before")
    splits = splits.select("feed_file", "split", "lines_before", "inside", F.last(last, ignorenulls=True).over(before).alias("open_record"))

    joined = lines.join(splits, ["feed_file", "split"]).withColumns({
        "line_no": (F.col("row") + F.col("lines_before")).cast("bigint"),
        "first": F.when(F.col("inside"), F.col("starts_inside")).otherwise(F.col("starts_outside")),
        "open": _after(F.col("inside"))})
    whole = joined.where("first and not open").select("feed_file", "line_no", "received_at", line.alias("text"))
    record = F.coalesce(F.last(F.when(F.col("first"), F.col("line_no")), ignorenulls=True).over(split), F.col("open_record"))
    parts = joined.withColumn("record", record).where("open or not first").groupBy("feed_file", "record").agg(
        F.max("received_at").alias("received_at"), F.sort_array(F.collect_list(F.struct("line_no", "value"))).alias("lines"))
    text = F.regexp_replace(F.array_join("lines.value", "\n"), "\r$", "")
    return whole.unionByName(parts.select("feed_file", F.col("record").cast("bigint").alias("line_no"), "received_at", text.alias("text")))
