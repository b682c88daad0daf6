"""Feed specifications and readers/writers for feed CSV files.

A feed file is UTF-8 CSV: some preamble lines, a header, then data lines with a
fixed number of cells. Every cell is kept as text so leading zeros survive.
The primary-care (GP) header repeats names (``Value``, ``Date``), so cells are
addressed by position and given our own column names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkedcare.functions.cells import nullify_tokens
from linkedcare.sources.records import read_records

LINEAGE = ("row_id", "feed_file", "line_no", "received_at")


@dataclass(frozen=True)
class FeedSpec:
    """Layout and rules of one feed."""

    name: str
    cells: tuple[str, ...]
    header: tuple[str, ...]
    preamble_lines: int
    identifier: str
    # (cell column, header text, rule kind) in the order rules are checked
    rules: tuple[tuple[str, str, str], ...]
    allowed_sex: tuple[str, ...]
    date_style: str  # "dd-Mon-yy" or "yyyy-m-d"
    # canonical output name -> cell column
    canonical: dict = field(default_factory=dict)
    has_measurements: bool = False


GP_FEED = FeedSpec(
    name="gp",
    cells=("nhs_number", "given_name", "family_name", "date_of_birth", "postcode", "address_line", "sex",
           "height_cm", "height_unit", "height_observation_time", "weight_kg", "weight_unit",
           "weight_observation_time", "consultation_id", "consultation_date", "consultation_time",
           "consultation_type", "user_type"),
    # The extract's own header line, repeated names included.
    header=("NHS Number", "Given Name", "Family Name", "Date of Birth", "Postcode", "Number and Street",
            "Gender", "Value", "Unit of Measure", "Date", "Value", "Unit of Measure", "Date",
            "Consultation ID", "Date", "Time", "Type of Consultation", "User Details' User Type"),
    preamble_lines=2,
    identifier="nhs_number",
    rules=(("nhs_number", "NHS Number", "identifier"), ("given_name", "Given Name", "present"),
           ("family_name", "Family Name", "present"), ("date_of_birth", "Date of Birth", "date"),
           ("sex", "Gender", "sex"), ("postcode", "Postcode", "postcode")),
    allowed_sex=("Male", "Female", "Indeterminate"),
    date_style="dd-Mon-yy",
    canonical={"nhs_number": "nhs_number", "given_name": "given_name", "family_name": "family_name",
               "date_of_birth": "date_of_birth", "postcode": "postcode", "sex": "sex"},
    has_measurements=True,
)

SFT_FEED = FeedSpec(
    name="sft",
    cells=("pas_number", "nhs_number", "first_name", "last_name", "date_of_birth", "sex", "postcode",
           "first_line_of_address"),
    header=("pas_number", "nhs_number", "first_name", "last_name", "date_of_birth", "sex", "postcode",
            "first_line_of_address"),
    preamble_lines=0,
    identifier="nhs_number",
    rules=(("nhs_number", "nhs_number", "identifier"), ("first_name", "first_name", "present"),
           ("last_name", "last_name", "present"), ("date_of_birth", "date_of_birth", "date"),
           ("sex", "sex", "sex"), ("postcode", "postcode", "postcode")),
    allowed_sex=("1", "2", "9"),
    date_style="yyyy-m-d",
    canonical={"nhs_number": "nhs_number", "given_name": "first_name", "family_name": "last_name",
               "date_of_birth": "date_of_birth", "postcode": "postcode", "sex": "sex"},
)

FEEDS = {"gp": GP_FEED, "sft": SFT_FEED}


def feed_spec(name: str) -> FeedSpec:
    """Spec by feed name, any case; unknown names raise."""
    try:
        return FEEDS[name.lower()]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS)}") from None


def with_null_tokens(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Cells that hold a null token become null; other text is left exactly as it is."""
    return lines.withColumns({c: nullify_tokens(F.col(c)) for c in spec.cells})


def complete_flag(spec: FeedSpec) -> Column:
    """True when no cell of the line was null in the input (a truncated line lacks trailing cells)."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(False)) for c in spec.cells], F.lit(True))


def _csv_options(spec: FeedSpec) -> dict:
    return {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "multiLine": "true"}


def read_feed_files(spark: SparkSession, path: str | list[str], spec: FeedSpec, glob: str = "*.csv") -> DataFrame:
    """Read feed CSV files (recursively) into lineage columns plus one string column per cell.

    Records are addressed by position, whatever the preamble and repeated headers hold. ``line_no`` is the
    1-based number of a record's first line within its file. Quoted cells keep their line breaks. Cells
    missing at the end of a short line are null; null tokens are not touched here (see :func:`with_null_tokens`).
    """
    head_lines = spec.preamble_lines + 1
    data = read_records(spark, path, glob, head_lines).where((F.col("line_no") > head_lines) & (F.length("text") > 0))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in spec.cells])
    cells = F.from_csv(F.col("text"), schema.simpleString(), _csv_options(spec))
    # As rows of an array the cells are parsed once, however many filters and keys of later steps use them.
    return data.select(F.xxhash64("feed_file", "line_no").alias("row_id"), "feed_file", "line_no", "received_at", F.inline(F.array(cells)))


def _csv_line(cols: list[Column]) -> Column:
    """One CSV line: cells quoted only when they hold a comma, quote or line break; null as empty."""
    def cell(text: Column) -> Column:
        return F.when(text.rlike(r'[",\r\n]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)
    texts = [F.coalesce(c.cast("string"), F.lit("")) for c in cols]
    plain = F.concat_ws(",", *texts)
    # Cells are looked at one by one only in lines with more commas than those between cells, a quote or a line break.
    commas = F.length(plain) - F.length(F.replace(plain, F.lit(","), F.lit("")))
    special = (commas >= len(cols)) | F.contains(plain, F.lit('"')) | F.contains(plain, F.lit("\n")) | F.contains(plain, F.lit("\r"))
    return F.when(special, F.array_join(F.transform(F.array(*texts), cell), ",")).otherwise(plain)


def write_feed_files(lines: DataFrame, all_files: DataFrame, spec: FeedSpec, out_dir: str,
                     preamble: list[str] | None = None) -> None:
    """Write lines back as feed CSV, one folder per input file, with the preamble and original header.

    ``all_files`` lists every input ``feed_file``; a file whose lines were all
    dropped still gets its preamble and header. Output folders are named by the
    input file's folder and name, so files of the same name from different
    folders stay apart. ``out_dir`` must not exist yet.
    """
    preamble = preamble if preamble is not None else [""] * spec.preamble_lines
    header_lines = [*preamble, ",".join(spec.header)]
    heads = all_files.select("feed_file").distinct().select(
        "feed_file",
        F.explode(F.array(*[F.struct(F.lit(i - len(header_lines)).cast("bigint").alias("line_no"),
                                     F.lit(t).alias("text")) for i, t in enumerate(header_lines)])).alias("h"),
    ).select("feed_file", "h.line_no", "h.text")
    body = lines.select("feed_file", "line_no", _csv_line([F.col(c) for c in spec.cells]).alias("text"))
    out = heads.unionByName(body).withColumns({
        "folder": F.regexp_extract("feed_file", "^(.*)/", 1), "file": F.element_at(F.split("feed_file", "/"), -1)})
    # Sorting by the partition columns first satisfies the writer's own ordering, so line order survives.
    (out.repartition("folder", "file").sortWithinPartitions("folder", "file", "line_no")
        .select("folder", "file", "text").write.partitionBy("folder", "file").text(out_dir))
