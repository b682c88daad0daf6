"""Benchmark questions that leaked into a corpus, also with other numbers, names and units.

Texts are brought to a template: numbers, names inside sentences and units of measure become typed
placeholders. A word that begins a sentence may be a name or not, so a second template takes every
capitalised word for one. Runs of five template words are joined by their hashes, from either template.
A document holds a question if it has most of its runs, and if what stands in the question's slots was
replaced in a consistent way.
Everything is a DataFrame expression, so the work stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkedcare.llm.texts import saved
from linkedcare.sources.tables import read_table

WINDOW = 5
#: Characters for private use: no rule for names, numbers, units or punctuation takes them for its own.
NUMBER, NAME, UNIT = "\ue000", "\ue001", "\ue002"
UNITS = "mm|cm|m|km|in|ft|mi|mg|g|kg|lb|oz|ml|l|s|min|h|hours?|minutes?|days?|weeks?|years?|miles?|metres?|meters?|euros?|dollars?|percent"
#: What becomes a placeholder, in this order. A capitalised word is a name unless it can begin a sentence.
SLOTS = ((r"(?<=[\p{Ll}\p{N},;:] )\p{Lu}[\p{Ll}]+", NAME), (r"[\p{N}]+(?:[.,][\p{N}]+)*", NUMBER),
         (rf"(?<={NUMBER} )(?:{UNITS})\b", UNIT), (rf"[^\p{{L}}\p{{N}}\s{NUMBER}{NAME}{UNIT}]+", ""))
#: Capitalised words that are left in a template: those that can begin a sentence.
FIRST_WORD = r"(?<!\S)\p{Lu}\p{Ll}+"


def template(text: Column) -> Column:
    """``text`` with placeholders for names inside sentences, numbers and units, and without punctuation."""
    for pattern, placeholder in SLOTS:
        text = F.regexp_replace(text, pattern, placeholder)
    return text


def template_words(filled: Column) -> Column:
    """The words of a template; one entry, maybe empty, for each that white space bounds."""
    return F.split(F.lower(filled), r"\s")


def _with_runs(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys, strict, loose): hashes of every run of five words, in order, by the first and by the second template.

    Each step is a column, so that it is worked out once. Shorter texts have null.
    """
    rows = rows.select(*keys, template(F.col("text")).alias("strict"))
    rows = rows.select(*keys, "strict", F.regexp_replace("strict", FIRST_WORD, NAME).alias("loose"))
    rows = rows.select(*keys, *[F.array_remove(template_words(F.col(c)), "").alias(c) for c in ("strict", "loose")])
    rows = rows.select(*keys, *[F.transform(c, lambda w: F.xxhash64(w)).alias(c) for c in ("strict", "loose")])

    def runs(c: str) -> Column:
        run = F.transform(F.sequence(F.lit(0), F.size(c) - WINDOW), lambda i: F.xxhash64(*[F.get(c, i + k) for k in range(WINDOW)]))
        return F.when(F.size(c) >= WINDOW, run).alias(c)

    return rows.select(*keys, runs("strict"), runs("loose"))


def _aligned(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys, place, strict, template, written) of each word that the templates keep.

    ``template`` is the word in the second template; ``strict`` tells whether the first has it as well.
    """
    rows = rows.select(*keys, "text", template(F.col("text")).alias("filled"))
    both = F.arrays_zip(template_words(F.col("filled")).alias("strict"), template_words(F.regexp_replace("filled", FIRST_WORD, NAME)).alias("template"),
                        F.split(F.col("text"), r"\s").alias("written"))
    kept = F.filter(both, lambda w: w["template"] != "")
    return (rows.select(*keys, F.posexplode(kept).alias("place", "w"))
            .select(*keys, "place", (F.col("w.strict") == F.col("w.template")).alias("strict"), "w.template", "w.written"))


def find_leaks(docs: DataFrame, questions: DataFrame, least_coverage: float = 0.8, least_consistency: float = 0.8,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and question it holds: doc_id, ``text_hash``, item_id, coverage, consistency.

    ``coverage`` is the part of the question's runs that the document has. ``consistency`` is the part of
    the question's slot values that the document replaces by one value each; it is 1 without slots. A word
    that begins a sentence is a slot if the document has another there, or if it is a name elsewhere. Null
    and empty texts hold nothing; questions of fewer than five words are too short to be recognised.
    Repeated rows count once.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")).where("text is not null")
    questions = questions.select("item_id", "text").where("item_id is not null and text is not null").dropDuplicates(["item_id"])
    asked_runs = _with_runs(questions, "item_id").withColumn("runs", F.size(F.array_distinct("strict")))
    wanted = (asked_runs.select("item_id", "runs", F.explode(F.arrays_zip("strict", "loose")).alias("r"))
              .select("item_id", "runs", F.col("r.strict").alias("run"), F.explode(F.array("r.strict", "r.loose")).alias("window")).distinct())
    held = _with_runs(docs, "doc_id", "text_hash").select("doc_id", "text_hash", F.explode(F.array_union("strict", "loose")).alias("window"))
    key = ["doc_id", "text_hash", "item_id"]
    covered = saved(held.join(wanted, "window").groupBy(*key).agg((F.count_distinct("run") / F.first("runs")).alias("coverage"))
                    .where(F.col("coverage") >= least_coverage), "covered-questions")

    asked = _aligned(questions, "item_id").withColumnsRenamed({"place": "at", "written": "value", "strict": "sure"})
    again = docs.join(covered.select("text_hash").distinct(), "text_hash", "left_semi").dropDuplicates(["text_hash"])
    written = _aligned(again, "text_hash").join(covered.select("text_hash", "item_id").distinct(), "text_hash")
    pairs = written.join(asked, ["item_id", "template"]).withColumn("shift", F.col("place") - F.col("at"))
    place = Window.partitionBy("text_hash", "item_id").orderBy(F.desc("n"), "shift")
    shift = (pairs.groupBy("text_hash", "item_id", "shift").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("best", F.row_number().over(place)).where("best = 1").select("text_hash", "item_id", "shift"))
    slots = (pairs.where(F.col("template").isin(NUMBER, NAME, UNIT)).join(shift, ["text_hash", "item_id", "shift"])
             .groupBy("text_hash", "item_id", "value").agg((F.count_distinct("written") == 1).cast("double").alias("steady"),
                                                           F.max(F.col("sure") | (F.col("written") != F.col("value"))).alias("slot"))
             .where("slot")
             .groupBy("text_hash", "item_id").agg(F.avg("steady").alias("consistency")))
    return (covered.join(slots, ["text_hash", "item_id"], "left").withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
            .where(F.col("consistency") >= least_consistency).select(*key, "coverage", "consistency"))


def leaked_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ``documents`` hold which questions of ``benchmark``."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
