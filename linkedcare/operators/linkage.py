"""Probabilistic record linkage of identity requests to the patient index (Fellegi–Sunter).

Exact matching misses people whose request carries a typo, a different
spelling or no identifier. Here every plausible pair is scored instead:

* **Blocking.** Candidate pairs come from equi-joins on composite keys
  (identifier; birth date with the phonetic code of either name; postcode
  with the family-name code; birth date with postcode). Both sides are
  exploded to one row per (rule, key) and joined once, so the whole candidate
  set is one shuffle join. A pair found by several rules is kept only under the
  first rule that finds it, so there is no ``distinct`` over pairs.
* **Comparison.** Each field is compared at nested levels, finest first
  (exact, then coarser keys such as the phonetic code or the postcode's outward
  code); a null on either side is "not compared" and weighs nothing.
* **Learned weights.** ``m`` (agreement among true matches) comes from
  identifier-confirmed pairs: the pairs blocked on a valid, equal identifier for
  the other fields, and pairs agreeing exactly on birth date, both names and
  postcode for the identifier itself. ``u`` (chance agreement) is exact from
  value frequencies: two random records agree on a key with probability
  ``sum_v a_v * b_v / (A * B)``, so it needs only per-value counts and a join
  of those counts, not a sample of pairs. Because the keys are nested, the
  chance of agreeing at exactly one level is a difference of two such sums.
* **Score.** ``match_weight`` is the prior log-odds plus the sum of
  ``log2(m/u)`` per field; ``match_probability`` is its logistic form.

The weights are a table of a few rows per field, whatever the data size; they
reach the scoring projection as one scalar subquery.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkedcare.functions.dates import parse_iso_ymd
from linkedcare.operators.identity import clean_requests
from linkedcare.session import fresh_folder


@dataclass(frozen=True)
class Comparison:
    """A compared field: nested level keys of the cleaned value, finest first."""

    field: str
    levels: tuple[tuple[str, Callable[[Column], Column]], ...]


def _upper(c: Column) -> Column:
    return F.upper(c)


def _soundex(c: Column) -> Column:
    """Phonetic code of the letters; the upper-cased value itself when it has no letters.

    Every level key is non-null exactly when the value is, so agreeing at a
    finer level always implies agreeing at every coarser one.
    """
    letters = F.upper(F.regexp_replace(c, r"[^\p{L}]", ""))
    return F.when(F.length(letters) > 0, F.soundex(letters)).otherwise(F.upper(c))


def _outward(c: Column) -> Column:
    return F.substring_index(c, " ", 1)


def _area(c: Column) -> Column:
    return F.regexp_extract(c, r"^([A-Z]+)", 1)


COMPARISONS = (
    Comparison("nhs_number", (("exact", lambda c: c),)),
    Comparison("date_of_birth", (("exact", lambda c: c), ("year_month", lambda c: F.trunc(c, "month")),
                                 ("year", lambda c: F.year(c)))),
    Comparison("postcode", (("exact", lambda c: c), ("outward", _outward), ("area", _area))),
    Comparison("given_name", (("exact", _upper), ("soundex", _soundex))),
    Comparison("family_name", (("exact", _upper), ("soundex", _soundex))),
    Comparison("sex", (("exact", lambda c: c),)),
)
FIELDS = tuple(c.field for c in COMPARISONS)

# Blocking rules, in priority order: name -> fields whose level-0/phonetic keys must be equal.
BLOCKING_RULES = (
    ("identifier", (("nhs_number", 0),)),
    ("dob_family", (("date_of_birth", 0), ("family_name", 1))),
    ("dob_given", (("date_of_birth", 0), ("given_name", 1))),
    ("postcode_family", (("postcode", 0), ("family_name", 1))),
    ("dob_postcode", (("date_of_birth", 0), ("postcode", 0))),
)

# Fields that must agree exactly for a pair to teach the identifier's m-probabilities.
_DEMOGRAPHIC_CONFIRMATION = ("date_of_birth", "given_name", "family_name", "postcode")

_BY_FIELD = {c.field: c for c in COMPARISONS}


def request_records(requests: DataFrame, as_of, key: str = "request_id") -> DataFrame:
    """Requests cleaned and named as index fields: ``rec_id`` plus the compared fields."""
    cleaned = clean_requests(requests, as_of)
    return cleaned.select(
        F.col(key).alias("rec_id"), "nhs_number", parse_iso_ymd(F.col("dob")).alias("date_of_birth"), "postcode",
        F.col("first_name").alias("given_name"), F.col("last_name").alias("family_name"), "sex")


def index_records(index: DataFrame, verified_only: bool = True) -> DataFrame:
    """Index patients as linkage records: ``rec_id`` plus the compared fields."""
    rows = index.where(F.col("verified")) if verified_only else index
    return rows.select(F.col("patient_id").alias("rec_id"), "nhs_number",
                       F.try_to_date(F.col("date_of_birth"), "yyyy-MM-dd").alias("date_of_birth"), "postcode",
                       "given_name", "family_name", "sex")


def _k(field: str, level: int) -> str:
    return f"k_{field}_{level}"


def with_level_keys(records: DataFrame) -> DataFrame:
    """``rec_id`` plus one key column per field and level, computed once per record."""
    return records.select("rec_id", *[fn(F.col(c.field)).alias(_k(c.field, j))
                                      for c in COMPARISONS for j, (_, fn) in enumerate(c.levels)])


_KEY_COLUMNS = tuple(_k(c.field, j) for c in COMPARISONS for j in range(len(c.levels)))


def _rule_key(parts) -> Column:
    """Hash of the composite blocking key, which takes less room than its text; null when any part is null."""
    keys = [F.col(_k(f, lv)) for f, lv in parts]
    complete = F.lit(True)
    for k in keys:
        complete = complete & k.isNotNull()
    return F.when(complete, F.xxhash64(F.concat_ws("\x1f", *[k.cast("string") for k in keys])))


def _rule_holds(parts) -> Column:
    """The pair agrees on every part of the rule (never null)."""
    cond = F.lit(True)
    for f, lv in parts:
        cond = cond & (F.col("l_" + _k(f, lv)) == F.col("r_" + _k(f, lv)))
    return F.coalesce(cond, F.lit(False))


def _blocked(keyed: DataFrame, prefix: str) -> DataFrame:
    """One row per record and blocking rule it can be blocked on: (rule, key, prefixed key columns)."""
    keys = F.array(*[F.struct(F.lit(i).alias("rule"), _rule_key(parts).alias("key"))
                     for i, (_, parts) in enumerate(BLOCKING_RULES)])
    exploded = keyed.select("*", F.explode(keys).alias("_b")).where(F.col("_b.key").isNotNull())
    return exploded.select(F.col("_b.rule").alias("_rule"), F.col("_b.key").alias("_key"),
                           *[F.col(c).alias(prefix + c) for c in ("rec_id",) + _KEY_COLUMNS])


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once and read back, so that several uses share the work and Spark knows their size."""
    folder = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


#: Records of one side of a block that meet those of the other side in one task.
BLOCK_ROWS = 5_000


def _meet(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every left record with every right one of the same ``_rule`` and ``_key``.

    A block with more than ``BLOCK_ROWS`` records on a side is cut into parts on that side, and each part
    meets each part of the other side on its own. So a common name with a default birth date spreads over
    many tasks, and every pair still meets once. The few large blocks are stored first: knowing their size, Spark
    sends them to the records instead of shuffling all records to them.
    """
    sizes = (left.groupBy("_rule", "_key").agg(F.count("*").alias("l_n"))
             .join(right.groupBy("_rule", "_key").agg(F.count("*").alias("r_n")), ["_rule", "_key"])
             .where((F.col("l_n") > BLOCK_ROWS) | (F.col("r_n") > BLOCK_ROWS))
             .select("_rule", "_key", *[F.ceil(F.col(f"{side}_n") / BLOCK_ROWS).cast("int").alias(f"{side}_parts") for side in "lr"]))
    sizes = _stored(sizes, "linkage-blocks")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        parts = {side: F.coalesce(f"{side}_parts", F.lit(1)) for side in (own, other)}
        return rows.join(sizes, ["_rule", "_key"], "left").withColumns({
            f"_{own}": F.pmod(F.xxhash64(f"{own}_rec_id"), parts[own]).cast("int"),
            f"_{other}": F.explode(F.sequence(F.lit(0), parts[other] - 1))}).drop("l_parts", "r_parts")

    return dealt(left, "l", "r").join(dealt(right, "r", "l"), ["_rule", "_key", "_l", "_r"]).drop("_l", "_r")


def candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Blocked pairs of left and right records, each pair once, under the first rule that finds it.

    Columns: ``rule`` (name), ``l_rec_id``, ``r_rec_id`` and both sides' level keys.
    """
    joined = _meet(_blocked(with_level_keys(left), "l_"), _blocked(with_level_keys(right), "r_"))
    first = F.lit(True)
    keep = F.lit(False)
    for i, (_, parts) in enumerate(BLOCKING_RULES):
        holds = _rule_holds(parts)  # different keys may share a hash
        keep = keep | ((F.col("_rule") == i) & first & holds)
        first = first & ~holds
    names = F.element_at(F.array(*[F.lit(n) for n, _ in BLOCKING_RULES]), F.col("_rule") + 1)
    return joined.where(keep).select(names.alias("rule"), *[F.col(p + c) for p in ("l_", "r_")
                                                            for c in ("rec_id",) + _KEY_COLUMNS])


def comparison_level(comp: Comparison) -> Column:
    """Finest level at which the pair agrees; ``len(levels)`` when none; -1 when either side is null."""
    f = comp.field
    level = F.lit(len(comp.levels))
    for j in reversed(range(len(comp.levels))):
        level = F.when(F.col("l_" + _k(f, j)) == F.col("r_" + _k(f, j)), F.lit(j)).otherwise(level)
    missing = F.col("l_" + _k(f, 0)).isNull() | F.col("r_" + _k(f, 0)).isNull()
    return F.when(missing, F.lit(-1)).otherwise(level)


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Comparison vectors: ``rule, l_rec_id, r_rec_id`` and ``gamma_<field>``, the level of each field."""
    return pairs.select("rule", "l_rec_id", "r_rec_id",
                        *[comparison_level(c).alias(f"gamma_{c.field}") for c in COMPARISONS])


def _level_rows() -> list[tuple[str, int, str]]:
    rows = []
    for c in COMPARISONS:
        rows += [(c.field, j, name) for j, (name, _) in enumerate(c.levels)]
        rows.append((c.field, len(c.levels), "else"))
    return rows


def _m_counts(compared: DataFrame) -> DataFrame:
    """Per (field, level): agreeing count and compared count among that field's training pairs."""
    confirmed_by_id = F.col("rule") == BLOCKING_RULES[0][0]
    confirmed_by_demo = F.lit(True)
    for f in _DEMOGRAPHIC_CONFIRMATION:
        confirmed_by_demo = confirmed_by_demo & (F.col(f"gamma_{f}") == 0)
    aggs = []
    for field, level, _ in _level_rows():
        train = confirmed_by_demo if field == "nhs_number" else confirmed_by_id
        g = F.col(f"gamma_{field}")
        aggs.append(F.count_if(train & (g == level)).alias(f"n|{field}|{level}"))
        if level == 0:
            aggs.append(F.count_if(train & (g >= 0)).alias(f"t|{field}"))
    wide = compared.agg(*aggs)
    entries = [F.struct(F.lit(f).alias("field"), F.lit(lv).alias("level"), F.col(f"`n|{f}|{lv}`").alias("m_n"),
                        F.col(f"`t|{f}`").alias("m_t")) for f, lv, _ in _level_rows()]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _value_counts(records: DataFrame) -> DataFrame:
    """Per (field, agreeing level, key value): number of records with that key."""
    entries = [F.struct(F.lit(c.field).alias("field"), F.lit(j).alias("level"),
                        fn(F.col(c.field)).cast("string").alias("v"))
               for c in COMPARISONS for j, (_, fn) in enumerate(c.levels)]
    return (records.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
            .where(F.col("v").isNotNull()).groupBy("field", "level", "v").agg(F.count(F.lit(1)).alias("n")))


def _u_probabilities(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per (field, level): chance that a random left and right record agree at exactly that level."""
    a, b = _value_counts(left), _value_counts(right)
    totals_a = a.where(F.col("level") == 0).groupBy("field").agg(F.sum("n").alias("na"))
    totals_b = b.where(F.col("level") == 0).groupBy("field").agg(F.sum("n").alias("nb"))
    both = (a.withColumnRenamed("n", "a").join(b.withColumnRenamed("n", "b"), ["field", "level", "v"])
            .groupBy("field", "level").agg(F.sum(F.col("a").cast("double") * F.col("b")).alias("ab")))
    levels = left.sparkSession.createDataFrame(_level_rows(), "field string, level int, level_name string")
    p = (levels.join(both, ["field", "level"], "left").join(totals_a, "field", "left").join(totals_b, "field", "left")
         .withColumn("p_agree", F.coalesce(F.col("ab"), F.lit(0.0)) / (F.col("na").cast("double") * F.col("nb"))))
    return p.select("field", "level", "level_name", "p_agree")


def linkage_weights(left: DataFrame, right: DataFrame, compared: DataFrame) -> DataFrame:
    """The learned parameters: ``field, level, level_name, m, u, weight`` (log2 of m/u).

    ``m`` uses add-one smoothing over the field's outcomes; ``u`` at a level is
    the chance agreement at that key less that of the next finer key, and at
    ``else`` one less the coarsest agreement.
    """
    p = _u_probabilities(left, right)
    n_levels = {c.field: len(c.levels) + 1 for c in COMPARISONS}
    outcomes = F.element_at(F.create_map(*[x for f, n in n_levels.items() for x in (F.lit(f), F.lit(n))]),
                            F.col("field"))
    finer = p.select("field", (F.col("level") + 1).alias("level"), F.col("p_agree").alias("p_finer"))
    j = (p.join(finer, ["field", "level"], "left").join(_m_counts(compared), ["field", "level"])
         .withColumn("p_finer", F.coalesce("p_finer", F.lit(0.0))))
    is_else = F.col("level_name") == "else"
    u = F.when(is_else, 1.0 - F.col("p_finer")).otherwise(F.col("p_agree") - F.col("p_finer"))
    m = (F.col("m_n") + 1.0) / (F.col("m_t") + outcomes)
    tiny = F.lit(1e-12)
    return (j.select("field", "level", "level_name", m.alias("m"), F.greatest(u, tiny).alias("u"))
            .withColumn("weight", F.log2(F.col("m") / F.col("u"))))


def prior_weight(left: DataFrame, right: DataFrame, compared: DataFrame) -> DataFrame:
    """One row: log2 odds that a random pair is a match.

    The share of identifier-bearing requests with an identifier-confirmed pair
    estimates how many requests have a match at all; each has one partner among
    the right records.
    """
    with_id = left.agg(F.count("nhs_number").alias("with_id"))
    confirmed = (compared.where(F.col("rule") == BLOCKING_RULES[0][0]).select("l_rec_id").distinct()
                 .agg(F.count(F.lit(1)).alias("confirmed")))
    n_right = right.agg(F.count(F.lit(1)).alias("n_right"))
    share = (F.col("confirmed") + 0.5) / (F.col("with_id") + 1.0)
    lam = share / F.greatest(F.col("n_right"), F.lit(1))
    prior = F.log2(lam / (1.0 - lam))
    return with_id.join(confirmed, how="inner").join(n_right, how="inner").select(prior.alias("prior"))


def _parameters(weights: DataFrame, prior: DataFrame) -> Column:
    """The weights as one scalar subquery: struct of prior and a map ``field:level -> weight``."""
    table = weights.agg(F.map_from_entries(F.collect_list(F.struct(
        F.concat_ws(":", "field", F.col("level").cast("string")), "weight"))).alias("w"))
    return table.join(prior, how="inner").select(F.struct("prior", "w").alias("p")).scalar()


def score_pairs(compared: DataFrame, params: Column, threshold: float) -> DataFrame:
    """Add ``match_weight``, ``match_probability`` and ``is_link`` from the parameters."""
    scored = compared.withColumn("_p", params)
    total = F.col("_p.prior")
    for f in FIELDS:
        g = F.col(f"gamma_{f}")
        w = F.element_at(F.col("_p.w"), F.concat(F.lit(f + ":"), g.cast("string")))
        total = total + F.when(g >= 0, w).otherwise(F.lit(0.0))
    scored = scored.withColumn("match_weight", total).drop("_p")
    prob = 1.0 / (1.0 + F.pow(F.lit(2.0), -F.col("match_weight")))
    return scored.withColumns({"match_probability": prob, "is_link": prob >= threshold})


def match_probabilistic(requests: DataFrame, index: DataFrame, as_of, threshold: float = 0.9,
                        key: str = "request_id", verified_only: bool = True) -> DataFrame:
    """Scored candidate pairs of requests and index patients.

    Columns: ``request_id, patient_id, rule, gamma_<field>..., match_weight,
    match_probability, is_link``. Every blocked pair is returned; ``is_link``
    marks those at or above ``threshold``.
    """
    left = request_records(requests, as_of, key)
    right = index_records(index, verified_only)
    # The weights and the scores both need the pairs, so these are found once and stored as small numbers.
    compared = _stored(compare_pairs(candidate_pairs(left, right)), "linkage-pairs")
    params = _parameters(linkage_weights(left, right, compared), prior_weight(left, right, compared))
    scored = score_pairs(compared, params, threshold)
    return scored.select(F.col("l_rec_id").alias(key), F.col("r_rec_id").alias("patient_id"), "rule",
                         *[f"gamma_{f}" for f in FIELDS], "match_weight", "match_probability", "is_link")


def best_links(scored: DataFrame, key: str = "request_id") -> DataFrame:
    """Per request: the highest-weight linked patient (smallest id on ties), via a combining aggregate."""
    links = scored.where(F.col("is_link"))
    order = F.struct(F.col("match_weight"), -F.col("patient_id"))
    return links.groupBy(key).agg(F.max_by(F.struct("patient_id", "match_weight", "match_probability"), order)
                                  .alias("b")).select(key, "b.*")
