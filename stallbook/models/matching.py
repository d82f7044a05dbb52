"""Fuzzy-match source customers to warehouse customers stored under a different name or email.

A pair's score is the total weight of its matching fields. To avoid pairwise scoring, each row is
exploded into one match key per field combination that reaches the review threshold. An equi-join on
these keys finds the best match exactly, however many customers share a name or address.
The best pair is then rescored by edit distance, giving partial credit for typos and flagging
conflicting fields.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.keys import is_complete_key
from stallbook.functions.text import canonicalize_email, normalize_words
from stallbook.operators.joins import shuffle_lookup_join, auto_salted_lookup_join
from stallbook.operators.ranking import top_n_per_group
from stallbook.operators.sizing import ensure_min_parallelism
from stallbook.sources.releases import open_tables
from stallbook.sources.scratch import stash
from stallbook.sources.tables import CUSTOMERS, SOURCE_CUSTOMERS

EXACT_MATCH_WEIGHTS = {
    "email": 5,
    "address": 3,
    "birthday": 2,
    "given_name": 2,
    "surname": 2,
}

# No single field reaches REVIEW_SCORE, so a shared or fake email alone never produces a match.
REVIEW_SCORE, MATCH_SCORE = 6, 9

# Partial credit for fields at edit distance 1 (one insertion, deletion or substitution).
FUZZY_MATCH_WEIGHTS = {"email": 3, "address": 1, "given_name": 1, "surname": 1}

# Every field combination that reaches REVIEW_SCORE contains one of these keys.
BLOCKING_KEYS = (
    ("email",),
    ("given_name", "surname"),
    ("address", "birthday"),
    ("given_name", "birthday"),
)

# Sentinel value that source systems use for a missing birthday.
UNKNOWN_BIRTHDAY = date(1900, 1, 1)

_SOURCE_COLUMNS = ["source_customer_id", *CUSTOMERS.version_columns]


def customer_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct source customer row with its most likely warehouse match.

    `verdict` is `exact` if the load will find the row by key, `match` if the load would insert a
    duplicate, `review` if the match is weak, has conflicts or is tied between several `candidates`, and
    `new` otherwise. `customer_id` is the lowest ID among the best candidates. `agrees_on` lists the fields
    in the match key, and `differs_in` flags a conflicting birthday or given name, as between members of
    one household. Given name and surname may appear in either order.
    """
    tables = open_tables(spark, data_dir)
    existing = tables.read(CUSTOMERS)
    source = tables.read(SOURCE_CUSTOMERS).withColumnRenamed(
        "customer_id", "source_customer_id"
    )
    source_with_ids = stash(
        auto_salted_lookup_join(
            source,
            _aggregate_candidates(existing, *CUSTOMERS.key),
            CUSTOMERS.key,
            "left",
        ).distinct()
    )

    unmatched = stash(
        _explode_name_orders(
            _with_match_fields(
                source_with_ids.where("customer_id IS NULL").select(*_SOURCE_COLUMNS)
            )
        )
    )
    candidates = stash(
        _filter_by_blocking_keys(
            stash(
                _with_match_fields(ensure_min_parallelism(existing)).select(
                    "customer_id", *EXACT_MATCH_WEIGHTS
                )
            ),
            unmatched,
        )
    )
    candidates_by_key = _aggregate_candidates(_with_match_keys(candidates), "clue")
    matches = shuffle_lookup_join(
        _with_match_keys(stash(_filter_by_blocking_keys(unmatched, candidates))),
        candidates_by_key,
        "clue",
    )
    matches = matches.select(
        *_SOURCE_COLUMNS, "customer_id", "candidates", "clue.score", "clue.agrees_on"
    )
    # Add a null-score fallback for each source row. It ranks first only if the row has no match.
    matches_with_fallback = matches.unionByName(
        unmatched.select(*_SOURCE_COLUMNS), allowMissingColumns=True
    )
    per_candidate = matches_with_fallback.groupBy(
        *_SOURCE_COLUMNS, "score", "customer_id"
    ).agg(
        F.max("candidates").alias("candidates"), F.min("agrees_on").alias("agrees_on")
    )
    per_score = per_candidate.groupBy(*_SOURCE_COLUMNS, "score").agg(
        F.min("customer_id").alias("customer_id"),
        F.coalesce(F.sum("candidates"), F.lit(0)).alias("candidates"),
        F.min_by("agrees_on", "customer_id").alias("agrees_on"),
    )
    verdict = (
        F.when(F.isnull("score"), "new")
        .when(
            (F.col("score") >= MATCH_SCORE)
            & (F.col("candidates") == 1)
            & F.isnull("differs_in"),
            "match",
        )
        .otherwise("review")
    )
    best_matches = _rescore_best_matches(
        stash(top_n_per_group(per_score, _SOURCE_COLUMNS, [F.desc("score")], 1)),
        candidates,
    ).withColumn("verdict", verdict)
    exact_matches = source_with_ids.where("customer_id IS NOT NULL").withColumn(
        "verdict", F.lit("exact")
    )
    return best_matches.unionByName(exact_matches, allowMissingColumns=True).select(
        *_SOURCE_COLUMNS,
        "verdict",
        "customer_id",
        "candidates",
        "score",
        "agrees_on",
        "differs_in",
    )


def _rescore_best_matches(best_matches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rescore each source row against its best candidate, allowing typos, and list conflicts in `differs_in`."""
    candidate_fields = candidates.select(
        "customer_id", F.struct(*EXACT_MATCH_WEIGHTS).alias("theirs")
    )
    pairs = _with_match_fields(
        auto_salted_lookup_join(best_matches, candidate_fields, "customer_id", "left")
    )
    is_reversed = F.expr("given_name = theirs.surname OR surname = theirs.given_name")
    pairs = _with_names_swapped(pairs, is_reversed)

    def edit_distance(field: str) -> Column:
        return F.levenshtein(field, f"theirs.{field}", 1)

    field_scores = (
        F.when(edit_distance(field) == 0, weight)
        .when(edit_distance(field) == 1, FUZZY_MATCH_WEIGHTS.get(field, 0))
        .otherwise(0)
        for field, weight in EXACT_MATCH_WEIGHTS.items()
    )
    conflicts = F.when(edit_distance("birthday") != 0, "birthday"), F.when(
        edit_distance("given_name") < 0, "given_name"
    )
    return pairs.withColumns(
        {
            "score": F.when(
                F.isnotnull("score"), F.greatest("score", sum(field_scores))
            ),
            "differs_in": F.nullif(F.concat_ws(", ", *conflicts), F.lit("")),
        }
    )


def _with_names_swapped(customers: DataFrame, condition: Column) -> DataFrame:
    column_pairs = (("given_name", "surname"), ("surname", "given_name"))
    return customers.withColumns(
        {
            name: F.when(condition, F.col(other)).otherwise(F.col(name))
            for name, other in column_pairs
        }
    )


def _explode_name_orders(customers: DataFrame) -> DataFrame:
    swap_flags = F.when(
        F.expr("given_name != surname"), F.lit([False, True])
    ).otherwise(F.lit([False]))
    return _with_names_swapped(
        customers.withColumn("_reversed", F.explode(swap_flags)), F.col("_reversed")
    ).drop("_reversed")


def _aggregate_candidates(customers: DataFrame, *key: str) -> DataFrame:
    return customers.groupBy(*key).agg(
        F.min("customer_id").alias("customer_id"), F.count("*").alias("candidates")
    )


def _with_match_fields(customers: DataFrame) -> DataFrame:
    return (
        customers.withColumn("_words", F.split(normalize_words("customer_name"), " "))
        .withColumns(
            {
                "email": canonicalize_email("customer_email"),
                "address": normalize_words("customer_address"),
                "birthday": F.nullif("customer_birthday", F.lit(UNKNOWN_BIRTHDAY)).cast(
                    "string"
                ),
                "given_name": F.element_at("_words", 1),
                "surname": F.when(F.size("_words") > 1, F.element_at("_words", -1)),
            }
        )
        .drop("_words")
    )


def _filter_by_blocking_keys(
    customers: DataFrame, other_customers: DataFrame
) -> DataFrame:
    """Keep the rows of `customers` that share a blocking key with any row of `other_customers`."""
    blocking_key = F.explode(
        F.array(
            *(
                F.when(is_complete_key(fields), F.xxhash64(*fields))
                for fields in BLOCKING_KEYS
            )
        )
    )
    keyed_customers = customers.withColumn("block", blocking_key).where(
        "block IS NOT NULL"
    )
    other_keys = other_customers.select(blocking_key.alias("block")).distinct()
    return (
        shuffle_lookup_join(keyed_customers, other_keys, "block", "left_semi")
        .drop("block")
        .distinct()
    )


def _with_match_keys(customers: DataFrame) -> DataFrame:
    """Explode to one row per match key that reaches REVIEW_SCORE, or one row with a null `clue` if none does."""
    match_keys = []
    for size in range(1, len(EXACT_MATCH_WEIGHTS) + 1):
        for fields in combinations(EXACT_MATCH_WEIGHTS, size):
            if (score := sum(map(EXACT_MATCH_WEIGHTS.get, fields))) >= REVIEW_SCORE:
                field_list = ", ".join(fields)
                key_sql = f"named_struct('score', {score}, 'agrees_on', '{field_list}', 'values', concat_ws('\\n', {field_list}))"
                match_keys.append(F.when(is_complete_key(fields), F.expr(key_sql)))
    exact_keys = F.array_compact(F.array(*match_keys))
    return customers.withColumn(
        "clue",
        F.explode_outer(
            F.coalesce(F.concat(exact_keys, _fuzzy_email_match_keys()), exact_keys)
        ),
    )


def _fuzzy_email_match_keys() -> Column:
    """Build keys from given name, birthday and single-character email deletions, to match emails one edit apart."""
    fields = ("birthday", "given_name")
    score = FUZZY_MATCH_WEIGHTS["email"] + sum(map(EXACT_MATCH_WEIGHTS.get, fields))

    def build_match_key(position: Column) -> Column:
        values = F.concat_ws("\n", *fields, F.overlay("email", F.lit(""), position, 1))
        agrees_on = F.lit(f"similar email, {', '.join(fields)}")
        return F.struct(
            F.lit(score).alias("score"),
            agrees_on.alias("agrees_on"),
            values.alias("values"),
        )

    return F.when(
        is_complete_key([*fields, "email"]),
        F.transform(F.sequence(F.lit(1), F.length("email") + 1), build_match_key),
    )
