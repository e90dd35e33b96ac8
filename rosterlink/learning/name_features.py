"""Match model features, based on the similarity and frequency of a pair's first and last names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.functions.spelling import jaccard, sound_tokens, trigrams, word_likeness
from rosterlink.operators.blocking import NameBlocks
from rosterlink.operators.buckets import join_by_distinct_values
from rosterlink.operators.edit_distance import edit_distance_pairs
from rosterlink.operators.matching import LinkSpec, name_terms
from rosterlink.operators.sieve import bloom_prefilter
from rosterlink.operators.skew import lookup
from rosterlink.sources.scratch import materialize, materialize_all

FEATURES = (
    "token_score",
    "last_likeness",
    "first_likeness",
    "weaker_field",
    "both_fields_close",
    "both_fields_shared",
    "student_covered",
    "record_covered",
    "same_words",
    "shared_words",
    "trigram_similarity",
    "lacks_field",
    "student_namesakes",
    "record_namesakes",
    "last_commonness",
    "first_commonness",
)

# Profiles store these arrays as space-delimited strings, which halves their shuffle size.
_ARRAY_FIELDS = ("last", "first", "words", "terms")


@dataclass(frozen=True)
class NameProfiles:
    """Each person's name as a struct with all the fields needed to compute features.

    ``students`` has ``student_id`` and ``student``; ``records`` has ``registry_id`` and ``record``.
    """

    students: DataFrame
    records: DataFrame

    @classmethod
    def of(cls, students_df: DataFrame, records_df: DataFrame) -> NameProfiles:
        name_cols = "last_name", "first_name"
        combined_df = students_df.selectExpr(
            "true AS is_student", "student_id AS id", *name_cols
        ).union(
            records_df.selectExpr(
                "false AS is_student", "registry_id AS id", *name_cols
            )
        )
        last, first = (
            F.sort_array(F.coalesce(sound_tokens(F.col(c)), F.array()))
            for c in name_cols
        )
        phonetic_df = combined_df.withColumns(
            {"last": last, "first": first}
        ).withColumn("words", F.sort_array(F.array_union("last", "first")))
        people_df = name_terms(
            phonetic_df, "is_student", "id", "last", "first", "words"
        )
        people_df = materialize(
            people_df.withColumns({c: F.array_join(c, " ") for c in _ARRAY_FIELDS})
        )
        students_df, records_df = (
            _with_count(df, df, "words", "so_named").drop("is_student")
            for df in (
                people_df.filter("is_student"),
                people_df.filter("NOT is_student"),
            )
        )
        for field in ("last", "first"):
            students_df = _with_count(students_df, people_df, field, f"{field}_holders")
        records_df = records_df.drop("last_tokens", "first_tokens")
        students_df, records_df = (
            df.select("id", F.struct(*df.drop("id").columns))
            for df in (students_df, records_df)
        )
        return cls(
            *materialize_all(
                students_df.toDF("student_id", "student"),
                records_df.toDF("registry_id", "record"),
            )
        )

    def of_pairs(self, pairs_df: DataFrame) -> DataFrame:
        """Join the ``student`` and ``record`` profiles onto id pairs."""
        with_student_df = lookup(pairs_df, self.students, ["student_id"], "inner")
        return lookup(with_student_df, self.records, ["registry_id"], "inner")

    def related_names(self) -> DataFrame:
        """Return candidate pairs of distinct profiles, each profile with its lowest id.

        Two names are candidates if, ignoring field and script, one contains all words of the
        other or their edit distance is at most 2.
        """

        def deduplicate(people_df: DataFrame) -> DataFrame:
            id_col, profile_col = people_df.columns
            duplicate_groups = people_df.filter(
                has_duplicate_name(profile_col)
            ).groupBy(profile_col)
            deduped_df = materialize(duplicate_groups.agg(F.min(id_col).alias(id_col)))
            deduped_df = deduped_df.unionByName(
                people_df.filter(~has_duplicate_name(profile_col))
            )
            return deduped_df.withColumn("value", F.col(f"{profile_col}.words")).filter(
                "value != ''"
            )

        return join_by_distinct_values(
            deduplicate(self.students), deduplicate(self.records), _find_similar_pairs
        )


def has_duplicate_name(profile_col: str) -> Column:
    """Check whether another person on the same side has the same name words.

    If so, their entire profiles may be identical.
    """
    return F.col(f"{profile_col}.so_named") > 1


def with_features(pairs_df: DataFrame) -> DataFrame:
    """Add the :data:`FEATURES` to rows that have a ``student`` and a ``record`` profile."""
    sides = ("student", "record")
    array_cols = {
        f"_{side}_{name}": F.array_remove(F.split(f"{side}.{name}", " "), "")
        for side in sides
        for name in _ARRAY_FIELDS
    }
    student, record = (
        {name: F.col(f"_{side}_{name}") for name in _ARRAY_FIELDS} for side in sides
    )

    def compute_similarity(field: str) -> Column:
        """Compare each side's field with the other's full name and return the higher similarity."""
        return F.greatest(
            word_likeness(student[field], record["words"]),
            word_likeness(record[field], student["words"]),
        )

    def has_overlap(field: str) -> Column:
        return F.arrays_overlap(student[field], record["words"])

    def get_trigrams(person: dict[str, Column]) -> Column:
        return trigrams(F.array_join(person["words"], " "))

    fields = [
        person[field] for person in (student, record) for field in ("last", "first")
    ]
    min_similarity = F.least("last_likeness", "first_likeness")
    features = {
        "token_score": F.zeroifnull(LinkSpec().score_against(record["terms"])) / 100,
        "last_likeness": F.col("last_likeness"),
        "first_likeness": F.col("first_likeness"),
        "weaker_field": min_similarity,
        "both_fields_close": min_similarity >= 0.7,
        "both_fields_shared": has_overlap("last") & has_overlap("first"),
        "student_covered": word_likeness(student["words"], record["words"]),
        "record_covered": word_likeness(record["words"], student["words"]),
        "same_words": (student["words"] == record["words"])
        & (F.array_size(student["words"]) > 0),
        "shared_words": F.log1p(
            F.array_size(F.array_intersect(student["words"], record["words"]))
        ),
        "trigram_similarity": jaccard(get_trigrams(student), get_trigrams(record)),
        "lacks_field": F.least(*map(F.array_size, fields)) == 0,
        "student_namesakes": F.log("student.so_named"),
        "record_namesakes": F.log("record.so_named"),
        "last_commonness": F.log("student.last_holders"),
        "first_commonness": F.log("student.first_holders"),
    }
    unpacked_df = pairs_df.withColumns(array_cols)
    return unpacked_df.select(
        "*",
        student["terms"].alias("terms"),
        "student.last_tokens",
        "student.first_tokens",
        compute_similarity("last").alias("last_likeness"),
        compute_similarity("first").alias("first_likeness"),
    ).select(
        *pairs_df.columns,
        *(features[name].cast("double").alias(name) for name in FEATURES),
    )


def _with_count(
    people_df: DataFrame, population_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Add each ``key`` value's frequency in ``population_df``, which must include ``people_df``."""
    duplicate_counts_df = (
        population_df.groupBy(key)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > 1)
    )
    return lookup(people_df, duplicate_counts_df, [key]).fillna({count_col: 1})


def _find_similar_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    words = F.split("value", " ")
    blocks = NameBlocks(
        left.withColumn("terms", words), right.withColumn("terms", words)
    )

    def find_supersets(members_df: DataFrame, other_names_df: DataFrame) -> DataFrame:
        # Skip single-word blocks, which match too many names to be selective.
        # Identical names are already found by the edit distance join.
        subsets_df = members_df.filter("contains(block, ' ') AND block != value")
        full_names_df = other_names_df.toDF("block")
        return lookup(
            bloom_prefilter(subsets_df, full_names_df, ["block"]),
            full_names_df,
            ["block"],
            "semi",
        )

    return (
        edit_distance_pairs(left, right)
        .drop("edit_distance")
        .union(find_supersets(blocks.left, right).select("value", "block"))
        .union(find_supersets(blocks.right, left).select("block", "value"))
        .distinct()
    )
