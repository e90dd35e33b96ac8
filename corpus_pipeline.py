"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
output is checkpointed as Parquet in the shared directory before the next stage starts.

All stages handle edge cases the same way. Columns outside the ``documents`` schema are dropped, as
are rows with a null ``doc_id``, which the output could not reference. A null ``lang``, ``source``
or ``n_chars`` never causes a document to be dropped. Long texts are not truncated, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.llm.decontamination import drop_contaminated, with_excerpts
from rosterlink.llm.inputs import read_table
from rosterlink.llm.language import identify_languages, train_language_model
from rosterlink.llm.queries import pack_documents
from rosterlink.llm.sampling import held_out
from rosterlink.llm.simhash import drop_near_duplicates
from rosterlink.llm.substrings import remove_repeated_passages
from rosterlink.sources.scratch import IterationCheckpointer, ScratchScope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Two predictions at 50% confidence each score 0.25; text in an unknown script scores lower.
MIN_LANGUAGE_SCORE = 0.3


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the labels.

    Duplicate rows are kept. Without usable training rows, only texts with no letters are dropped.
    """
    docs = _select_valid_documents(docs)
    model = train_language_model(docs.filter(~held_out()))
    if not model.alphabet.size:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return _select_valid_documents(
        identify_languages(docs, model).filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    )


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest id. Null and empty texts form one cluster."""
    return drop_near_duplicates(
        _select_valid_documents(docs), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word windows found in a lower-id document, and drop documents this empties.

    All other rows are unchanged, including null texts and rows with duplicate ids.
    """
    deduped_df = remove_repeated_passages(_select_valid_documents(docs), window=13)
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    remaining_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return _select_valid_documents(remaining_df.withColumn("n_chars", n_chars))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item. Null and empty texts are kept.

    The previous stage may have removed part of an item, so a 16-word excerpt also counts.
    """
    benchmark_df = with_excerpts(read_table(spark, sf_dir, "benchmark"), words=16)
    return drop_contaminated(_select_valid_documents(docs), benchmark_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed segments with token ids. Null or empty text is just the EOS id."""
    return pack_documents(_select_valid_documents(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchScope(spark) as scope:
        checkpointer = IterationCheckpointer(spark)
        for _, stage in filter_stages:
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
        return scope.keep(final_stage(spark, docs, sf_dir))


def _select_valid_documents(df: DataFrame) -> DataFrame:
    return df.select(*DOCUMENT_COLUMNS).filter(F.col("doc_id").isNotNull())
