"""Queries that run each operator on a full table in a data directory with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.llm.chat import format_conversations, extract_masked_texts, parse_turns
from rosterlink.llm.decontamination import find_benchmark_items
from rosterlink.llm.infilling import rearrange_for_infilling, restore_text
from rosterlink.llm.inputs import read_table
from rosterlink.llm.jaccard import group_similar_documents
from rosterlink.llm.language import identify_languages, train_language_model
from rosterlink.llm.main_text import extract_main_text
from rosterlink.llm.negatives import mine_hard_negatives
from rosterlink.llm.packing import pack_by_retrieval
from rosterlink.llm.sampling import held_out
from rosterlink.llm.simhash import group_near_duplicates
from rosterlink.llm.substrings import remove_repeated_passages
from rosterlink.llm.token_counts import count_tokens
from rosterlink.llm.toxicity import score_toxicity, train_toxicity_model
from rosterlink.llm.vector_search import quantize, top_inner_products
from rosterlink.llm.vocabulary import read_tokenizer

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS sequence
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), later AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY sequence)
), covered AS (
    SELECT doc_id, unnest(range(place, place + 13)) AS place FROM later
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM numbered ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

TOP_K_SEARCH_SQL = """
WITH quantized AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM quantized q JOIN quantized v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER best)::INT AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER best <= 20
"""

JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER ahead = 3 OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = partner
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT links.doc_id, other FROM links JOIN reached ON reached.doc_id = partner
)
SELECT doc_id, n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

FILL_IN_MIDDLE_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[ \x09-\x0D]*[^ \x09-\x0D]+|[ \x09-\x0D]+') AS units,
           [('0x' || substr(sha256('42:' || doc_id), i, 8))::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT doc_id, whole, len(units) AS n,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS one,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS other,
           coalesce(array_to_string(units[1:one], ''), '') AS prefix,
           coalesce(array_to_string(units[one + 1:other], ''), '') AS middle,
           coalesce(array_to_string(units[other + 1:n], ''), '') AS suffix,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
                        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle)
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words removed as duplicates of earlier documents, and hash each remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=13
    ).fillna({"text": ""})
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and how many characters fit in 4,096 tokens."""
    model = read_tokenizer("piece_bpe_32k.model", tokenizer_dir)
    return count_tokens(
        read_table(spark, data_dir, "documents"), model, limit=4096
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        "over_limit",
        "fitting_chars",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% holdout set from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "family"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and flag offending sentences, excluding the 25% holdout set from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model, threshold=0.3).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "offending"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and match positions."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("item_id", "edits", "start", "end"))
    )
    matches_by_doc = matches.groupBy("doc_id").agg(sorted_matches.alias("matches"))
    return docs.join(matches_by_doc, "doc_id", "left").select(
        "doc_id",
        F.col("matches").isNotNull().alias("contaminated"),
        F.coalesce(F.array_size("matches"), F.lit(0)).alias("n_items"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def retrieval_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    return build_piece_manifest(
        pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.9 over 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return group_similar_documents(docs, shingle_words=3, threshold=0.9)


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of output and restored text."""
    docs = read_table(spark, data_dir, "documents")
    return rearrange_for_infilling(
        docs, percent=50, suffix_first_percent=80, seed=42
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five positives for every 100th embedding, and ten hard negatives per positive."""
    return build_training_triples(read_table(spark, data_dir, "embeddings"))


def build_training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine anchors, positives and negatives from labelled embeddings with production parameters."""
    vectors = quantize(embeddings, scale=256)
    anchors = vectors.filter(F.col("vec_id") % 100 == 0)
    return mine_hard_negatives(
        vectors, anchors, positives=5, negatives=10, window=(30, 90)
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed pieces with token ids, using the production tokenizer and sequence length."""
    tokenizer = read_tokenizer("byte_bpe_50k.json", tokenizer_dir)
    return pack_by_retrieval(
        docs, tokenizer, sequence_length=1024, end_id=0, kind_column="lang"
    )


def build_piece_manifest(pieces: DataFrame) -> DataFrame:
    """Replace each piece's token ids with their CRC32 checksum."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the re-parsed turns and the text selected by the loss mask.

    Partial SHA-256 digests cannot be merged, so the few multi-segment conversations are aggregated
    into one row each before hashing.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    segment_struct = F.struct(
        "segment",
        F.array_join(lines, "").alias("lines"),
        F.array_join(extract_masked_texts(formatted, F.col("loss_mask")), "").alias(
            "trained"
        ),
    )
    metrics = {"n_turns": F.size("turns"), "formatted_chars": F.length(formatted)}
    parsed_turns = parse_turns(formatted, open_role=F.col("open_role"))
    segments = format_conversations(turns).withColumn("turns", parsed_turns)
    single_segment = segments.filter("n_segments = 1").select(
        "conv_id",
        F.array(segment_struct).alias("segments"),
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
    )
    multi_segment = (
        segments.filter("n_segments > 1")
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(segment_struct)), *map(F.sum, metrics.values())
        )
    )
    loss_text = F.array_join("segments.trained", "")
    return single_segment.union(multi_segment).select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("segments.lines", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
