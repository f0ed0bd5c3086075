"""Predefined corpus queries. Each reads ``documents`` or ``pages`` Parquet data from a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr, length

from tracklake.llm import language_id, licences
from tracklake.llm.documents import read_documents, read_pages
from tracklake.llm.exact_dedup import find_exact_duplicates
from tracklake.llm.fingerprints import compare_with_next
from tracklake.llm.html_extraction import extract_main_text
from tracklake.llm.line_dedup import drop_repeated_lines
from tracklake.llm.minhash import SimilarityConfig
from tracklake.llm.mixing import plan_mix, ramp_schedule
from tracklake.llm.near_dedup import find_near_duplicates
from tracklake.llm.packing import pack_documents
from tracklake.llm.token_counts import count_tokens


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on three-word shingles."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_documents(spark, data_dir), config)


def token_counts(
    spark: SparkSession, data_dir: str, max_tokens: int = 512
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed ``max_tokens``."""
    counts = count_tokens(read_documents(spark, data_dir))
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {max_tokens} AS over_limit"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and flag the one to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words sampled per document for a mix of 150% of the corpus, in training order.

    Source weights start equal and average 3, 1 and 2, assigned round-robin. Each source is capped
    at two epochs.
    """
    docs = read_documents(spark, data_dir)
    plan = plan_mix(docs, ramp_schedule(docs, (3, 1, 2)), budget=1.5, max_epochs=2)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "get(positions, 0) AS first_position",
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", "crc32(binary(string(doc_id))) % 4 <=> 2 AS held_out"
    )
    classifier = language_id.train(docs.filter("NOT held_out"))
    predictions = docs.withColumn("prediction", classifier.predict("text"))
    return predictions.select("doc_id", "held_out", "prediction.*")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in 3+ documents, keeping the last, and report dropped counts."""
    cleaned = drop_repeated_lines(
        read_documents(spark, data_dir), min_length=20, min_documents=3, keep="last"
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence ``families`` and its most probable notice's span."""
    docs = read_documents(spark, data_dir)
    scanned = licences.scan(docs, licences.train(docs)).selectExpr(
        "doc_id",
        "size(notices) AS n_suspected",
        "filter(notices, n -> n.confirmed) AS confirmed",
    )
    best_notice_expr = "array_max(transform(confirmed, n -> struct(n.probability, -n.start, n AS it))).it"
    return scanned.withColumn("best", expr(best_notice_expr)).selectExpr(
        "doc_id",
        "best IS NOT NULL AS has_licence",
        f"coalesce(best.family, '{licences.UNKNOWN}') AS licence",
        "array_join(array_sort(array_distinct(confirmed.family)), ',') AS families",
        "best.probability",
        "best.similarity",
        "best.start AS notice_start",
        "best.end AS notice_end",
        "bigint(n_suspected) AS n_suspected",
        "bigint(size(confirmed)) AS n_confirmed",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in 1024-token windows with the corpus's source mix."""
    return pack_documents(
        read_documents(spark, data_dir), window=1024, by_file=True
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    extracted = extract_main_text(read_pages(spark, data_dir))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and compare it with a half-replaced copy and the next document."""
    return compare_with_next(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_chars",
        "sha2(edited_text, 256) AS edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )
