"""Deduplicate lines shared by many documents, such as banners and signatures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, expr, length, lit, translate, xxhash64

from tracklake.llm.bloom import build_duplicate_filter
from tracklake.llm.documents import ASCII_WHITESPACE, select_keyed_texts, let
from tracklake.operators.frames import derive, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.scratch import Workspace, materialise

_LINES_EXPR = r"split(text, '\n')"
_KEEP_AGGREGATES = {"first": "min(row_key.doc_id)", "last": "max(row_key.doc_id)"}
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _strip_whitespace(line: Column) -> Column:
    return btrim(line, lit(ASCII_WHITESPACE))


def _key(line: Column) -> Column:
    return translate(
        _strip_whitespace(line), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def _find_candidate_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the ``line_numbers`` per ``row_key`` that Bloom filters flag as likely duplicates."""
    lines = texts.selectExpr(
        "row_key", f"posexplode({_LINES_EXPR}) AS (line_number, line)"
    )
    hashed = lines.filter(length(_strip_whitespace(col("line"))) >= min_length).select(
        "row_key", "line_number", xxhash64(_key(col("line"))).alias("line_hash")
    )
    with Workspace(texts.sparkSession) as workspace:
        hashed = workspace.store(hashed)
        candidates = build_duplicate_filter(
            hashed.select("line_hash"), workspace
        ).screen(hashed, "line_hash")
        return materialise(
            summarise(candidates, ["row_key"], line_numbers="collect_set(line_number)")
        )


def _confirm_duplicate_lines(
    candidates: DataFrame, min_documents: int, keep: str
) -> DataFrame:
    """Return the ``dropped`` line numbers per ``row_key``, comparing exact keys, not hashes."""
    exploded = candidates.selectExpr(
        "row_key", "line_numbers", f"{_LINES_EXPR} AS lines"
    ).selectExpr("row_key", "lines", "explode(line_numbers) AS line_number")
    lines = exploded.select(
        "row_key", "line_number", _key(expr("lines[line_number]")).alias("key")
    )
    key_stats = summarise(
        lines,
        ["key"],
        documents="count(DISTINCT row_key)",
        keeper=_KEEP_AGGREGATES[keep],
    )
    duplicates = skew_safe_join(
        lines, key_stats.filter(f"documents >= {min_documents}"), ["key"], "inner"
    )
    lines_to_drop = duplicates.filter("NOT row_key.doc_id <=> keeper")
    return summarise(lines_to_drop, ["row_key"], dropped="collect_set(line_number)")


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3, keep: str = "first"
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``n_dropped`` for each input row.

    A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased. If a key
    has at least ``min_length`` code points and occurs in at least ``min_documents`` documents, its
    lines are kept only under the ``"first"`` (smallest) or ``"last"`` (largest) id containing it.

    Two Bloom filters select candidate duplicates. Only those lines are shuffled by key, to remove
    false positives. The texts are shuffled at most once, without skew, to join with the results.

    A null or empty text is one empty line. Duplicate rows count as one document and get the same
    result. A row with a null id keeps a shared line only if no document containing it has an id.
    Other columns are ignored, and empty input gives an empty result.
    """
    if min_documents < 2 or keep not in _KEEP_AGGREGATES:
        raise ValueError(
            f"min_documents must be at least 2 and keep one of {list(_KEEP_AGGREGATES)}"
        )
    texts = select_keyed_texts(docs)
    candidates = texts.join(_find_candidate_lines(texts, min_length), "row_key")
    annotated = texts.join(
        _confirm_duplicate_lines(candidates, min_documents, keep), "row_key", "left"
    )
    remaining_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i])"
    )
    deduped_expr = let("lines", _LINES_EXPR, rf"array_join({remaining_expr}, '\n')")
    return derive(annotated, n_lines=f"bigint(size({_LINES_EXPR}))").selectExpr(
        "row_key.doc_id",
        f"IF(dropped IS NULL, text, {deduped_expr}) AS text",
        "n_lines",
        "bigint(coalesce(array_size(dropped), 0)) AS n_dropped",
    )
