"""Document fingerprints based on closed syncmers, using only built-in SQL functions.

A text is split into word tokens (``symbols`` in the SQL). A k-mer (``k`` consecutive tokens) is a
closed syncmer if the s-mer with the smallest hash is its first or its last (Edgar, "Syncmers are
more sensitive than minimizers for selecting conserved k-mers", 2021). Selection depends only on
the k-mer, so a passage yields the same anchors wherever it occurs. About ``2 / (k - s + 1)`` of
all k-mers are selected, and every passage of ``2k - s - 1`` tokens contains at least one.

An anchor is a bigint: the k-mer's token offset in the high 32 bits and its hash in the low 32 bits.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit

from tracklake.llm.documents import TEXT_OR_EMPTY, let, get_shuffle_partitions
from tracklake.operators.frames import derive
from tracklake.operators.ranking import over

# Thai to Myanmar, Khmer, and the Chinese and Japanese blocks: scripts written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}"
# In those scripts each character is a token. In others, long words are split into several tokens.
_SYMBOL_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,32}}|\S"

_HASH_MASK = 0xFFFFFFFF
_SLICES_PER_PARTITION = 16


def anchors(text: str, k: int = 6, s: int = 2) -> str:
    """Return SQL for the anchors of a text expression, ordered by position.

    A text with no closed syncmer, such as an empty or very short one, gets a single anchor that
    hashes all of its tokens.
    """
    if not 0 < s < k:
        raise ValueError(
            "an inner substring must be shorter than the k-mer and not empty"
        )

    def format_token_args(count: int) -> str:
        return ", ".join(
            ["symbols[i]", *(f"symbols[i + {j}]" for j in range(1, count))]
        )

    smer_hashes = f"transform(sequence(0, size(symbols) - {s}), i -> hash({format_token_args(s)}))"
    min_end_hash = f"least(ranks[i], ranks[i + {k - s}])"
    is_syncmer = (
        " AND ".join(f"{min_end_hash} <= ranks[i + {j}]" for j in range(1, k - s))
        or "true"
    )
    # These s-mers cover the k-mer, so their hashes identify it.
    covering_hashes = ", ".join(
        f"ranks[i + {j}]" for j in sorted({*range(0, k - s, s), k - s})
    )
    syncmer_anchors = (
        f"transform(filter(sequence(0, size(symbols) - {k}), i -> {is_syncmer}), "
        f"i -> shiftleft(bigint(i), 32) | (xxhash64({covering_hashes}) & {_HASH_MASK}))"
    )
    anchors_or_empty = f"IF(size(symbols) < {k}, array(), {let('ranks', smer_hashes, syncmer_anchors)})"
    anchors_or_fallback = (
        f"IF(size(found) > 0, found, array(xxhash64(symbols) & {_HASH_MASK}))"
    )
    tokens = f"regexp_extract_all(coalesce({text}, ''), r'{_SYMBOL_PATTERN}', 0)"
    return let("symbols", tokens, let("found", anchors_or_empty, anchors_or_fallback))


def encode_anchors(anchor_list: str) -> str:
    """Return SQL that encodes anchors as a fingerprint string of space-separated hex values."""
    return f"array_join(transform({anchor_list}, anchor -> hex(anchor)), ' ')"


def decode_anchors(fingerprint: str) -> str:
    """Return SQL that decodes the anchors from a string produced by :func:`encode_anchors`."""
    return (
        f"transform(split({fingerprint}, ' '), digits -> bigint(conv(digits, 16, 10)))"
    )


def kmer_set(anchor_list: str) -> str:
    """Return SQL for the distinct k-mer hashes in an array of anchors."""
    return f"array_distinct(transform({anchor_list}, anchor -> anchor & {_HASH_MASK}))"


def jaccard_similarity(kmers: str, other_kmers: str) -> str:
    """Return SQL for the Jaccard similarity of two columns produced by :func:`kmer_set`."""
    ratio = f"shared / (size({kmers}) + size({other_kmers}) - shared)"
    return let("shared", f"size(array_intersect({kmers}, {other_kmers}))", ratio)


def matches(anchor_list: str, other_anchor_list: str) -> str:
    """Return SQL for the token offsets ``(place, other_place)`` of each k-mer shared by two texts.

    Matches with the same offset difference belong to one shifted passage. A repeated k-mer is
    matched once, pairing its last occurrence in the first text with its first in the second.
    """

    def tag_with_side(column: str, side: int) -> str:
        fields = (
            f"a & {_HASH_MASK} AS kmer, {side} AS side, int(shiftright(a, 32)) AS place"
        )
        return f"transform({column}, a -> struct({fields}))"

    merged = f"sort_array(concat({tag_with_side(anchor_list, 0)}, {tag_with_side(other_anchor_list, 1)}))"
    is_match = (
        "merged[i - 1].kmer = merged[i].kmer AND merged[i - 1].side < merged[i].side"
    )
    pair = "struct(merged[i - 1].place AS place, merged[i].place AS other_place)"
    matched_pairs = f"transform(filter(sequence(1, size(merged) - 1), i -> {is_match}), i -> {pair})"
    return let("merged", merged, f"sort_array({matched_pairs})")


def fingerprint(docs: DataFrame, k: int = 6, s: int = 2) -> DataFrame:
    """Add the ``anchors`` of each full ``text`` and their string encoding, ``fingerprint``.

    Texts with the same tokens have the same fingerprint, and null is treated as empty. A k-mer is
    also selected if its first or last s-mer ties for the smallest hash. All rows, including
    duplicates, are returned with their other columns; existing ``anchors`` and ``fingerprint``
    columns are overwritten. Empty input produces an empty result.
    """
    return derive(
        derive(docs, anchors=anchors("text", k, s)),
        fingerprint=encode_anchors("anchors"),
    )


def _sample_slice_bounds(sort_keys: DataFrame) -> list[list[int]]:
    """Return range bounds: the minimum sort key plus a sample sized by the partition count."""
    min_key, row_count = sort_keys.selectExpr("min(place)", "count(*)").first()
    sample_size = _SLICES_PER_PARTITION * get_shuffle_partitions(sort_keys.sparkSession)
    sampled_rows = sort_keys.sample(
        min(1.0, sample_size / max(row_count, 1)), seed=0
    ).collect()
    return sorted(
        map(list, {tuple(min_key or [0]), *(tuple(row.place) for row in sampled_rows)})
    )


def _slice_with_overlap(docs: DataFrame) -> DataFrame:
    """Partition texts into id ranges that overlap by one row.

    Each ``slice`` ends with a copy of the next slice's first row, flagged as ``borrowed``.
    """
    rows = docs.selectExpr(
        "doc_id",
        f"{TEXT_OR_EMPTY} AS text",
        "array(bigint(doc_id IS NULL), coalesce(doc_id, 0), xxhash64(text)) AS place",
    )
    lower_bounds = _sample_slice_bounds(rows.select("place"))
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(lower_bounds).bit_length()))
    )
    bisect = "(low, step) -> IF(get(starts, low + step) <= place, low + step, low)"
    with_range_index = derive(
        rows.withColumn(
            "starts", from_json(lit(json.dumps(lower_bounds)), "array<array<bigint>>")
        ),
        own=f"aggregate(array({steps}), 0, {bisect})",
    )
    with_overlap = derive(
        with_range_index,
        borrowed="explode(IF(starts[own] = place, array(false, true), array(false)))",
    )
    sliced = derive(
        with_overlap, slice=f"pmod(own - int(borrowed), {len(lower_bounds)})"
    )
    return sliced.drop("starts", "own").repartition("slice")


def compare_with_next(docs: DataFrame, k: int = 6, s: int = 2) -> DataFrame:
    """Measure how well fingerprints distinguish a half-replaced text from an unrelated one.

    A row's ``edited_text`` has the last half of its ``n_chars`` code points replaced by the start
    of the next document in id order, wrapping around at the end. The result also has ``doc_id``,
    ``fingerprint``, ``edited_fingerprint``, and the Jaccard similarity of the original fingerprint
    to the edited one (``near_edited``) and to the next document's (``near_next``). The texts are
    shuffled once.

    Null ids sort last, ties are broken by a hash of the text, and duplicate rows are adjacent. Null
    text is treated as empty, other columns are ignored, and empty input produces an empty result.
    """
    window = over(["slice"], ["borrowed", "place"])
    with_kmers = derive(
        fingerprint(_slice_with_overlap(docs), k, s), kmers=kmer_set("anchors")
    )
    with_next = derive(
        with_kmers, next_text=f"lead(text) {window}", next_kmers=f"lead(kmers) {window}"
    )
    with_length = derive(with_next.filter("NOT borrowed"), n_chars="length(text)")
    half = "int(n_chars div 2)"
    edited = derive(
        with_length,
        edited_text=f"left(text, n_chars - {half}) || left(next_text, {half})",
    )
    with_edited_anchors = derive(edited, edited_anchors=anchors("edited_text", k, s))
    return derive(
        with_edited_anchors, edited_kmers=kmer_set("edited_anchors")
    ).selectExpr(
        "doc_id",
        "bigint(n_chars) AS n_chars",
        "edited_text",
        "fingerprint",
        f"{encode_anchors('edited_anchors')} AS edited_fingerprint",
        f"{jaccard_similarity('kmers', 'edited_kmers')} AS near_edited",
        f"{jaccard_similarity('kmers', 'next_kmers')} AS near_next",
    )
