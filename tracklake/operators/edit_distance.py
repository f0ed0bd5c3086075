"""Exact similarity self-join for strings within edit distance two, without a cross join.

If a string is split into three segments, two edits leave one intact, at one of a few known offsets
in the other string (Li, Deng, Wang and Feng, "Pass-Join", 2011). Strings are therefore bucketed by
segment and compared only within a bucket. An oversized bucket, such as that of a common word, has
its common prefix and suffix stripped and is split again on the remainder until it is small enough.

An entry is one string in one bucket. ``rest`` is its remainder, and ``width`` is the length of the
remainders it is matched against. An ``anchor`` was always split at its own segment boundaries.
"""

from pyspark.sql import DataFrame

from tracklake.operators.frames import derive, union_by_name, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.scratch import Workspace, checkpoint, materialise

MAX_EDITS = 2
MAX_ANCHORS = 32


def _split(entries: DataFrame) -> DataFrame:
    """Rebucket each entry by every segment it could share with an anchor."""
    # The first segment cannot shift, and the last shifts by the length difference. The middle
    # segment matters only when there is one edit on each side of it.
    segment_shifts = """
        concat(
            array(struct(0 AS part, 0 AS shift), struct(2 AS part, surplus AS shift)),
            transform(sequence(surplus - 1, 1), shift -> struct(1 AS part, shift AS shift))
        )
    """
    with_length_diff = derive(entries, surplus="length(rest) - width")
    segments = derive(
        with_length_diff.selectExpr("*", f"inline({segment_shifts})"),
        start="cast(part * width div 3 + shift AS int)",
        size="cast((part + 1) * width div 3 - part * width div 3 AS int)",
    )
    return segments.selectExpr(
        "text",
        "xxhash64(bucket, part, substring(rest, start + 1, size)) AS bucket",
        "left(rest, start) || substring(rest, start + size + 1) AS rest",
        "width - size AS width",
        "anchor AND shift = 0 AS anchor",
    )


def _find_oversized_buckets(anchors: DataFrame, max_anchors: int) -> DataFrame:
    """Return the buckets that need another split.

    ``head`` and ``tail`` are the lengths of the prefix and suffix common to a bucket's anchors.
    """

    def common_prefix_length(text_expr: str) -> str:
        char_matches = f"zip_with(split(min({text_expr}), ''), split(max({text_expr}), ''), (x, y) -> x = y)"
        return f"int(greatest(array_position({char_matches}, false) - 1, 0))"

    # Remainders shorter than three cannot be split, but then every pair of anchors is a match.
    bucket_sizes = summarise(
        anchors.filter("width >= 3"), ["bucket"], anchors="count(*)"
    )
    affix_lengths = summarise(
        skew_safe_join(
            anchors,
            bucket_sizes.filter(f"anchors > {max_anchors}"),
            ["bucket"],
            "left_semi",
        ),
        ["bucket"],
        spare="min(width) - 3",
        head=common_prefix_length("rest"),
        tail=common_prefix_length("reverse(rest)"),
    )
    return derive(affix_lengths, head="least(head, spare)").selectExpr(
        "bucket", "head", "least(tail, spare - head) AS tail"
    )


def _strip_common_affixes(
    entries: DataFrame, oversized_buckets: DataFrame
) -> DataFrame:
    """Trim entries of oversized buckets by the affix lengths. This never increases edit distance."""
    trimmed = derive(
        skew_safe_join(entries, oversized_buckets, ["bucket"], "inner"),
        rest="substring(rest, head + 1, length(rest) - head - tail)",
        width="width - head - tail",
    )
    return summarise(
        trimmed, ["text", "bucket", "rest", "width"], anchor="bool_or(anchor)"
    )


def find_similar_pairs(texts: DataFrame, max_anchors: int = MAX_ANCHORS) -> DataFrame:
    """Return all pairs ``a < b`` within two edits, with their edit distance in ``edits``.

    The ``text`` column must contain distinct strings of at least three code points.
    """
    entries = derive(
        derive(
            texts, width=f"explode(sequence(length(text) - {MAX_EDITS}, length(text)))"
        ),
        bucket="xxhash64(width)",
        rest="text",
        anchor="width = length(text)",
    ).filter("width >= 3")
    with Workspace(texts.sparkSession) as workspace:
        candidates = []
        while True:
            entries = checkpoint(_split(entries))
            anchors = entries.filter("anchor")
            oversized_buckets = workspace.store(
                _find_oversized_buckets(anchors, max_anchors)
            )
            final_anchors = skew_safe_join(
                anchors, oversized_buckets, ["bucket"], "left_anti"
            )
            anchor_texts = final_anchors.selectExpr("bucket", "text AS other").hint(
                "merge"
            )
            candidates.append(
                skew_safe_join(entries, anchor_texts, ["bucket"], "inner")
            )
            if oversized_buckets.isEmpty():
                break
            entries = _strip_common_affixes(entries, oversized_buckets)
        # A pair of anchors appears in both orders, so keep only one.
        candidate_pairs = union_by_name(candidates).filter(
            "text < other OR (text > other AND NOT anchor)"
        )
        distances = candidate_pairs.selectExpr(
            "least(text, other) AS a",
            "greatest(text, other) AS b",
            f"levenshtein(text, other, {MAX_EDITS}) AS edits",
        )
        return materialise(distances.filter("edits > 0").distinct())
