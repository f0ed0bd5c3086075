"""Exact top-k partners per member by group overlap, without a full self-join of each group.

Partners are ranked by shared groups, then Jaccard similarity, then ID. At equal overlap, a higher
Jaccard similarity just means the partner is in fewer groups, which allows two exact optimisations:

* Members with identical groups form an equivalence *class*, which needs only one representative.
* Among the classes containing a given set of groups, the best partners for that set are the top few
  by degree (number of groups) and ID. A class can therefore look up each subset of its groups
  instead of joining to all of their members (after Deng, Tao and Li, "Overlap set similarity
  joins with theoretical guarantees", 2018).

A class uses subset lookups for its largest groups, as long as there are fewer subsets than classes
it would join to. Only its remaining, smaller groups are joined pairwise.
"""

from pyspark.sql import DataFrame

from tracklake.operators.frames import derive, union_by_name, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.operators.pairs import tiled_join
from tracklake.operators.ranking import top_per_group
from tracklake.scratch import checkpoint

# Limits subset explosion per row. Excess groups are joined pairwise, so results are unaffected.
MAX_LISTED = 16

_PARTNER_ORDER = ["shared DESC", "partner_degree", "partner"]


def _compute_member_signatures(memberships: DataFrame) -> DataFrame:
    """Compute each member's group count and a 128-bit signature of its groups."""
    return summarise(
        memberships,
        ["member"],
        degree="count(*)",
        signature="struct(bit_xor(xxhash64(group)), bit_xor(xxhash64(md5(group))))",
    )


def _select_indexed_groups(class_groups: DataFrame, count: int) -> DataFrame:
    """Select each class's groups for subset lookup, as the sorted array ``listed``."""
    with_sizes = skew_safe_join(
        class_groups,
        summarise(class_groups, ["group"], size="count(*)"),
        ["group"],
        "inner",
    )
    largest_groups = top_per_group(
        with_sizes, ["member"], ["size DESC", "group"], MAX_LISTED, "place"
    )
    selected_groups = largest_groups.filter(
        f"place = 1 OR shiftleft({count}L, place - 1) <= size"
    )
    return summarise(
        selected_groups, ["member", "degree"], listed="sort_array(collect_list(group))"
    )


def _subset_overlaps(indexed_groups: DataFrame, count: int) -> DataFrame:
    """Match each class to the top classes per indexed subset, using subset size as the overlap."""
    subsets = derive(
        derive(
            indexed_groups, mask="explode(sequence(1, shiftleft(1, size(listed)) - 1))"
        ),
        subset="filter(listed, (group, place) -> getbit(mask, place) = 1)",
    ).select("subset", "member", "degree")
    top_classes = top_per_group(
        subsets, ["subset"], ["degree", "member"], count, "place"
    )
    candidates = top_classes.selectExpr(
        "subset", "member AS partner", "degree AS partner_degree"
    )
    return skew_safe_join(subsets, candidates, ["subset"], "inner").selectExpr(
        "member AS class", "partner", "partner_degree", "bigint(size(subset)) AS shared"
    )


def _find_cooccurrences(
    class_groups: DataFrame, indexed_groups: DataFrame
) -> DataFrame:
    """Return a class pair ``a``, ``b`` for each shared group that at least one has not indexed."""
    flagged = skew_safe_join(
        class_groups, indexed_groups.drop("degree"), ["member"], "inner"
    )
    flagged = checkpoint(derive(flagged, paired="NOT array_contains(listed, group)"))
    joined = tiled_join(
        flagged, "paired", "group", "member", ["degree", "listed", "paired"]
    )
    pairs = joined.filter("NOT b.paired OR a.member <= b.member").selectExpr(
        *(
            f"struct({side}.member, {side}.degree, {side}.listed) AS {side}"
            for side in "ab"
        )
    )
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def _pairwise_overlaps(cooccurrences: DataFrame) -> DataFrame:
    pair_counts = summarise(cooccurrences, ["a", "b"], met="count(*)")
    return pair_counts.selectExpr(
        "stack(2, a.member, b.member, b.degree, b.member, a.member, a.degree) "
        "AS (class, partner, partner_degree)",
        "met + size(array_intersect(a.listed, b.listed)) AS shared",
    )


def _select_candidate_partners(
    overlaps: DataFrame, top_members: DataFrame, count: int
) -> DataFrame:
    """Select each class's best partners from the ``top_members`` of its best partner classes."""
    max_overlaps = summarise(
        overlaps, ["class", "partner", "partner_degree"], shared="max(shared)"
    )
    top_classes = top_per_group(max_overlaps, ["class"], _PARTNER_ORDER, count, "place")
    partner_classes = top_classes.selectExpr(
        "class", "partner AS partner_class", "partner_degree", "shared"
    )
    class_members = top_members.selectExpr(
        "min(member) OVER (PARTITION BY signature) AS partner_class",
        "member AS partner",
    )
    candidates = skew_safe_join(
        partner_classes, class_members, ["partner_class"], "inner"
    )
    return top_per_group(candidates, ["class"], _PARTNER_ORDER, count, "place")


def top_partners_by_overlap(memberships: DataFrame, count: int) -> DataFrame:
    """Return each ``member``'s top partners with ``rank``, ``shared`` group count and ``jaccard``.

    ``memberships`` must contain distinct rows of ``group`` and ``member``, both strings.
    """
    # A member may appear among its own class's partners, so keep one extra candidate until the end.
    candidate_limit = count + 1
    memberships = checkpoint(memberships)
    member_signatures = checkpoint(_compute_member_signatures(memberships))
    # A class is identified by its smallest member, and only its first few members can be partners.
    top_members = top_per_group(
        member_signatures, ["signature"], ["member"], candidate_limit, "place"
    )
    representatives = top_members.filter("place = 1").select("member", "degree")
    class_groups = checkpoint(
        skew_safe_join(memberships, representatives, ["member"], "inner")
    )
    indexed_groups = checkpoint(_select_indexed_groups(class_groups, candidate_limit))
    overlaps = [
        _pairwise_overlaps(_find_cooccurrences(class_groups, indexed_groups)),
        _subset_overlaps(indexed_groups, candidate_limit),
    ]

    class_signatures = member_signatures.selectExpr("member AS class", "signature")
    class_candidates = _select_candidate_partners(
        union_by_name(overlaps), top_members, candidate_limit
    ).join(class_signatures, "class")
    candidates = skew_safe_join(
        member_signatures, class_candidates, ["signature"], "inner"
    ).filter("member != partner")
    ranked = top_per_group(candidates, ["member"], _PARTNER_ORDER, count, "rank")
    jaccard = "shared / (degree + partner_degree - shared) AS jaccard"
    return ranked.selectExpr("member", "rank", "partner", "shared", jaccard)
