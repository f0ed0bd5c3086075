"""Track co-occurrence and recommendations based on playlist membership."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame

from tracklake.operators.frames import derive, union_by_name, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.operators.numbering import add_row_number
from tracklake.operators.overlap import top_partners_by_overlap
from tracklake.operators.products import top_inner_products
from tracklake.operators.ranking import top_per_group
from tracklake.providers.endpoints import PLAYLISTS
from tracklake.providers.registry import feed_items_with_track_id
from tracklake.scratch import checkpoint

PLAYLIST_KEY = ["provider", "request_arg"]
TRACK_KEY = ["provider", "track_id"]

LATENT_FACTORS = 16
_MEMBERSHIPS_PER_BLOCK = 1_000_000
MIN_MEMBERS_FOR_HOLDOUT = 5


def extract_memberships(responses: DataFrame) -> DataFrame:
    """Return the distinct valid tracks ever seen in each playlist (provider and ``request_arg``)."""
    playlist_items = feed_items_with_track_id(responses, PLAYLISTS).select(
        "provider", "request_arg", "track_id"
    )
    return playlist_items.dropna().distinct()


def compute_co_occurrence(members: DataFrame, count: int = 10) -> DataFrame:
    """Return each track's top co-occurring tracks.

    Ranks by most shared playlists, then highest Jaccard similarity, then smallest id.
    """
    qualified_members = members.selectExpr(
        "provider || ':' || request_arg AS group",
        "provider || ':' || track_id AS member",
    )
    return top_partners_by_overlap(qualified_members, count).selectExpr(
        "split(member, ':', 2)[0] AS provider",
        "split(member, ':', 2)[1] AS track_id",
        "rank AS partner_rank",
        "split(partner, ':', 2)[1] AS other_track_id",
        "shared AS shared_playlists",
        "jaccard",
    )


def _factors(interactions: DataFrame) -> DataFrame:
    """Fit ALS and return the latent factors (``features``) of each playlist and track ``id``."""
    num_blocks = interactions.count() // _MEMBERSHIPS_PER_BLOCK + 1
    model = ALS(
        rank=LATENT_FACTORS,
        maxIter=10,
        regParam=2.0,
        implicitPrefs=True,
        alpha=10.0,
        userCol="id",
        itemCol="neighbour",
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=0,
    ).fit(derive(interactions, rating="1.0"))
    return derive(
        union_by_name([model.userFactors, model.itemFactors]), id="bigint(id)"
    )


def _score_candidates(
    interactions: DataFrame, providers: DataFrame, count: int
) -> DataFrame:
    """Return the top-scoring tracks not already in each playlist ``id``.

    ``distance`` is the negated score, and playlists have negative ids. The result is equivalent to
    scoring every track from the playlist's provider.
    """
    factors = checkpoint(_factors(interactions).join(providers, "id"))
    track_factors = factors.filter("id > 0").withColumnRenamed("id", "neighbour")
    top_tracks = top_inner_products(
        factors.filter("id < 0"), track_factors, interactions, "provider", count
    )
    return top_tracks.selectExpr("id", "neighbour", "-score AS distance")


def recommend(members: DataFrame, count: int = 10) -> DataFrame:
    """Recommend tracks to add to each playlist, ranked by ``pick_rank``.

    Trains an implicit-feedback matrix factorisation model (Hu, Koren and Volinsky, 2008) on all
    memberships, at a cost linear in their number. Popularity (playlist count within the provider)
    breaks ties and fills any remaining slots. ``members`` should already be materialised.
    """
    track_counts = derive(summarise(members, TRACK_KEY, rarity="-count(*)"), whole="0")
    tracks = add_row_number(
        track_counts, ["whole"], ["provider", "rarity", "track_id"], "neighbour", 1
    )
    provider_offsets = summarise(tracks, ["provider"], first="min(neighbour)")
    popular = checkpoint(
        skew_safe_join(tracks, provider_offsets, ["provider"]).selectExpr(
            *TRACK_KEY, "neighbour", "neighbour - first + 1 AS place"
        )
    )
    playlist_keys = derive(members.select(PLAYLIST_KEY).distinct(), whole="0")
    playlists = derive(
        add_row_number(playlist_keys, ["whole"], PLAYLIST_KEY, "id", 1), id="-id"
    )

    candidate_dfs = [
        _popularity_fallback(members, popular, count).join(
            members, [*PLAYLIST_KEY, "track_id"], "left_anti"
        )
    ]
    indexed_members = skew_safe_join(
        skew_safe_join(members, playlists, PLAYLIST_KEY), popular, TRACK_KEY
    )
    interactions = checkpoint(indexed_members.select("id", "neighbour"))
    scored = derive(interactions, distance="0D")
    if not interactions.isEmpty():
        providers = union_by_name([playlists, derive(popular, id="neighbour")]).select(
            "id", "provider"
        )
        scored = _score_candidates(interactions, providers, count)
    candidate_dfs.append(
        skew_safe_join(
            scored.join(playlists, "id"), popular.drop("provider"), ["neighbour"]
        )
    )

    candidates = summarise(
        union_by_name(candidate_dfs),
        [*PLAYLIST_KEY, "track_id"],
        distance="min(distance)",
    )
    order_by = ["distance NULLS LAST", "place"]
    recommendations = top_per_group(
        skew_safe_join(candidates, popular, TRACK_KEY),
        PLAYLIST_KEY,
        order_by,
        count,
        "pick_rank",
    )
    return recommendations.select(*PLAYLIST_KEY, "pick_rank", "track_id")


def _popularity_fallback(
    members: DataFrame, popular: DataFrame, count: int
) -> DataFrame:
    """Return a superset of the ``count`` most popular tracks missing from each playlist.

    Each such track ranks in the top ``count`` or at most ``count`` places below a playlist member.
    """
    sizes = summarise(members, PLAYLIST_KEY, size="count(*)")
    ranked_members = skew_safe_join(
        skew_safe_join(members, popular, TRACK_KEY, "inner"),
        sizes,
        PLAYLIST_KEY,
        "inner",
    )
    start_ranks = union_by_name(
        [derive(sizes, place="0L"), ranked_members.filter(f"place < size + {count}")]
    )
    candidate_ranks = start_ranks.selectExpr(
        *PLAYLIST_KEY, f"explode(sequence(place + 1, place + {count})) AS place"
    )
    return skew_safe_join(
        candidate_ranks, popular, ["provider", "place"], "inner"
    ).select(*PLAYLIST_KEY, "track_id")


def recommend_with_holdout(members: DataFrame, count: int = 10) -> DataFrame:
    """Recommend tracks for leave-one-out evaluation, on playlists that meet the minimum size."""
    members = checkpoint(members)
    holdout = summarise(
        members,
        PLAYLIST_KEY,
        size="count(*)",
        hidden_track_id="min_by(track_id, md5(request_arg || '|' || track_id))",
    ).filter(f"size >= {MIN_MEMBERS_FOR_HOLDOUT}")
    with_holdout = skew_safe_join(members, holdout, PLAYLIST_KEY)
    training = with_holdout.filter("track_id IS DISTINCT FROM hidden_track_id").select(
        members.columns
    )
    return recommend(checkpoint(training), count).join(
        holdout.drop("size"), PLAYLIST_KEY
    )
