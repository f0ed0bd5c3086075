"""Models trained on the catalogue. Each is fitted deterministically in one distributed pass."""

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from tracklake.analytics.sound import Z_SCORE_COLUMNS
from tracklake.analytics.trends import compute_play_deltas
from tracklake.functions.text import literal
from tracklake.operators.frames import derive, summarise
from tracklake.scratch import checkpoint

# Deterministically hold out a quarter of the tracks for evaluation.
HOLDOUT_CONDITION = "md5(track_id) < '4'"

# Shrink the covariance towards the identity with the weight of this many tracks. This keeps it
# invertible and makes a small training set fall back on the nearest class mean.
_PRIOR_TRACKS = 20
_RIDGE_PENALTY = 0.1


def _fit_lda_expression(training: DataFrame) -> str:
    """Fit linear discriminant analysis and return a SQL expression that predicts ``label``."""
    product_exprs = [
        f"sum({a} * {b})" for a in Z_SCORE_COLUMNS for b in Z_SCORE_COLUMNS
    ]
    class_stats = sorted(
        summarise(
            training,
            ["label"],
            size="count(*)",
            mean=f"array({', '.join(f'avg({name})' for name in Z_SCORE_COLUMNS)})",
            products=f"array({', '.join(product_exprs)})",
        ).collect()
    )
    if not class_stats:
        return "cast(NULL AS string)"
    num_features = len(Z_SCORE_COLUMNS)
    sizes = np.array([c.size for c in class_stats])
    means = np.array([c.mean for c in class_stats])
    scatter = np.sum([c.products for c in class_stats], axis=0).reshape(
        num_features, num_features
    )
    scatter -= (means.T * sizes) @ means
    covariance = (scatter + _PRIOR_TRACKS * np.eye(num_features)) / (
        sizes.sum() + _PRIOR_TRACKS
    )
    coefficients = np.linalg.solve(covariance, means.T).T
    intercepts = np.log(sizes) - (coefficients * means).sum(axis=1) / 2

    def build_score_expr(label: str, weights: np.ndarray, intercept: float) -> str:
        terms = " + ".join(
            f"{weight}D * {name}" for weight, name in zip(weights, Z_SCORE_COLUMNS)
        )
        return f"struct({terms} + {intercept}D AS score, {literal(label)} AS label)"

    score_exprs = map(
        build_score_expr, (c.label for c in class_stats), coefficients, intercepts
    )
    return f"array_max(array({', '.join(score_exprs)})).label"


def classify_genres(
    tracks: DataFrame, vectors: DataFrame, num_classes: int = 10
) -> DataFrame:
    """Predict one of the most common genres for each track with audio features, using only those."""
    examples = checkpoint(
        tracks.select("track_id", "primary_genre").join(vectors, "track_id")
    )
    genre_counts = (
        examples.filter("primary_genre != 'Unknown'").groupBy("primary_genre").count()
    )
    top_genres = [
        row[0]
        for row in genre_counts.orderBy(desc("count"), "primary_genre").take(
            num_classes
        )
    ]
    label = when(col("primary_genre").isin(top_genres), col("primary_genre"))
    labelled = derive(examples.withColumn("label", label), held_out=HOLDOUT_CONDITION)
    prediction_expr = _fit_lda_expression(
        labelled.filter("label IS NOT NULL AND NOT held_out")
    )
    return labelled.selectExpr(
        "track_id", "label", "held_out", f"{prediction_expr} AS predicted_genre"
    )


def predict_popularity(tracks: DataFrame, vectors: DataFrame) -> DataFrame:
    """Predict popularity (0 to 100) from audio features, release year and artist follower count."""
    scored_tracks = tracks.filter("popularity_score BETWEEN 0 AND 100").selectExpr(
        "track_id",
        "popularity_score",
        f"{HOLDOUT_CONDITION} AS held_out",
        "CASE WHEN year(release_date) BETWEEN 1900 AND 2100 THEN year(release_date) END AS year",
        # Follower counts span many orders of magnitude, and 0 is a placeholder.
        "CASE WHEN follower_count > 0 THEN ln(follower_count) END AS audience",
    )
    examples = checkpoint(scored_tracks.join(vectors, "track_id"))
    training_stats = summarise(
        examples.filter("NOT held_out"),
        [],
        size="count(*)",
        year="avg(year)",
        audience="avg(audience)",
    ).first()
    passthrough_columns = ("track_id", "popularity_score", "held_out")
    if training_stats.size == 0:
        return examples.selectExpr(
            *passthrough_columns, "cast(NULL AS double) AS predicted_score"
        )

    imputed = examples.fillna(
        {"year": training_stats.year or 0, "audience": training_stats.audience or 0}
    )
    assembler = VectorAssembler(
        inputCols=[*Z_SCORE_COLUMNS, "year", "audience"], outputCol="features"
    )
    assembled = assembler.transform(imputed)
    regression = LinearRegression(
        labelCol="popularity_score", regParam=_RIDGE_PENALTY, solver="normal"
    )
    predictions = regression.fit(assembled.filter("NOT held_out")).transform(assembled)
    return predictions.selectExpr(
        *passthrough_columns,
        "round(least(greatest(prediction, 0), 100), 6) AS predicted_score",
    )


def forecast_plays(daily_tracks: DataFrame, min_history: int = 3) -> DataFrame:
    """Forecast each track's cumulative plays on the latest day using only earlier days.

    Extrapolates from the last count at the track's median daily gain, which is robust to missing
    days and isolated outliers.
    """
    deltas = checkpoint(compute_play_deltas(daily_tracks).drop("track_name"))
    history_filter = "FILTER (WHERE run_date < target_date)"
    track_stats = summarise(
        deltas.withColumn("target_date", deltas.select(F.max("run_date")).scalar()),
        ["track_id"],
        history_days=f"count(*) {history_filter}",
        last_plays=f"max_by(play_count, run_date) {history_filter}",
        actual_plays="max(play_count) FILTER (WHERE run_date = target_date)",
        days_ahead=f"min(datediff(target_date, run_date)) {history_filter}",
        daily_gain=f"median(plays_per_day) {history_filter}",
    )
    return track_stats.filter(f"history_days >= {min_history}").selectExpr(
        "* EXCEPT (days_ahead, daily_gain)",
        "last_plays + days_ahead * greatest(daily_gain, 0) AS predicted_plays",
    )
