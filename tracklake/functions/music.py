"""Business rules of the catalogue: units, scales, labels and keys."""

from tracklake.functions import exact
from tracklake.functions.text import join_strings

# The play count that maps to 100 on the normalised popularity scale.
PLAYS_FOR_TOP_SCORE = 20_000_000


def duration_in_ms(duration: str, source: str) -> str:
    """Convert lastfm durations from seconds to ms (0 if missing). Other sources already use ms."""
    from_seconds = f"try_multiply(coalesce({duration}, 0), 1000L)"
    return f"CASE WHEN {source} = 'lastfm' THEN {from_seconds} ELSE {duration} END"


def duration_minutes(duration_ms: str) -> str:
    """Convert milliseconds to minutes, rounded to two decimal places.

    Integer arithmetic in hundredths of a minute (600 ms) makes ties round away from zero.
    """
    hundredths = f"({duration_ms}) div 600 + ({duration_ms}) % 600 div 300"
    return f"({hundredths}) / 100D"


def release_date(text: str) -> str:
    """Parse a year, year-month or full date to the first day of that period, or null if invalid."""
    return (
        rf"CASE WHEN {text} RLIKE r'^(?!0000)\d{{4}}(-\d\d){{0,2}}\z' "
        f"THEN try_cast({text} AS date) END"
    )


def popularity_score(popularity: str, source: str) -> str:
    """Return the provider's own score, or null for lastfm, whose popularity is a play count."""
    return f"CASE WHEN {source} IS DISTINCT FROM 'lastfm' THEN {popularity} END"


def popularity_normalised(score: str, play_count: str) -> str:
    """Return the provider's score, falling back to the log-scaled play count capped at 100."""
    scaled = f"100 * ln(greatest({play_count}, 1) + 1D) / ln({PLAYS_FOR_TOP_SCORE})"
    return f"coalesce(cast({score} AS double), least(round({scaled}), 100D))"


def genres_text(genres: str) -> str:
    return join_strings(genres, ", ")


def primary_genre(genres: str) -> str:
    return f"CASE WHEN get({genres}, 0) != '' THEN get({genres}, 0) ELSE 'Unknown' END"


def mode_label(mode: str) -> str:
    return f"decode({mode}, 1, 'Major', 0, 'Minor', 'Unknown')"


def content_hash(*values: str) -> str:
    """Return the MD5 of the values joined by ``|``, treating nulls as empty strings."""
    string_exprs = ", ".join(f"cast({value} AS string)" for value in values)
    return f"md5({join_strings(f'array({string_exprs})', '|')})"


def mood_score(energy: str, valence: str) -> str:
    return exact.midpoint(energy, valence, 3)


def _bucketise(
    value: str, upper_bounds: dict[str, int], above: str, missing: str
) -> str:
    when_clauses = " ".join(
        f"WHEN {value} < {bound} THEN '{label}'"
        for label, bound in upper_bounds.items()
    )
    return (
        f"CASE WHEN {value} IS NULL THEN '{missing}' {when_clauses} ELSE '{above}' END"
    )


def era_bucket(year: str) -> str:
    # Maps each era label to its exclusive upper bound (year).
    eras = {"Classic (pre-1990)": 1990, "90s": 2000, "2000s": 2010, "2010s": 2020}
    return _bucketise(year, eras, above="Recent (2020+)", missing="Unknown Era")


def tempo_category(bpm: str) -> str:
    # Maps each tempo label to its exclusive upper bound (BPM).
    categories = {"Slow": 70, "Moderate": 120, "Fast": 160}
    return _bucketise(bpm, categories, above="Very Fast", missing="No Data")
