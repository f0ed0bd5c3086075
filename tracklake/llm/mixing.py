"""Sample and interleave sources using weights that vary over the course of training.

A *schedule* is a table of ``source`` and ``weights``: the source's weight at evenly spaced time
points from the start of training to its end, linearly interpolated. Integrating it gives the
source's cumulative demand in words over time. Inverting that function maps a document's word offset
in its source's queue to a time, and the cumulative demand of all sources at that time is the
document's training position.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

from tracklake.llm.documents import (
    ASCII_WHITESPACE,
    TEXT_OR_EMPTY,
    let,
    get_shuffle_partitions,
)
from tracklake.operators.frames import derive, summarise
from tracklake.operators.numbering import add_row_number
from tracklake.operators.ranking import over
from tracklake.scratch import Workspace, materialise

# Wrap the source in a struct to make the join key null-safe.
_QUEUE_EXPR = "struct(source) AS queue"
_CELL_KEY = ["queue", "slice"]
_TRAPEZOID_AREAS = (
    "transform(sequence(1, size(weights) - 1), i -> (weights[i - 1] + weights[i]) / 2)"
)


def ramp_schedule(docs: DataFrame, mean_weights: Sequence[float]) -> DataFrame:
    """Build a schedule whose weights start equal and ramp linearly to average ``mean_weights``.

    The means are assigned round-robin to the sources, sorted by code point with null last.
    """
    sources = derive(
        docs.select("source").distinct(), whole="0", unnamed="source IS NULL"
    )
    numbered = add_row_number(sources, ["whole"], ["unnamed", "source"], "rank")
    start_weight = lit(float(min(mean_weights)))
    mean_weight = lit(list(map(float, mean_weights)))[col("rank") % len(mean_weights)]
    return numbered.select(
        "source", array(start_weight, 2 * mean_weight - start_weight).alias("weights")
    )


def _assign_queue_order(docs: DataFrame, seed: int) -> DataFrame:
    """Assign each row a seeded random sort key, ``turn``, whose leading bits are its ``slice``.

    Slices spread a large source across all tasks. The slice count does not affect the order.
    """
    slice_bits = (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    rows = docs.select(
        expr(_QUEUE_EXPR),
        struct("*").alias("row"),
        "doc_id",
        regexp_count(expr(TEXT_OR_EMPTY), lit(f"[^{ASCII_WHITESPACE}]+"))
        .cast("bigint")
        .alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("turn"),
    )
    return derive(rows, slice=f"shiftright(turn, {64 - slice_bits})")


def _validate_schedule(schedule: DataFrame) -> DataFrame:
    normalised = schedule.selectExpr(
        _QUEUE_EXPR, "CAST(weights AS array<double>) AS weights"
    )
    has_valid_weights = "coalesce(size(weights) > 1 AND forall(weights, w -> w >= 0 AND NOT isnan(w)), false)"
    validation = normalised.selectExpr(
        f"count_if(NOT {has_valid_weights}) = 0 AND count(DISTINCT queue) = count(*) "
        "AND min(size(weights)) <=> max(size(weights))"
    )
    if not validation.first()[0]:
        raise ValueError(
            "a schedule lists each source once, with equally many weights >= 0"
        )
    return normalised


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by integrated weight, redistributing excess over caps (water-filling)."""
    sources = derive(
        sources,
        area=f"aggregate({_TRAPEZOID_AREAS}, 0D, (total, part) -> total + part)",
        cap=f"IF(area > 0, {max_epochs}D * source_size, 0)",
    )
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = f"cap > {words_per_weight!r}D * area"
        n_uncapped, uncapped_area, remaining_budget = sources.selectExpr(
            f"count_if({is_uncapped})",
            f"sum(area) FILTER (WHERE {is_uncapped})",
            f"{budget}D * sum(source_size) - sum(IF({is_uncapped}, 0, cap))",
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return derive(sources, target=f"least(cap, {words_per_weight!r}D * area)")
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_area)
        prev_n_uncapped = n_uncapped


def _position_sql(demand: str, total_rates: Sequence[float]) -> str:
    """Build SQL for the total cumulative demand when the row's source reaches ``demand``."""
    cumulative_demand = accumulate(
        ((left + right) / 2 for left, right in pairwise(total_rates)), initial=0.0
    )
    rates_sql, cumulative_sql = (
        f"array({', '.join(f'{x!r}D' for x in xs)})"
        for xs in (total_rates, cumulative_demand)
    )
    # Within a period the rate is linear and the demand quadratic. Use the numerically stable form
    # of the quadratic formula.
    remaining_demand = f"({demand} - due[period])"
    slope = "(rates[period + 1] - rates[period])"
    root = (
        f"sqrt(greatest(0, pow(rates[period], 2) + 2 * {slope} * {remaining_demand}))"
    )
    period_fraction = (
        f"coalesce(try_divide(2 * {remaining_demand}, rates[period] + {root}), 0)"
    )
    mean_rate = f"{rates_sql}[period] + ({rates_sql}[period + 1] - {rates_sql}[period]) * moment / 2"
    position = let(
        "moment",
        period_fraction,
        f"bigint({cumulative_sql}[period] + moment * ({mean_rate}))",
    )
    period = (
        f"least(size(filter(due, reached -> reached <= {demand})), size(due) - 1) - 1"
    )
    return let("period", period, position)


def _assign_positions(
    docs: DataFrame, schedule: DataFrame, budget: float, max_epochs: float, seed: int
) -> DataFrame:
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    rows = _assign_queue_order(docs, seed)
    with Workspace(docs.sparkSession) as workspace:
        cells = workspace.store(summarise(rows, _CELL_KEY, words="sum(size)"))
        source_sizes = summarise(cells, ["queue"], source_size="sum(words)")
        scheduled = workspace.store(
            source_sizes.join(_validate_schedule(schedule), "queue", "left")
        )
        scale = "try_divide(target, area)"
        sources = _with_targets(scheduled, budget, max_epochs).selectExpr(
            "queue",
            "source_size",
            "target",
            f"transform(weights, weight -> weight * {scale}) AS rates",
            f"aggregate({_TRAPEZOID_AREAS}, array(0D), "
            f"(due, part) -> array_append(due, element_at(due, -1) + part * {scale})) AS due",
        )
        # Sum as decimals so the result does not depend on the order of addition.
        source_rates = sources.selectExpr("posexplode(rates) AS (moment, rate)")
        rate_sums = summarise(
            source_rates, ["moment"], rate="sum(CAST(rate AS decimal(28, 6)))"
        )
        total_rates = [float(rate or 0) for _, rate in sorted(rate_sums.collect())] or [
            0.0,
            0.0,
        ]
        cell_offsets = derive(
            cells, words_before=f"sum(words) {over(['queue'], ['slice'])} - words"
        )
        cells = materialise(cell_offsets.drop("words").join(sources, "queue"))

    # Break ties between rows with the same id and text using a hash of their other columns.
    with_tiebreaker = rows.withColumn(
        "others", xxhash64(to_json(col("row").dropFields("text")))
    )
    window_spec = (
        "PARTITION BY queue, slice ORDER BY turn, others ROWS UNBOUNDED PRECEDING"
    )
    queued = derive(
        with_tiebreaker.join(cells, _CELL_KEY),
        middle=f"words_before + sum(size) OVER ({window_spec}) - size / 2",
    )
    epoch_offsets = f"transform(sequence(0, {math.ceil(max_epochs) - 1}), e -> e * source_size + middle)"
    sampled_offsets = f"filter({epoch_offsets}, demand -> size > 0 AND demand < target)"
    position = _position_sql("demand", total_rates)
    return derive(
        queued, positions=f"transform({sampled_offsets}, demand -> {position})"
    )


def plan_mix(
    docs: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``positions`` per input row.

    Sizes are in words. A total of ``budget`` times the corpus size is allocated to the sources by
    integrated weight, with each ``target`` capped at ``max_epochs`` times the source size. Each
    source is read in a seeded random order, for multiple epochs if needed, and a whole document is
    sampled if its midpoint falls before the target. A source therefore misses its target by at most
    half a document. For each occurrence of a document, ``positions`` holds the number of words in
    the mix that precede its midpoint.

    A null source is treated as a regular source. Sources missing from the schedule get a target of
    0. Null texts and texts without words have no positions. Duplicate rows count as separate
    documents, and the result is deterministic. Other columns are ignored, and empty input produces
    an empty result.
    """
    positioned = _assign_positions(docs, schedule, budget, max_epochs, seed)
    return positioned.select("doc_id", "size", "source_size", "target", "positions")


def mix_sources(
    docs: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row as many times as :func:`plan_mix` samples it, range-sorted by position.

    All columns are preserved. Ties in position are broken by the same seeded hash.
    """
    positioned = _assign_positions(docs, schedule, budget, max_epochs, seed)
    occurrences = positioned.selectExpr(
        "row", "turn", "others", "explode(positions) AS position"
    )
    return occurrences.orderBy("position", "turn", "others").select("row.*")
