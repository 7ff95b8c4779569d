"""Mixes sources to target weights by upsampling and downsampling, using only Spark built-ins.

Apart from one aggregation, rates are computed on a table with one row per source. They are
broadcast if their measured size is small, which avoids shuffling the documents.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, expr

from tillhouse.functions import aliased_columns
from tillhouse.llm.corpus import read_corpus, unwrap_rows, wrap_rows
from tillhouse.operators.frames import with_expressions, create_literal_df
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ordering import with_global_row_number
from tillhouse.storage.scratch import checkpoint_with_metrics

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

WEIGHT_CYCLE = (5, 2, 1)

_WORD_COUNT = r"coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0L)"


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sampled word counts per document for a 5:2:1 mix of 1.5 times the corpus size."""
    documents = read_corpus(spark, source_dir)
    sampled = sample_copy_counts(
        documents, compute_sampling_rates(documents, round_robin_weights(WEIGHT_CYCLE))
    )
    return sampled.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def explicit_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Weight sources by lookup. ``None`` matches the null source; unlisted sources get weight 0."""
    _require_non_negative(*weights.values())
    records = [
        {"listed": source, "weight": weight} for source, weight in weights.items()
    ]

    def with_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_literal_df(
            sources.sparkSession, records, "listed string, weight double"
        )
        joined = sources.join(broadcast(weights_df), expr("source <=> listed"), "left")
        return with_expressions(joined.drop("listed"), weight="coalesce(weight, 0)")

    return with_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    _require_non_negative(*weights)
    weight_expr = f"array({', '.join(f'{weight}D' for weight in weights)})[(rank - 1) % {len(weights)}]"
    order_by = [asc_nulls_last("source")]
    return lambda sources: with_expressions(
        with_global_row_number(sources, order_by, "rank"), weight=weight_expr
    )


def compute_sampling_rates(
    documents: DataFrame,
    weighting: Weighting,
    budget: float = 1.5,
    max_rate: float = 2.0,
) -> DataFrame:
    """Return each source's ``source_size`` in words, ``weight``, ``target`` and sampling ``rate``.

    Allocates ``budget`` times the total word count across sources by weight. Each target is capped
    at ``max_rate`` times the source size, and the excess is redistributed to the other sources.
    Null is treated as a regular source. A source with no words gets rate 0.
    """
    _require_non_negative(budget, max_rate)
    source_sizes = documents.groupBy("source").agg(
        *aliased_columns(source_size=f"sum({_WORD_COUNT})")
    )
    sources, metrics = checkpoint_with_metrics(
        weighting(source_sizes), words="coalesce(sum(source_size), 0)"
    )
    cap_expr = f"{max_rate}D * source_size"
    words_per_weight = _words_per_weight(sources, cap_expr, budget * metrics["words"])
    targets = with_expressions(
        sources, target=f"least({cap_expr}, {words_per_weight}D * weight)"
    )
    rate_expr = "coalesce(try_divide(target, source_size), 0) AS rate"
    return targets.selectExpr("source", "source_size", "weight", "target", rate_expr)


def sample_copy_counts(
    documents: DataFrame, rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Add each document's ``size``, its source's size and target, and its ``copies`` in the mix.

    ``copies`` is the integer part of the rate, plus one with probability equal to the fractional
    part. Sampling uses a hash of the seed, id and text, so it is deterministic across reruns and
    duplicate rows. A source with no rate gets zero copies. ``size`` is the full word count, or 0
    for a null text. Other columns are preserved unless their names collide with an output column.
    Empty input produces empty output.
    """
    sampled = _with_copy_counts(documents, rates, seed)
    return unwrap_rows(
        sampled, **{name: name for name in ("size", "source_size", "target", "copies")}
    )


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return each document unchanged, once per copy assigned by :func:`sample_copy_counts`."""
    sampled = _with_copy_counts(documents, rates, seed)
    return unwrap_rows(sampled.selectExpr("row", "explode(array_repeat(0, copies))"))


def _with_copy_counts(documents: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    uniform_expr = f"shiftrightunsigned(xxhash64({seed}L, doc_id, text), 11) / {2**53}D"
    rows = wrap_rows(documents, size=_WORD_COUNT, draw=uniform_expr)
    joined = rows.join(broadcast_if_small(rates), expr("row.source <=> source"), "left")
    return with_expressions(
        joined, copies="coalesce(int(floor(rate)) + int(draw < rate % 1), 0)"
    )


def _words_per_weight(sources: DataFrame, cap_expr: str, word_budget: float) -> float:
    """Find the words per unit of weight by water-filling: uncapped sources absorb the excess."""
    level = 0.0
    while True:
        is_capped = f"weight > 0 AND {cap_expr} <= {level}D * weight"
        remaining_expr = f"{word_budget}D - sum(if({is_capped}, {cap_expr}, 0))"
        next_level = sources.selectExpr(
            f"try_divide({remaining_expr}, sum(if({is_capped}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _require_non_negative(*numbers: float) -> None:
    if not numbers or not all(0 <= number < float("inf") for number in numbers):
        raise ValueError(f"expected finite numbers of 0 or more, not {numbers}")
