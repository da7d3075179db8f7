"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

All documents in a source have the same expected copy count: the source's target divided by its
size. The cumulative sum of these counts, shifted by one random offset per source, gives each
document an interval, and the document is emitted once per integer in that interval. Documents are
sorted by size, so a source's sampled word count is off target by at most its largest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.numbers import number_array
from statloom.llm.corpus import (
    KEY,
    WORD_PATTERN,
    select_with_key,
    pack_row,
    unpack_rows,
    text_or_empty,
)
from statloom.llm.scratch import checkpoint_result, scratch_space
from statloom.operators.joins import join_on_keys, lookup_join
from statloom.operators.ordering import running_totals, with_row_numbers

# Keyed by source name, or a sequence cycled over the sources in code point order, NULL last.
Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are exact, so results do not depend on partitioning.
_COPIES_TYPE = "decimal(24, 15)"
_RESULT_COLUMNS = ("size", "source_size", "target", "copies")


def with_copies(
    docs: DataFrame,
    weights: Weights,
    total: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, the per-source ``source_size`` and ``target``, and ``copies``.

    A budget of ``total`` times the corpus word count is allocated to sources by weight. Each
    target is capped at ``max_copies`` times the source's size, and the excess is redistributed by
    weight until no source exceeds its cap. Sources missing from a mapping have weight 0.

    NULL is treated as a regular source. A document with no words has size 0 and no copies. Ties in
    size are broken by id. Rows with the same id, text and source are sampled together as one
    document of their combined size. The mix is deterministic given the rows and the seed.
    """
    rows = _join_sampling_plan(docs, weights, total, max_copies, seed)
    return unpack_rows(rows, **{name: F.col(name) for name in _RESULT_COLUMNS})


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Emit each row, unchanged, the number of times computed by ``with_copies``."""
    rows = _join_sampling_plan(docs, weights, total, max_copies, seed)
    return unpack_rows(
        rows.withColumn("copy", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _join_sampling_plan(
    docs: DataFrame, weights: Weights, total: float, max_copies: int, seed: int
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total, max_copies) < 0:
        raise ValueError(
            "Give at least one weight, and no negative weight, total or limit."
        )
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    with scratch_space(docs.sparkSession) as scratch:
        grouped = select_with_key(docs, F.col("source"), word_count).groupBy(
            "source", "size", *KEY
        )
        sampling_units = scratch.store(grouped.agg(F.sum("size").alias("words")))
        source_sizes = sampling_units.groupBy("source").agg(
            F.sum("words").alias("source_size"), F.count("*").alias("units")
        )
        sources = scratch.store(_with_weights(source_sizes, weights))
        targets = _with_targets(sources, total, max_copies)
        sampled = _systematic_sample(
            lookup_join(sampling_units, targets, ["source"], "units"), seed
        )
        plan = checkpoint_result(sampled.select("source", *KEY, *_RESULT_COLUMNS))
    return join_on_keys(
        select_with_key(docs, F.col("source"), pack_row()),
        plan,
        [*KEY, "source"],
        "left",
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ranked = with_row_numbers(sources, [F.col("source").asc_nulls_last()], "rank")
    weight = number_array(weights, "double")[(F.col("rank") - 1) % len(weights)]
    return ranked.withColumn("weight", weight).drop("rank")


def _with_targets(sources: DataFrame, total: float, max_copies: int) -> DataFrame:
    """Add ``target`` by increasing words per unit of weight until no more sources hit their cap."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_uncapped = weight * scale <= cap
        remaining_budget = F.sum("source_size") * total - F.sum(
            F.when(is_uncapped, 0).otherwise(cap)
        )
        [next_scale] = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(is_uncapped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def _systematic_sample(sampling_units: DataFrame, seed: int) -> DataFrame:
    rate = F.when(F.col("size") > 0, F.try_divide("target", "source_size")).otherwise(0)
    with_rates = sampling_units.withColumns(
        {"expected": rate.cast(_COPIES_TYPE), "turn": F.struct("words", *KEY)}
    )
    cumulative = running_totals(with_rates, "turn", ["expected"], ["source"])
    interval_end = F.col("cumulative_expected") + _random_offset(seed)
    n_copies = F.floor(interval_end) - F.floor(interval_end - F.col("expected"))
    return cumulative.withColumn("copies", n_copies.cast("int"))


def _random_offset(seed: int) -> Column:
    """Return a deterministic pseudorandom offset in [0, 1) for each source."""
    n_buckets = 1 << 40
    return (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(n_buckets)) / n_buckets
    ).cast(_COPIES_TYPE)
