"""Mix data sources to target weights using systematic sampling.

A document's expected copy count is its source's target divided by the source's size. These counts are
accumulated per source from a random offset, and a document is emitted once for each integer that its
interval of the cumulative sum crosses, which rounds its expected count up or down. Documents are sorted by
size so that rounding errors cancel: each source misses its target by less than its largest document.
Cumulative sums are computed in range partitions, so neither a source nor the source list must fit in one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlywarn.llm.documents import (
    WHITESPACE,
    row_key_columns,
    row_key_join_condition,
    unique_column_name,
    text,
)
from earlywarn.operators.ranking import with_running_totals
from earlywarn.operators.reshape import create_local_table
from earlywarn.operators.sampling import DEFAULT_SEED
from earlywarn.operators.skew import broadcast_or_salted_join, prepare_build_side
from earlywarn.sources.storage import materialize

MAX_REPEATS = 3

# A DataFrame with ``source`` and ``weight`` columns, or a mapping from source to weight.
Weights = DataFrame | Mapping[str | None, float]

# Decimal sums are exact, so the sample does not depend on partition boundaries.
_DECIMAL_SCALE = 12
_COPIES_TYPE = f"decimal(18, {_DECIMAL_SCALE})"


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken`` and ``copies``.

    The budget, ``share`` times the total word count, is allocated to sources by weight. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed by weight. Null is a valid source.
    Sources with no positive weight or no words are not sampled. Null text has size 0. Rows with the same ID, text
    and source are sampled together and get the same copy count. A given seed produces the same mix on any cluster.

    A very long text is scanned once, but its source may miss the target by up to that text's size. Empty input
    returns no rows, and other columns are ignored.
    """
    copy_counts = _sample_copy_counts(documents, weights, share, max_repeats, seed)
    per_row = copy_counts.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return per_row.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Emit each row as many times as ``plan_mix`` specifies, preserving all input columns regardless of name."""
    copy_counts = _sample_copy_counts(documents, weights, share, max_repeats, seed)
    sampled = materialize(
        copy_counts.filter("copies > 0").select(
            "doc_id", "text_hash", "source_key", "copies"
        ),
        "mix",
    )
    same_source = _source_key(documents["source"]) == sampled["source_key"]
    joined = documents.join(
        prepare_build_side(sampled),
        row_key_join_condition(documents, sampled) & same_source,
    )
    copy_col = unique_column_name(documents, "copy")
    return joined.select(
        documents["*"],
        F.explode(F.sequence(F.lit(1), sampled["copies"])).alias(copy_col),
    ).drop(copy_col)


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign ``weight_cycle`` to sources round-robin, with sources sorted by code point and nulls last."""
    sources = documents.select(F.col("source").cast("string")).distinct()
    ranked = with_running_totals(
        sources, [], [_source_key(F.col("source"))], {"rank": "1"}
    )
    index = ((F.col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in weight_cycle]), index).alias("weight"),
    )


def _sample_copy_counts(
    documents: DataFrame, weights: Weights, share: float, max_repeats: int, seed: int
) -> DataFrame:
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "share must not be negative, and max_repeats must be at least 1"
        )
    word_count = F.regexp_count(text(), F.lit(f"[^{WHITESPACE}]+")).cast("long")
    doc_sizes = documents.select(
        *row_key_columns(),
        _source_key(F.col("source")).alias("source_key"),
        word_count.alias("size"),
    )
    sampling_units = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("rows")), "sizes"
    )

    sources = sampling_units.groupBy("source_key").agg(
        F.expr("sum(size * rows) AS source_size")
    )
    sources = sources.join(
        _build_weight_table(documents, weights).hint("shuffle_hash"),
        "source_key",
        "left",
    )
    rates = _add_source_targets(
        materialize(sources, "sources"), share, max_repeats
    ).selectExpr(
        "* EXCEPT (weight)",
        f"CAST(coalesce(try_divide(target, source_size), 0) AS {_COPIES_TYPE}) AS expected",
        f"CAST(pmod(xxhash64('mix:{seed:d}', source_key), {10**_DECIMAL_SCALE}) / {10**_DECIMAL_SCALE} AS {_COPIES_TYPE}) AS start",
    )

    order_by = [
        F.col("size") * F.col("rows"),
        F.xxhash64(F.lit(seed), "doc_id", "text_hash"),
        "doc_id",
        "text_hash",
    ]
    with_rates = broadcast_or_salted_join(
        sampling_units, materialize(rates, "rates"), "source_key"
    )
    cumulative = with_running_totals(
        with_rates, ["source_key"], order_by, {"reached": "expected"}
    )
    return cumulative.withColumn(
        "copies",
        F.expr("bigint(floor(start + reached) - floor(start + reached - expected))"),
    )


def _add_source_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` by water-filling: each source's weight times a common level, capped at its ceiling.

    Sources saturate in order of ceiling / weight. Each candidate level assumes a prefix of that order is saturated and
    splits the remaining budget by weight. None overestimates and the correct prefix is exact, so the maximum is used.
    """
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = sources.withColumn("ceiling", F.col("source_size") * float(max_repeats))
    sum_exprs = {
        "filled": "CAST(ceiling AS decimal(28, 0))",
        "weighed": "CAST(weight AS decimal(28, 14))",
    }
    cumulative = with_running_totals(
        sources.filter("weight > 0"),
        [],
        [F.expr("ceiling / weight"), "source_key"],
        sum_exprs,
    )
    remaining_budget = F.lit(budget) - (
        F.col("filled").cast("double") - F.col("ceiling")
    )
    remaining_weight = (F.col("weighed_overall") - F.col("weighed")).cast(
        "double"
    ) + F.col("weight")
    level = cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    target = F.when(
        F.col("weight") > 0, F.least("ceiling", F.col("weight") * level)
    ).otherwise(0.0)
    return sources.withColumn("target", target).drop("ceiling")


def _build_weight_table(documents: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights = create_local_table(
            documents.sparkSession, weights.items(), "source string, weight double"
        )
    by_source = weights.groupBy(_source_key(F.col("source")).alias("source_key"))
    return by_source.agg(F.max(F.col("weight").cast("double")).alias("weight"))


def _source_key(source: Column) -> Column:
    """Encode a source as a non-null join key that sorts null sources last."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("~"))
