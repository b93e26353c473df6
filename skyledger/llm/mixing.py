"""Mixing sources to target weights by systematic sampling. It uses built-in functions only.

Every document of a source is expected ``target / source_size`` times. These expectations are added up along the
source, the sums are shifted by one random offset, and a document is emitted once for each whole number that its
stretch crosses. So it gets its expectation rounded down or up. The documents stand in order of size, which makes
the errors cancel: a source misses its target by about the size of its largest document at most.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.prefix_sums import with_running_totals
from skyledger.llm.steps import stored
from skyledger.operators.joins import lookup

# Expected copies are fixed-point numbers with so many binary places. Their sums are the same in any order.
_DECIMAL_PLACES = 24

_SIZE_CLASSES_PER_DOUBLING = 16


@dataclass(frozen=True)
class MixConfig:
    """What a mix is to hold.

    ``weights`` has the columns ``source`` and ``weight``. Null is a source like any other, the weights of a source
    that is listed twice add up, and one without a positive weight is left out. The sources share ``volume`` times
    the words of all documents. None gets more than ``max_epochs`` times its own words; the excess goes to the
    others, by weight, as long as any has room.
    """

    weights: DataFrame
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Weights that repeat ``cycle`` over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit([float(value) for value in cycle]), place % len(cycle))
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes and targets count words; a null text has none. A source without any word gets no copies. The result
    depends on the seed alone, not on the partitioning, except that rows alike in id, source and size may swap.
    """
    sizes = stored(_count_words(docs), "sizes")
    return _sample_copy_counts(sizes, sizes, recipe).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mix itself: each row, with all its columns unchanged, as often as :func:`plan_mix` says."""
    rows = _count_words(docs, F.struct("*").alias("document"))
    planned = _sample_copy_counts(rows, stored(_count_words(docs), "sizes"), recipe)
    return planned.select(F.inline(F.array_repeat("document", F.col("copies"))))


def compute_source_targets(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """One row per ``source``: ``n_docs``, ``source_size`` and ``target``.

    Passing on the excess again and again ends with ``min(cap, level * weight)`` for one common level. If the
    sources stand in the order in which they fill up, that level is the greatest of those that result from
    capping all sources before one and sharing the rest.
    """
    weights = (
        recipe.weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = sizes.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(recipe.max_epochs)

    filling = Window.orderBy((cap / weight).asc_nulls_last(), "source")
    everything = filling.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(everything) * float(recipe.volume)
    capped_before = F.coalesce(
        F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    weight_before = F.coalesce(
        F.sum(weight).over(filling.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    level = F.try_divide(
        budget - capped_before, F.sum(weight).over(everything) - weight_before
    )
    target = F.when(weight.isNull(), 0.0).otherwise(
        F.least(cap, weight * F.max("level").over(everything))
    )
    return (
        lookup(sources, weights, ["source"], "left", nulls_match=True)
        .withColumn("level", level)
        .select("source", "n_docs", "source_size", target.alias("target"))
    )


def _count_words(docs: DataFrame, *more: Column) -> DataFrame:
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select(
        "doc_id",
        "source",
        F.coalesce(words, F.lit(0)).cast("long").alias("size"),
        *more
    )


def _sample_copy_counts(
    rows: DataFrame, sizes: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Draw the ``copies`` of ``rows``. ``sizes`` holds the same rows, without their texts."""
    targets = stored(compute_source_targets(sizes, recipe), "targets")
    lined_up = _assign_sampling_order(rows, targets, recipe.seed)
    summed = with_running_totals(
        lined_up,
        {"reached": F.col("expected")},
        within="source",
        block="block",
        order=["size", "draw"],
        outline=(
            lined_up
            if rows is sizes
            else _assign_sampling_order(sizes, targets, recipe.seed)
        ),
    )
    end = F.col("reached") + F.pmod(
        F.xxhash64(F.lit(recipe.seed), "source"), F.lit(2**_DECIMAL_PLACES)
    )
    crossed = F.shiftright(end, _DECIMAL_PLACES) - F.shiftright(
        end - F.col("expected"), _DECIMAL_PLACES
    )
    return summed.withColumn("copies", crossed.cast("int"))


def _assign_sampling_order(rows: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add the ``expected`` copies, and the ``block`` and random ``draw`` that place a row within its source.

    A block is a random part of a narrow class of sizes. The number of parts grows with the root of the source's
    rows, so that neither a block nor the list of a source's blocks becomes large.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id")
    size_class = F.floor(F.log2(F.col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING)
    parts = F.ceil(F.sqrt("n_docs") / 32)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return lookup(rows, targets, ["source"], "inner", nulls_match=True).withColumns(
        {
            "draw": draw,
            "block": size_class * parts + F.pmod(draw, parts),
            "expected": F.round(rate * 2**_DECIMAL_PLACES).cast("long"),
        }
    )
