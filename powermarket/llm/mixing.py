"""Mixing sources to target weights by hash-threshold histograms. Built-in functions only.

A source gives whole passes over its documents, and for the rest of its target those whose hash
lies below a threshold. Sizes summed by source and hash bucket show which bucket that threshold
is in; only that bucket is split again, until it holds one document. No document with an id of its own
is sorted or shuffled. All budgets use the same hash, so a smaller mix is contained in every larger one.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    transform,
    when,
)

from powermarket.functions.columns import lookup, struct_of
from powermarket.functions.frames import broadcast_if_small
from powermarket.llm.support.draws import with_random_keys
from powermarket.llm.support.tables import (
    with_global_position,
    get_unused_column_name,
    join_lookup,
)
from powermarket.llm.support.words import word_count
from powermarket.llm.support.workspace import Workspace, keep_result, workspace

KEY_BITS = 60
BITS_PER_LEVEL = 10

_CUTOFF_FIELDS = ("target", "passes", "threshold")

# By name, where a source that is not named weighs 0; or in turn, for sources by code point with null last.
Weights = Mapping[str | None, float] | Sequence[float]


def allocate_budgets(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with their ``size``, their ``source_size`` and ``allotments``: ``(target, copies)`` for each budget.

    A budget is a multiple of the size of all documents, and sources share it by weight. A target stops
    at ``max_repeats`` times its source's size, and the excess goes to the others. The sizes times the
    ``copies`` of a source's documents add up to its target, to within half a document.

    ``size`` defaults to the number of words; null or negative counts as 0. A null source is a source
    like any other, and one of size 0 gives nothing. Repeated rows, and rows with the same id or none,
    are each taken or left on their own, so that a large group of them cannot upset a target.
    """
    name, size = get_unused_column_name(docs), _document_size(size)
    drawn = with_random_keys(docs, name, seed, "mix")
    key = _sampling_key(col(name)["key"])
    plans = _build_sampling_plans(drawn, key, weights, budgets, max_repeats, size)

    def columns(plan: Column) -> dict[str, Column]:
        allotments = transform(
            plan["cuts"],
            lambda cut: struct_of(target=cut["target"], copies=_count_copies(cut, key)),
        )
        return {
            "size": size,
            "source_size": plan["source_size"],
            "allotments": allotments,
        }

    return join_lookup(drawn, plans, "source", columns).drop(name)


def mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """The mixed corpus: each row of ``docs``, unchanged, as often as :func:`allot` takes it."""
    name = get_unused_column_name(docs)
    drawn = with_random_keys(docs, name, seed, "mix")
    key = _sampling_key(col(name)["key"])
    plans = _build_sampling_plans(
        drawn, key, weights, [budget], max_repeats, _document_size(size)
    )
    counted = join_lookup(
        drawn, plans, "source", lambda plan: {name: _count_copies(plan["cuts"][0], key)}
    )
    return counted.withColumn(name, explode(array_repeat(lit(0), col(name)))).drop(name)


def _document_size(size: Column | None) -> Column:
    return word_count("text") if size is None else greatest(size.cast("long"), lit(0))


def _sampling_key(draw: Column) -> Column:
    return shiftrightunsigned(draw, 64 - KEY_BITS)


def _count_copies(cut: Column, key: Column) -> Column:
    return cut["passes"] + (key < cut["threshold"]).cast("int")


def _build_sampling_plans(
    docs: DataFrame,
    key: Column,
    weights: Weights,
    budgets: Sequence[float],
    max_repeats: int,
    size: Column,
) -> DataFrame:
    """Each ``source`` with its ``source_size`` and ``cuts``: ``(target, passes, threshold)`` for each budget."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not budgets or min(*values, *budgets) < 0 or max_repeats < 1:
        raise ValueError(
            "weights and budgets must be given and not negative, and max_repeats at least 1"
        )

    with workspace(docs.sparkSession) as space:
        keyed = space.keep(docs.select("source", key.alias("key"), size.alias("size")))
        sources = _assign_source_weights(
            keyed.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights,
            space,
        )
        targets = array(
            *(_compute_target_size(sources, budget, max_repeats) for budget in budgets)
        )
        wanted = F.round("target").cast("long")
        whole = greatest("source_size", lit(1))
        cuts = sources.select(
            "source", "source_size", posexplode(targets).alias("budget", "target")
        ).withColumns(
            {
                "passes": ((wanted - wanted % whole) / whole).cast("int"),
                "rest": wanted % whole,
            }
        )
        indexes = list(range(len(budgets)))
        by_budget = (
            _with_thresholds(cuts, keyed, space)
            .groupBy("source", "source_size")
            .pivot("budget", indexes)
        )
        plans = keep_result(
            by_budget.agg(*(F.max(field).alias(field) for field in _CUTOFF_FIELDS))
        )

    listed = [
        struct_of(**{field: f"{index}_{field}" for field in _CUTOFF_FIELDS})
        for index in indexes
    ]
    return broadcast_if_small(plans).select(
        "source", "source_size", array(*listed).alias("cuts")
    )


def _assign_source_weights(
    sources: DataFrame, weights: Weights, space: Workspace
) -> DataFrame:
    if isinstance(weights, Mapping):
        named = {"": 0.0} | {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            lookup(named, "source")
        )
        return space.keep(sources.withColumn("weight", coalesce(weight, lit(0.0))))
    in_order = with_global_position(
        sources.withColumn("is_null", isnull("source")), ["is_null", "source"], space
    )
    turn = (col("position") % len(weights)).cast("int")
    return in_order.withColumn(
        "weight", lit([float(weight) for weight in weights])[turn]
    )


def _compute_target_size(sources: DataFrame, budget: float, max_repeats: int) -> Column:
    """A source's share of the budget: its weight times a common level, raised until the caps leave no excess."""
    cap = col("source_size") * max_repeats
    weight = col("weight")
    level, n_capped = 0.0, -1
    while True:
        is_capped = weight * level > cap
        sums = sources.agg(
            count_if(is_capped).alias("n_capped"),
            (
                F.sum("source_size") * budget - F.sum(when(is_capped, cap).otherwise(0))
            ).alias("room"),
            F.sum(when(~is_capped, weight)).alias("weight"),
        ).first()
        if sums.n_capped <= n_capped or not sums.weight:
            return least(weight * level, cap.cast("double"))
        level = sums.room / sums.weight
        n_capped = sums.n_capped


def _with_thresholds(cuts: DataFrame, keyed: DataFrame, space: Workspace) -> DataFrame:
    """``cuts`` with the ``threshold`` below which the sizes of a source's keys come nearest to ``rest``."""
    zero = lit(0).cast("long")
    cuts = cuts.withColumns({"bucket": zero, "threshold": when(col("rest") == 0, zero)})
    found = []
    for shift in range(KEY_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        searching = cuts.filter(isnull("threshold"))
        if searching.isEmpty():
            break
        found.append(cuts.filter(isnotnull("threshold")))
        cuts = space.keep(_refine_cutoffs(searching.drop("threshold"), keyed, shift))
    return reduce(DataFrame.unionByName, found, cuts)


def _refine_cutoffs(cuts: DataFrame, keyed: DataFrame, shift: int) -> DataFrame:
    """Split each cut's bucket by the key's next bits, and move on to the part in which its rest runs out."""
    is_in_bucket = shiftright("key", shift + BITS_PER_LEVEL) == col("bucket")
    histogram = (
        keyed.filter("size > 0")
        .withColumnRenamed("source", "owner")
        .join(
            broadcast_if_small(cuts),
            col("owner").eqNullSafe(col("source")) & is_in_bucket,
        )
        .withColumn("bucket", shiftright("key", shift))
        .groupBy(cuts.columns)
        .agg(
            F.sum("size").alias("size"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
    )
    rest = col("rest")
    size = col("size")
    low = col("low")
    before = (
        F.sum(size).over(Window.partitionBy("source", "budget").orderBy("bucket"))
        - size
    )
    boundary = histogram.withColumn("rest", rest - before).filter(
        (rest >= 0) & (rest < size)
    )
    threshold = when(low == col("high"), low + (2 * rest >= size).cast("long"))
    return boundary.select(*cuts.columns, threshold.alias("threshold"))
