"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document gets a deterministic sampling hash (``draw``). A source is repeated for a whole number of
epochs, plus one extra copy of the documents whose hash is below the source's threshold. The threshold
is found by radix selection: sizes are summed by source and the leading hash bits, and only the bucket
containing the target is split by the next bits, until it holds a single document. A larger budget only
raises the thresholds, so its mix is a superset of the mix for any smaller budget.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jsoncells.llm.expressions import sanitize_text, word_count, wrap_original_row
from jsoncells.operators.joins import broadcast_or_salted_join
from jsoncells.operators.ranking import with_position
from jsoncells.workspace import checkpoint, stored

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 10

_SEARCH_KEYS = ["budget", "source_key"]


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin to sources in code point order, nulls last."""
    ranked_df = with_position(
        documents.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weights = F.lit([float(weight) for weight in weight_cycle])
    return ranked_df.select(
        "source",
        weights[((F.col("position") - 1) % len(weight_cycle)).cast("int")].alias(
            "weight"
        ),
    )


def measure_documents(
    documents: DataFrame,
    size_fn: Callable[[Column], Column] = word_count,
    seed: int = 0,
) -> DataFrame:
    """Materialize ``doc_id, source_key, draw, size`` from ``doc_id, text, source`` for planning a mix.

    Null texts are sized as empty, and a null source is treated as its own source. Rows with the same id and
    text get the same sampling hash, so they are sampled the same number of times.
    """
    return stored(
        documents.select(
            "doc_id",
            _source_key(),
            _sample_hash(seed),
            size_fn(sanitize_text()).alias("size"),
        )
    )


def plan_mix(
    sizes_df: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 3,
) -> DataFrame:
    """Return ``budget, source_key, source_size, target, epochs, threshold`` for each budget and measured source.

    A budget is a fraction of the total size, allocated across sources in proportion to ``weights``
    (``source, weight``). Sources without a positive weight get nothing. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources. Each
    source's sampled size is within half a document of its target.
    """
    source_weights_df = weights.groupBy(_source_key()).agg(
        F.expr("double(max(weight)) AS weight")
    )
    sources_df = checkpoint(
        sizes_df.groupBy("source_key")
        .agg(F.expr("sum(size) AS source_size"))
        .join(source_weights_df, "source_key", "left")
        .withColumns(
            {
                "weight": F.expr("greatest(weight, 0)"),
                "most": F.col("source_size") * float(max_epochs),
            }
        )
    )
    budget_levels = [
        F.struct(
            F.lit(budget).alias("budget"),
            F.lit(_solve_water_filling(sources_df, budget)).alias("level"),
        )
        for budget in sorted(set(map(float, budgets)))
    ]
    targets_df = (
        sources_df.select("*", F.inline(F.array(*budget_levels)))
        .selectExpr(
            *_SEARCH_KEYS, "source_size", "least(most, level * weight) AS target"
        )
        .withColumn(
            "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
    )
    hashes_df = sizes_df.select(
        "source_key",
        "draw",
        "size",
        F.explode(F.array(*budget_levels)["budget"]).alias("budget"),
    )
    remainders_df = targets_df.selectExpr(
        *_SEARCH_KEYS, "target - epochs * source_size AS need"
    ).where("need > 0")
    thresholds_df = _find_sampling_thresholds(hashes_df, remainders_df)
    return checkpoint(
        targets_df.join(thresholds_df, _SEARCH_KEYS, "left").fillna({"threshold": 0})
    )


def with_copy_counts(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Join rows with ``source_key`` and ``draw`` to the plan, once per budget, and add their number of ``copies``."""
    joined_df = broadcast_or_salted_join(df, plan_df, ["source_key"])
    return joined_df.withColumn("copies", F.expr("epochs + int(draw < threshold)"))


def mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    size_fn: Callable[[Column], Column] = word_count,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, as many times as the mix samples it. See ``measure_documents`` and ``plan_mix``."""
    plan_df = plan_mix(
        measure_documents(documents, size_fn, seed), weights, [budget], max_epochs
    )
    copy_counts_df = with_copy_counts(
        wrap_original_row(documents, _source_key(), _sample_hash(seed)), plan_df
    )
    return copy_counts_df.select(
        "original", F.expr("explode(array_repeat(0, int(copies)))")
    ).select("original.*")


def _source_key() -> Column:
    return F.expr("coalesce(concat('=', source), '') AS source_key")


def _sample_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - SAMPLE_HASH_BITS
    ).alias("draw")


def _solve_water_filling(sources_df: DataFrame, budget: float) -> float:
    """Return the size per unit of weight at which the source allocations, each capped at ``most``, sum to the budget."""
    level = 0.0
    while True:
        is_capped = F.col("most") <= F.col("weight") * level
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("most"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (budget * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _find_sampling_thresholds(
    hashes_df: DataFrame, remainders_df: DataFrame
) -> DataFrame:
    """For each budget and source, find the hash threshold below which the total document size is closest to ``need``."""
    cumulative_window = Window.partitionBy(*_SEARCH_KEYS).orderBy("bucket")
    threshold_dfs = []
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        hashes_df = hashes_df.withColumn("bucket", F.shiftright("draw", shift))
        boundaries_df = checkpoint(
            hashes_df.groupBy(*_SEARCH_KEYS, "bucket")
            .agg(
                F.expr("sum(size) AS size"),
                F.expr("min(draw) AS lowest"),
                F.expr("max(draw) AS highest"),
            )
            .withColumn("before", F.sum("size").over(cumulative_window) - F.col("size"))
            .join(remainders_df, _SEARCH_KEYS)
            .where("before <= need AND need < before + size")
            .selectExpr(
                *_SEARCH_KEYS,
                "bucket",
                "size",
                "lowest",
                "need - before AS need",
                "lowest = highest AS settled"
            )
        )
        threshold_dfs.append(
            boundaries_df.where("settled").selectExpr(
                *_SEARCH_KEYS, "lowest + int(2 * need >= size) AS threshold"
            )
        )
        remainders_df = boundaries_df.where("NOT settled")
        if not remainders_df.count():
            break
        unresolved_buckets_df = remainders_df.select(*_SEARCH_KEYS, "bucket")
        hashes_df = checkpoint(
            broadcast_or_salted_join(
                hashes_df,
                unresolved_buckets_df,
                unresolved_buckets_df.columns,
                "left_semi",
            )
        )
        remainders_df = remainders_df.select(*_SEARCH_KEYS, "need")
    return reduce(DataFrame.union, threshold_dfs)
