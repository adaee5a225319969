"""Mixing sources to target weights by systematic sampling, with built-in functions only."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import fingerprint, store, unwrap_row, word_count, wrap_row
from carelake.llm.ranges import Ranges, to_sortable_hex
from carelake.operators.joins import lookup_join

# Expected copies are whole numbers of this fraction of a copy, so their sums are exact in any order.
UNITS_PER_COPY = 10**12
BYTES_PER_WORD = 8
BYTES_PER_SOURCE = 200

# A weight by source name, or a cycle of weights that is dealt to the sources in code point order, null last.
Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """The mix itself: every row as often as `plan_mix` decides with the same arguments, and no new columns."""
    planned = _with_copies(documents, weights, **options)
    return unwrap_row(planned.selectExpr("row", "explode(array_repeat(0, copies))"))


def plan_mix(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Every row with its `size`, its source's `source_size` and `target`, and the `copies` that the mix takes.

    Rows need a `doc_id` and a `source`. The options are:

    - `size`: what is mixed; by default the words in `text`. Null and negative sizes count as 0.
    - `share`: the size of the mix as a multiple of all sizes; 1 by default.
    - `max_copies`: no target exceeds so many times its source's size, and no row is taken more often; 3 by
      default. What a source can't supply is shared among the others by weight.
    - `seed`: picks the offsets and the order of equal sizes. Equal arguments give equal results.

    A row's expected copies are its source's target over its size. They are summed along the source from one
    random offset, and a row is taken once for each integer that its stretch crosses. Rows stand in order of
    size, so a source misses its target by less than its largest row.

    Null is a source like any other. A source without weight or without size gets no copies; otherwise empty
    rows are sampled like the rest. Null ids are allowed, and repeated rows are sampled one by one. Input
    columns with the names of the new ones are replaced. No rows give no rows.
    """
    return unwrap_row(
        _with_copies(documents, weights, **options),
        ["size", "source_size", "target", "copies"],
    )


def _with_copies(
    documents: DataFrame,
    weights: Weights,
    size: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    rows = wrap_row(
        documents,
        source=F.col("source"),
        source_key=F.concat(
            F.isnull("source").cast("int").cast("string"), fingerprint("source")
        ),
        size=F.greatest(
            (word_count() if size is None else size).cast("long"), F.lit(0)
        ),
        lot=F.xxhash64(F.lit(seed), "doc_id"),
    )
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(
        0 <= value < math.inf for value in (*values, share, max_copies)
    ):
        raise ValueError(
            "There must be a weight, and weights, share and max_copies must be finite and not negative."
        )

    outline = store(rows.drop("row"))
    sizes = store(
        outline.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
    )
    count, words = sizes.selectExpr("count(*)", "coalesce(sum(source_size), 0)").first()
    sources = _with_targets(
        _with_weights(sizes, count, weights), share * words, max_copies
    ).selectExpr(
        "source_key",
        "source_size",
        "target",
        f"CAST(coalesce(try_divide(target, source_size), 0) * {UNITS_PER_COPY} AS DECIMAL(24)) AS expected",
        f"pmod(xxhash64({seed}, source_key), {UNITS_PER_COPY}) AS offset",
    )

    def lined_up(df: DataFrame) -> DataFrame:
        position = F.concat(
            "source_key", to_sortable_hex(F.col("size")), to_sortable_hex(F.col("lot"))
        )
        return lookup_join(df, sources, "source_key").withColumn("position", position)

    ranges = Ranges.of(store(lined_up(outline)), words * BYTES_PER_WORD)
    crossed = f"int((offset + expected_before + expected) DIV {UNITS_PER_COPY} - (offset + expected_before) DIV {UNITS_PER_COPY})"
    return ranges.sums_before(lined_up(rows), ["expected"], ["source_key"]).withColumn(
        "copies", F.expr(crossed)
    )


def _with_weights(sources: DataFrame, count: int, weights: Weights) -> DataFrame:
    """Add the `weight` of each of `count` stored sources. A cycle is dealt by ranks that are summed range by range."""
    if isinstance(weights, Mapping):
        named = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*named, F.lit(0.0)))
    lined_up = sources.selectExpr(
        "*", "coalesce('0' || hex(string(source)), '1') AS position", "1 AS sources"
    )
    ranked = Ranges.of(lined_up, count * BYTES_PER_SOURCE).sums_before(
        lined_up, ["sources"]
    )
    dealt = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("sources_before") % len(weights)).cast("int"),
    )
    return store(
        ranked.select("source_key", "source_size", dealt.alias("weight")), count
    )


def _with_targets(sources: DataFrame, total: float, max_copies: int) -> DataFrame:
    """Add the `target`: all sources are filled to one level per unit of weight, each up to its limit.

    Every pass shares what the full sources leave of `total` among the others, and fetches one row per distinct
    weight. It at least halves the excess or the weight that is still open, so there are few passes.
    """
    most = F.col("source_size") * max_copies
    weight = F.col("weight")

    def reshared(level: float) -> float:
        is_full = most <= weight * level
        by_weight = sources.filter(weight > 0).groupBy(weight)
        groups = by_weight.agg(
            F.count_if(~is_full).alias("open"),
            F.sum(F.when(is_full, most)).alias("full"),
        ).collect()
        open_weight = math.fsum(group.weight * group.open for group in groups)
        return (
            (total - sum(group.full or 0 for group in groups)) / open_weight
            if open_weight
            else math.inf
        )

    level = 0.0
    while (raised := reshared(level)) > level:
        level = raised
    return sources.withColumn(
        "target",
        F.when(weight > 0, F.least(most.cast("double"), weight * level)).otherwise(0.0),
    )
