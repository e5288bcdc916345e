"""Mix sources according to target weights, with exact word budgets.

Each source's documents are ordered pseudo-randomly by hash and taken until their cumulative word
count reaches the source's budget. A budget larger than the source is filled with full epochs
first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.columns import (
    NON_SPACE,
    SPACE,
    text_or_empty,
    unique_column_name,
    word_count,
)
from cohortloom.llm.frames import join_lookup, with_prefix_sum
from cohortloom.sources.workspace import materialize

# A mapping by source name, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row of `docs` (doc_id, text, source).

    The total budget, `share` of all words, is split across sources by weight. Each target is capped
    at `max_epochs` times its source's size; the excess is redistributed by weight, or dropped if no
    source has capacity. The words `taken` from a source sum to exactly its rounded `target`: every
    document contributes `epochs` full copies, those with the lowest `draw` contribute one more, and
    the one at the cutoff contributes a prefix.

    Returns doc_id, source, draw, size, source_size, target, epochs and taken. A null source is
    treated as a separate source, a source missing from `weights` has weight 0, and null or blank
    text has size 0. Duplicate rows count separately, ids may be null, other columns are ignored,
    and empty input returns no rows. The result is deterministic for the same rows and `seed`.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, share, max_epochs) < 0:
        raise ValueError(
            "Weights are needed, and they, share and max_epochs cannot be negative."
        )
    size = F.col("size")
    sampling_cols = [
        _shuffle_key(seed).alias("draw"),
        word_count(text_or_empty()).alias("size"),
    ]
    doc_sizes = materialize(docs.select("doc_id", "source", *sampling_cols))
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum(size).alias("source_size"))
    )
    targets = _compute_source_targets(
        _assign_weights(sources, weights), share, max_epochs
    )

    joined = _join_source(
        with_prefix_sum(doc_sizes, size, ["draw"], by=["source"]), targets, "own"
    )
    joined = joined.select(
        *doc_sizes.columns, "before", "own.source_size", "own.target"
    )
    budget = F.round("target").cast("long")
    epochs = F.call_function("div", budget, F.greatest("source_size", F.lit(1)))
    remaining = budget - epochs * F.col("source_size") - F.col("before")
    words_taken = epochs * size + F.least(size, F.greatest(remaining, F.lit(0)))
    return joined.withColumns({"epochs": epochs, "taken": words_taken}).drop("before")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Sample `docs` according to `plan_mix`, preserving the input columns.

    A document appears once for each time it is sampled, always with its original id. The document
    at a source's cutoff is truncated after the last sampled word, and its `n_chars` is updated if
    that column exists. Documents without words are dropped. The text is only ever joined against a
    lookup table with one row per source.
    """
    plan = plan_mix(docs, weights, share, max_epochs, seed)
    extra_words = F.col("taken") - F.col("epochs") * F.col("size")
    draws = plan.groupBy("source", "epochs", "draw", "size").agg(
        F.sum(extra_words).alias("words"),
        F.bool_or(extra_words < F.col("size")).alias("short"),
    )
    first_incomplete = F.min(F.struct("draw", "epochs", "size", "words")).alias("cut")
    cutoffs = (
        draws.filter("short")
        .groupBy("source")
        .agg(first_incomplete)
        .select("source", "cut.*")
    )

    cutoff_name = unique_column_name(docs, "cut")
    copy_name = unique_column_name(docs, "copy")
    cutoff = F.col(cutoff_name)
    word_limit = F.col(copy_name)
    joined = _join_source(
        docs.filter(text_or_empty().rlike(NON_SPACE)), materialize(cutoffs), cutoff_name
    )

    num_copies = (cutoff.epochs + (_shuffle_key(seed) < cutoff.draw).cast("long")).cast(
        "int"
    )
    full_copies = joined.withColumn(
        copy_name, F.explode(F.array_repeat(cutoff.size, num_copies))
    )

    # Duplicate rows share a draw, so the words remaining at the cutoff may span several copies.
    at_cutoff = joined.filter(
        (_shuffle_key(seed) == cutoff.draw) & (cutoff.words > 0)
    ).dropDuplicates(["source"])
    cutoff_copies = at_cutoff.withColumn(
        copy_name, F.explode(F.sequence(cutoff.words, F.lit(1), -cutoff.size))
    )
    cutoff_copies = cutoff_copies.withColumn(
        "text", _truncate_words(F.col("text"), word_limit, cutoff.size)
    )
    if "n_chars" in docs.columns:
        cutoff_copies = cutoff_copies.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return full_copies.union(cutoff_copies).drop(cutoff_name, copy_name)


def _shuffle_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", text_or_empty())


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(key), float(w))
            for key, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ranked = with_prefix_sum(sources, F.lit(1), [F.col("source").asc_nulls_last()])
    weight_index = (F.col("before") % len(weights)).cast("int")
    return materialize(
        ranked.withColumn("weight", F.lit(list(map(float, weights)))[weight_index])
    )


def _compute_source_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise words per weight until uncapped sources absorb the excess."""
    size = F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = size * max_epochs < weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size * max_epochs)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (total_words * share - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = F.least((size * max_epochs).cast("double"), weight * level)
            return sources.select("source", size, target.alias("target"))
        level = next_level


def _join_source(df: DataFrame, per_source: DataFrame, struct_name: str) -> DataFrame:
    """Join `per_source` on source, adding the matching row as the struct column `struct_name`."""
    lookup = per_source.select(F.struct("*").alias(struct_name))
    left_key = F.col("source")
    right_key = F.col(struct_name).source
    return join_lookup(
        df, lookup, left_key.eqNullSafe(right_key), (left_key, right_key)
    )


def _truncate_words(text: Column, max_words: Column, total_words: Column) -> Column:
    words = F.split(text, f"(?<={NON_SPACE})(?={SPACE})")
    prefix = F.array_join(F.slice(words, 1, max_words.cast("int")), "")
    return F.when(max_words < total_words, prefix).otherwise(text)
