"""Mix sources to target weights using weighted sampling without replacement.

Each source gets a word budget and is first repeated for as many full epochs as fit. The remainder
is filled by Efraimidis-Spirakis (2006) sampling: each document's key is an exponential variate
divided by its quality weight, and documents are selected in key order.

Only keys and sizes are sorted. That yields one cutoff key per source, so texts are never sorted
and a source may be of any size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    struct,
    try_divide,
    when,
)

from epitally.llm.expressions import index_range
from epitally.llm.frames import WORD, prepare_skew_join, deterministic_uniform
from epitally.operators.ordered import (
    running_sum,
    sort_into_chunks,
    with_running_aggregates,
)

PLAN_COLUMNS = ("size", "source_size", "target", "copies", "taken")
MIN_QUALITY = 1e-6


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("long")


def prose_quality(text: Column | str = "text") -> Column:
    """Return a quality weight that decreases from 1 as markup and filler symbol density grows."""
    symbol_runs = regexp_count(text, lit(r"[#$%&*<>@^_{|}~]+"))
    return 1 / (1 + 100.0 * symbol_runs / (octet_length(text) + 1))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    sources = sort_into_chunks(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    ranked = with_running_aggregates(sources, [], rank=running_sum(lit(1)))
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source", weights[(col("rank") - 1) % len(cycle)].alias("weight")
    )


@dataclass(frozen=True, eq=False)
class Mixture:
    """Configuration for mixing documents (`doc_id`, `source`, ...).

    A budget of `total_share` times the corpus size is split by `weights` (`source`, `weight`). Each
    target is capped at `max_epochs` times the source size, with the excess redistributed by weight.
    Documents are never split, so a source misses its target by at most half a document. By default
    a document's `size` is the word count of its `text`, and `quality` is uniform.

    A null source forms its own group. Sources without a positive weight get no budget, and
    duplicate weight rows are summed. A null or negative size is treated as 0. A quality that is
    null, NaN or below `MIN_QUALITY` is set to `MIN_QUALITY`. Rows with the same id, including null,
    share a random value, and rows with equal keys are selected together. Empty input produces
    empty output.
    """

    weights: DataFrame
    size: Column | None = None
    quality: Column | None = None
    total_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Add `size`, `source_size`, the source's `target`, `copies` and `taken` to every row.

        `taken` is `size * copies`. Existing columns with these names are replaced; others are kept.
        """
        passthrough_cols = (
            col("row")[name].alias(name) for name in docs.drop(*PLAN_COLUMNS).columns
        )
        return self._planned(docs).select(*passthrough_cols, *PLAN_COLUMNS)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, repeating each row `copies` times and preserving all columns."""
        copies = explode(index_range(col("copies")))
        return self._planned(docs).withColumn("copy", copies).select("row.*")

    def _planned(self, docs: DataFrame) -> DataFrame:
        size = word_count() if self.size is None else self.size
        quality = lit(1.0) if self.quality is None else self.quality.cast("double")
        quality = greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY))
        keyed_docs = docs.select(
            struct("*").alias("row"),
            _source_key(),
            greatest(size.cast("long"), lit(0)).alias("size"),
            (-log(deterministic_uniform(lit(self.seed), "doc_id")) / quality).alias(
                "key"
            ),
        )

        size_by_key = keyed_docs.groupBy("origin", "key").agg(
            F.sum("size").alias("size")
        )
        sorted_keys = sort_into_chunks(size_by_key, ["origin.source", "key"])
        targets = _compute_source_targets(
            sorted_keys, self.weights, self.total_share, self.max_epochs
        )
        targets = prepare_skew_join(targets, "mix-targets")
        cutoffs = prepare_skew_join(
            _compute_cutoffs(sorted_keys, targets), "mix-sources"
        )

        is_sampled = coalesce(col("key") <= col("last_key"), lit(False))
        copies = col("epochs") + is_sampled.cast("int")
        output_size = copies * col("size")
        return keyed_docs.join(cutoffs, "origin").withColumns(
            {"copies": copies, "taken": output_size}
        )


def _source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return struct(col("source").alias("source")).alias("origin")


def _compute_source_targets(
    sorted_keys: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target`, split into full `epochs` and a `remainder`.

    Uses water-filling: all uncapped sources end up at the same level of words per unit weight.
    Sources reach their caps in order of cap / weight. Capping each prefix of that order gives a
    candidate level, and the highest candidate is the solution.
    """
    weight = col("weight")
    size = col("source_size")
    valid_weights = weights.select(_source_key(), weight.cast("double")).filter(
        (weight > 0) & ~isnan(weight)
    )
    sources = (
        sorted_keys.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights.groupBy("origin").agg(F.sum(weight).alias("weight")),
            "origin",
            "left",
        )
    )
    cap = size * max_epochs
    sources = sort_into_chunks(sources, [(cap / weight).asc_nulls_last(), "origin"])
    total_size, total_weight = sources.agg(F.sum(size), F.sum(weight)).first()

    running_totals = with_running_aggregates(
        sources,
        [],
        spent=running_sum(cap).before_row(),
        spent_weight=running_sum(weight).before_row(),
    ).fillna(0, ["spent", "spent_weight"])
    remaining_budget = (total_size or 0) * total_share - col("spent")
    candidate_levels = try_divide(
        remaining_budget, (total_weight or 0.0) - col("spent_weight")
    )
    level = (
        running_totals.filter(weight.isNotNull())
        .agg(F.max(candidate_levels))
        .first()[0]
        or 0.0
    )

    target = least(cap.cast("double"), level * coalesce(weight, lit(0.0)))
    epochs = coalesce(floor(try_divide(target, size)), lit(0))
    return sources.select(
        "origin",
        "source_size",
        target.alias("target"),
        epochs.cast("int").alias("epochs"),
        (target - epochs * size).alias("remainder"),
    )


def _compute_cutoffs(sorted_keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `last_key`, the largest key whose document brings its source closer to the target."""
    running_totals = with_running_aggregates(
        sorted_keys, ["origin"], so_far=running_sum("size")
    ).join(targets, "origin")
    is_sampled = col("so_far") - col("size") / 2 < col("remainder")
    return running_totals.groupBy(*targets.columns).agg(
        F.max(when(is_sampled, col("key"))).alias("last_key")
    )
