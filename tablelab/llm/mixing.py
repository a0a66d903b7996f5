"""Mix sources to target weights using hash-based sampling, without sorting or shuffling any text.

Each document gets a deterministic hash value, its ``draw``. A source's target is split into full passes
(epochs) and a remainder, which is filled by the documents whose hash is below a threshold. The threshold
comes from a histogram of word counts by hash, refining only the bucket that contains it. All budgets
use the same hashes, so the mix for a smaller budget is a subset of the mix for a larger one.
Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.llm.frames import lookup_join, unique_column_name
from tablelab.llm.text import WORD, count_matches
from tablelab.operators.relational import broadcast_if_small
from tablelab.workspace import checkpoint

_DRAW_BITS = 60
_BUCKET_BITS = 10


@dataclass(frozen=True)
class SourceMix:
    """Sample documents so that their sources match the given weights.

    ``weights`` has the columns ``source`` and ``weight``. Sources without a positive weight are excluded,
    and the weights of duplicate entries are summed. Each target is capped at ``max_passes`` times
    its source's size; the excess is redistributed by weight among the other sources.

    Null is treated as a regular source. Null or empty texts have size 0, and long texts are never
    truncated. Rows with the same id and text have the same hash, so they are sampled together.
    Null ids are allowed. Empty input gives an empty result.
    """

    weights: DataFrame
    max_passes: int = 3
    seed: int = 42
    source: str = "source"
    text: str = "text"
    doc_id: str = "doc_id"

    def assign(self, docs: DataFrame, budgets: Sequence[float] = (1.0,)) -> DataFrame:
        """Add the word counts ``size`` and ``source_size``, and the arrays ``targets`` and ``copies``.

        The arrays have one element per budget, where a budget is a fraction of all words in ``docs``. A source
        deviates from its target by at most half of one document, or of one set of duplicate rows, and ties
        round down. Existing columns with these four names are overwritten.
        """
        plan_col = unique_column_name(docs, "plan")
        plan = F.col(plan_col)
        budget_indices = range(len(budgets))
        new_columns = {
            "size": count_matches(self.text, WORD),
            "source_size": plan.source_size,
            "targets": F.array(*(plan[f"target_{index}"] for index in budget_indices)),
            "copies": F.array(*(self._copies(plan, index) for index in budget_indices)),
        }
        return (
            self._with_plan(docs, budgets, plan_col)
            .withColumns(new_columns)
            .drop(plan_col)
        )

    def take(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the mixed dataset, with each row repeated as often as it is sampled and its columns unchanged."""
        plan_col = unique_column_name(docs, "plan")
        exploded_copies = F.explode(
            F.array_repeat(F.lit(0), self._copies(F.col(plan_col), 0))
        )
        return (
            self._with_plan(docs, [budget], plan_col)
            .withColumn(plan_col, exploded_copies)
            .drop(plan_col)
        )

    def _draw(self) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), self.doc_id, self.text), 64 - _DRAW_BITS
        )

    def _copies(self, plan: Column, budget_index: int) -> Column:
        return (
            plan[f"passes_{budget_index}"]
            + (self._draw() < plan[f"threshold_{budget_index}"]).cast("int")
        ).cast("int")

    def _with_plan(
        self, docs: DataFrame, budgets: Sequence[float], plan_col: str
    ) -> DataFrame:
        """Add the struct column ``plan_col`` with the size, targets, passes and thresholds of each row's source."""
        if not budgets or min(budgets) < 0:
            raise ValueError("Give at least one budget, and none below 0.")
        join_key = _source_key(self.source)
        doc_sizes = docs.select(
            join_key, self._draw(), count_matches(self.text, WORD)
        ).toDF("source", "draw", "size")
        doc_sizes = checkpoint(doc_sizes)
        targets = self._goals(doc_sizes, budgets)
        thresholds = targets.join(
            _compute_sampling_thresholds(doc_sizes, targets),
            ["source", "budget"],
            "left",
        ).fillna(0, "threshold")
        pivot_aggs = (
            F.max(F.when(F.col("budget") == index, F.col(field))).alias(
                f"{field}_{index}"
            )
            for index in range(len(budgets))
            for field in ("target", "passes", "threshold")
        )
        plans = checkpoint(thresholds.groupBy("source", "source_size").agg(*pivot_aggs))
        return lookup_join(docs, plans, {"source": join_key}, self.doc_id, plan_col)

    def _goals(self, doc_sizes: DataFrame, budgets: Sequence[float]) -> DataFrame:
        """Compute the ``target`` word count per source and budget index, as full ``passes`` and a remainder, ``rest``."""
        valid_weights = self.weights.filter((F.col("weight") > 0) & ~F.isnan("weight"))
        weights = valid_weights.groupBy(_source_key("source").alias("source")).agg(
            F.sum("weight").alias("weight")
        )
        sources = (
            doc_sizes.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .join(weights, "source", "left")
        )
        weight_and_cap = {
            "weight": F.zeroifnull("weight").cast("double"),
            "most": F.col("source_size") * self.max_passes,
        }
        sources = checkpoint(sources.withColumns(weight_and_cap))
        target_exprs = [
            F.least("most", F.col("weight") * rate)
            for rate in _words_per_weight(sources, budgets)
        ]
        targets = sources.select(
            "source",
            "source_size",
            F.posexplode(F.array(*target_exprs)).alias("budget", "target"),
        )
        target_words = F.round("target").cast("long")
        source_size = F.greatest("source_size", F.lit(1))
        return targets.withColumns(
            {
                "passes": F.call_function("div", target_words, source_size),
                "rest": target_words % source_size,
            }
        )


def _source_key(source_col: str) -> Column:
    """Encode the source as a non-null string join key, so that equi-joins also match the null source."""
    return F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))


def _words_per_weight(sources: DataFrame, budgets: Sequence[float]) -> list[float]:
    """Compute the words per unit of weight for each budget, redistributing the excess of capped sources."""
    rates = [0.0] * len(budgets)
    while True:
        rate_exprs = []
        for budget, rate in zip(budgets, rates):
            is_capped = F.col("most") <= F.col("weight") * rate
            remaining = F.sum("source_size") * float(budget) - F.sum(
                F.when(is_capped, F.col("most")).otherwise(0)
            )
            rate_exprs.append(
                F.greatest(
                    remaining / F.sum(F.when(~is_capped, F.nullifzero("weight"))),
                    F.lit(rate),
                )
            )
        new_rates = list(sources.agg(*rate_exprs).first())
        if all(new <= old * (1 + 1e-12) for new, old in zip(new_rates, rates)):
            return rates
        rates = new_rates


def _compute_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source and budget with a nonzero ``rest``, find the hash threshold that samples closest to that many words."""
    pending = targets.filter("rest > 0").select(
        "source", "budget", "rest", F.lit(0).cast("long").alias("prefix")
    )
    resolved = []
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        buckets = pending.join(_histogram(doc_sizes, shift), ["source", "prefix"])
        buckets = buckets.withColumn("rest", F.col("rest") - F.col("words_before"))
        boundary = checkpoint(buckets.filter("rest >= 0 AND rest < words"))
        # A bucket with a single hash value cannot be split, so include it if more than half of its words are needed.
        threshold = F.col("lowest") + (2 * F.col("rest") > F.col("words")).cast("long")
        resolved.append(
            boundary.filter("lowest = highest").select(
                "source", "budget", threshold.alias("threshold")
            )
        )
        pending = boundary.filter("lowest < highest").selectExpr(
            "source", "budget", "rest", "bucket AS prefix"
        )
        if pending.isEmpty():
            break
        pending_keys = broadcast_if_small(pending.select("source", "prefix"))
        doc_sizes = checkpoint(
            doc_sizes.withColumn("prefix", F.shiftright("draw", shift)).join(
                pending_keys, pending_keys.columns, "semi"
            )
        )
    return reduce(DataFrame.union, resolved)


def _histogram(doc_sizes: DataFrame, shift: int) -> DataFrame:
    """Count words per source and hash bucket, with a running total over earlier buckets with the same ``prefix``."""
    buckets = doc_sizes.groupBy(
        "source", F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    running_total = F.sum("words").over(
        Window.partitionBy("source", "prefix").orderBy("bucket")
    )
    buckets = buckets.withColumn("prefix", F.shiftright("bucket", _BUCKET_BITS))
    return buckets.withColumn("words_before", running_total - F.col("words"))
