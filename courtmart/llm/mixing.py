"""Mix sources according to target weights, using only DataFrame functions.

Each source gets a word budget, which is filled with full epochs first. The remainder is sampled
without replacement as in Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir"
(2006): documents are sorted by an exponential key divided by their quality weight, and selected
until their cumulative size reaches the budget. There is no limit on the number or size of sources.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtmart.llm.corpus import (
    DOCUMENTS,
    DOCUMENT_KEY,
    LABELS,
    exponential_draw,
    document_key_columns,
)
from courtmart.operators.joins import broadcast_if_small, lookup_join
from courtmart.operators.scans import add_exclusive_prefix_sum
from courtmart.sources.inputs import read_inputs, spread
from courtmart.storage import write_scratch_table

SOURCE_WEIGHTS = (5, 2, 1)
GOOD_WEIGHT = 2.0
BAD_WEIGHT = 0.1
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float] = SOURCE_WEIGHTS,
    quality: DataFrame | None = None,
    total_epochs: float = 1.5,
    max_epochs: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``weights`` maps sources to weights, and unlisted sources are excluded. A sequence is instead
    assigned round-robin to the sources in code point order, nulls last. A total budget of
    ``total_epochs`` times the corpus size is split by weight. Each source is capped at
    ``max_epochs`` times its own size, and the excess is redistributed to the other sources.
    ``quality`` provides a ``weight`` per ``doc_id``. Missing or null weights default to 1, duplicate
    ids use the minimum, and documents with a weight of 0 or less are sampled last.

    Documents are never split, so a source misses its target by at most half a document. Returns
    ``DOCUMENT_KEY``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``. Rows
    with the same id, text and source are grouped into one, with their count in ``rows``. Null is
    treated as its own source, null or blank texts have size 0 and no copies, and sampling key ties
    go to the smaller id. Extra columns are ignored, and empty input returns an empty result.
    """
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN)
    ).cast("long")
    unique_docs = write_scratch_table(
        spread(docs.select("doc_id", "text", "source"))
        .groupBy(*document_key_columns(), "source", word_count.alias("size"))
        .agg(F.count("*").alias("rows"))
        .withColumn("words", F.col("size") * F.col("rows"))
    )
    sources = write_scratch_table(
        unique_docs.groupBy("source").agg(F.sum("words").alias("source_size"))
    )
    targets = _compute_source_targets(
        _assign_source_weights(sources, weights), total_epochs, max_epochs
    )

    keyed_docs = _with_sampling_keys(unique_docs, quality, seed)
    with_offsets = add_exclusive_prefix_sum(
        keyed_docs, F.col("words"), ["source"], ["key", *DOCUMENT_KEY], "ahead"
    )
    full_epochs = F.floor(F.try_divide("target", "source_size"))
    remaining_budget = F.col("target") - full_epochs * F.col("source_size")
    is_sampled = F.col("ahead") + F.col("words") / 2 < remaining_budget
    copies = (
        F.when(F.col("size") > 0, full_epochs + is_sampled.cast("long"))
        .otherwise(0)
        .cast("int")
    )
    return lookup_join(with_offsets, targets, ["source"], nulls_match=True).select(
        *DOCUMENT_KEY,
        "source",
        "rows",
        "size",
        "source_size",
        "target",
        copies.alias("copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its ``copies`` from ``plan_mix``, keeping all columns."""
    source_hash = F.xxhash64("source").alias("source")
    copy_counts = write_scratch_table(
        plan.filter(F.col("copies") > 0).select(*DOCUMENT_KEY, source_hash, "copies")
    )
    keyed_docs = docs.select(
        *document_key_columns(), source_hash, F.struct("*").alias("document")
    )
    selected = lookup_join(
        keyed_docs,
        broadcast_if_small(copy_counts),
        [*DOCUMENT_KEY, "source"],
        nulls_match=True,
    )
    return selected.withColumn("copy", _explode_sequence("copies")).select("document.*")


def compute_quality_weights(labels: DataFrame) -> DataFrame:
    """Return sampling weights that upweight good documents and downweight bad or toxic ones."""
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    weight = F.when(is_bad, BAD_WEIGHT).when(F.col("quality") == 1, GOOD_WEIGHT)
    return labels.select("doc_id", weight.alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count ``taken`` from each document for a mix 1.5 times the corpus size."""
    docs, labels = read_inputs(spark, data_dir, DOCUMENTS, LABELS)
    plan = plan_mix(docs, quality=compute_quality_weights(labels)).withColumn(
        "row", _explode_sequence("rows")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _explode_sequence(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(1), count_col))


def _assign_source_weights(
    sources: DataFrame, weights: Sequence[float] | Mapping[str | None, float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    with_null_flag = sources.withColumn("unnamed", F.isnull("source"))
    ranked = add_exclusive_prefix_sum(
        with_null_flag, F.lit(1), [], ["unnamed", "source"], "place"
    )
    weight = F.get(
        F.lit(list(map(float, weights))), (F.col("place") % len(weights)).cast("int")
    )
    return write_scratch_table(ranked.select(*sources.columns, weight.alias("weight")))


def _compute_source_targets(
    sources: DataFrame, total_epochs: float, max_epochs: int
) -> DataFrame:
    """Allocate word budgets by water-filling: equal words per unit weight, up to each source's cap.

    Sources saturate in order of cap / weight. Assuming that exactly the first k are capped never
    overestimates the water level and is exact for some k, so the maximum over all k is used.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    total_words, total_weight = (
        sources.agg(F.sum("source_size"), F.sum(weight)).fillna(0).first()
    )
    active_sources = sources.filter(weight > 0).withColumn("full_at", cap / weight)
    active_sources = add_exclusive_prefix_sum(
        active_sources, cap, [], ["full_at", "source"], "capped_words"
    )
    active_sources = add_exclusive_prefix_sum(
        active_sources, weight, [], ["full_at", "source"], "capped_weight"
    )
    remaining_words = total_epochs * total_words - F.col("capped_words")
    remaining_weight = total_weight - F.col("capped_weight")
    water_level = (
        active_sources.agg(
            F.max(F.try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    return sources.select(
        "source", "source_size", F.least(cap, weight * water_level).alias("target")
    )


def _with_sampling_keys(
    docs: DataFrame, quality: DataFrame | None, seed: int
) -> DataFrame:
    if quality is None:
        return docs.withColumn("key", exponential_draw(seed))
    quality_by_id = quality.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    weighted_docs = lookup_join(
        docs, quality_by_id.agg(F.min("weight").alias("weight")), ["doc_id"], "left"
    )
    weight = F.coalesce(F.nanvl("weight", F.lit(None)), F.lit(1.0))
    sampling_key = F.when(weight > 0, exponential_draw(seed) / weight).otherwise(
        float("inf")
    )
    return weighted_docs.select(*docs.columns, sampling_key.alias("key"))
