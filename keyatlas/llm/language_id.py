"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman, 1998).

Spark counts the character 4-grams of all labelled texts and derives the lower orders from them. Each language's
model is stored as a few sorted arrays. A text is assigned the language with the lowest cross-entropy (bits per
character), and is rejected if that exceeds the language's threshold. Models too large for a task stay unpruned in a
DataFrame: tasks hold precomputed scores for frequent n-grams and look up the rest with a join.

Text is lowercased, and each run of non-letters is collapsed to one space. An n-gram is packed into a 64-bit integer,
with 16 bits per character and the last character lowest, so that a mask gives its suffix and a shift its context.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyatlas.llm.arrays import (
    bounds_of,
    factorize,
    find_sorted,
    list_array,
    lists_to_matrix,
    mix64,
    row_sums,
)
from keyatlas.llm.batches import (
    configure_small_batches,
    slices,
    unused_name,
    sanitize_text,
    with_computed,
)
from keyatlas.llm.texts import TextBatch
from keyatlas.operators.frames import union_all
from keyatlas.operators.joins import join_lookup
from keyatlas.scratch import materialize

UNDETERMINED = "und"
ORDER = 4

_SYMBOL_BITS = 16
_SUFFIX_MASKS = [(1 << _SYMBOL_BITS * size) - 1 for size in range(ORDER + 1)]
_SPACE = ord(" ")
_ALL_SPACES = sum(_SPACE << _SYMBOL_BITS * position for position in range(ORDER))
# Code points beyond 16 bits are mapped onto the 2,048 surrogates, which never occur in valid text.
_FIRST_SURROGATE, _SURROGATES = 0xD800, 0x800
_MAX_BUFFERED_NGRAMS = 1_000_000
_STEPS_PER_BIT = 100
_MIN_BACKOFF = float(np.finfo(float).eps)
# Decimal sums do not depend on aggregation order, so ties between languages are preserved.
_EXACT_BITS_TYPE = "array<decimal(18, 15)>"
# Calibrate against the 10% of other-language texts with the lowest cross-entropy under each model.
_FOREIGN_QUANTILE = 0.1


@dataclass(frozen=True)
class HashTable:
    """Lookup table keyed by sorted hashes. The last value is the default for missing keys."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, default: float) -> Self:
        hashes = mix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], np.append(values[order], default))

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self.values[find_sorted(self.hashes, hashes)]


@dataclass(frozen=True)
class CharacterModel:
    """P(character | context) = discounted[n-gram] + backoff[context] * P(character | shorter context)."""

    discounted: HashTable
    backoff: HashTable

    @classmethod
    def of(cls, grams: np.ndarray, discounted: np.ndarray) -> Self:
        """Build a model, using each context's remaining probability mass as its backoff weight."""
        contexts, inverse = np.unique(
            grams >> np.uint64(_SYMBOL_BITS), return_inverse=True
        )
        backoff = np.maximum(1 - np.bincount(inverse, discounted), _MIN_BACKOFF)
        return cls(
            HashTable.of(grams, discounted, 0), HashTable.of(contexts, backoff, 1)
        )


def ngram_probabilities(
    models: Sequence[CharacterModel], grams: np.ndarray, order: int = ORDER
) -> np.ndarray:
    """Return P(last character | context) for each model and n-gram."""
    if order == 0:
        return np.full((len(models), len(grams)), 0.5**_SYMBOL_BITS)
    suffixes, inverse = factorize(grams & np.uint64(_SUFFIX_MASKS[order - 1]))
    result = ngram_probabilities(models, suffixes, order - 1).take(inverse, axis=1)
    hashes = mix64(grams)
    contexts = mix64(grams >> np.uint64(_SYMBOL_BITS))
    for model, row in zip(models, result, strict=True):
        row[:] = model.discounted[hashes] + model.backoff[contexts] * row
    return result


@dataclass(frozen=True)
class DistributedModels:
    """A DataFrame of all model ``weights``, plus precomputed scores (``bits``) for the sorted ``frequent`` n-grams.

    ``bits`` has one row per language. Its last column is a zero placeholder for all other n-grams.
    """

    languages: list[str]
    weights: DataFrame
    frequent: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, discount: float, max_task_entries: int) -> Self:
        languages = sorted(
            row["lang"] for row in table.select("lang").distinct().collect()
        )
        weights = materialize(_build_weight_table(table, discount))
        scores = _score_ngrams_by_join(
            _frequent_ngrams(table, max_task_entries // len(languages)),
            weights,
            languages,
        )
        scores = scores.toArrow().sort_by("gram")
        bits = np.zeros((len(languages), len(scores) + 1))
        bits[:, :-1] = lists_to_matrix(
            scores["bits"].combine_chunks(), len(languages)
        ).T
        return cls(languages, weights, scores["gram"].to_numpy(), bits)

    def measure(self, texts: DataFrame) -> DataFrame:
        """Replace the ``text`` column with its per-model cross-entropies (``entropies``) and its ``length``."""
        score_fn = partial(_score_frequent_ngrams, self.frequent, self.bits)
        scored = with_computed(
            texts,
            F.col("text"),
            score_fn,
            "totals array<double>, length long, rare array<long>",
        )
        scored = materialize(
            scored.drop("text").withColumn("id", F.monotonically_increasing_id())
        )

        rare_grams = scored.select("id", F.explode("rare").alias("gram"))
        bits = _score_ngrams_by_join(
            rare_grams.select("gram").distinct(), self.weights, self.languages
        )
        bits = materialize(
            bits.withColumn("bits", F.col("bits").cast(_EXACT_BITS_TYPE))
        )
        sums = F.array(
            *(
                F.sum(F.col("bits")[model]).cast("double")
                for model in range(len(self.languages))
            )
        )
        rare_totals = (
            join_lookup(rare_grams, bits, ["gram"], spread_by=["id"])
            .groupBy("id")
            .agg(sums.alias("rest"))
        )

        def compute_entropy(total: Column, model: Column) -> Column:
            return (total + F.zeroifnull(F.get("rest", model))) / F.greatest(
                "length", F.lit(1)
            )

        joined = scored.drop("rare").join(rare_totals.hint("merge"), "id", "left")
        return joined.withColumn(
            "entropies", F.transform("totals", compute_entropy)
        ).drop("id", "totals", "rest")


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and cross-entropy rejection thresholds, in sorted language order."""

    languages: list[str]
    models: list[CharacterModel] | DistributedModels
    thresholds: np.ndarray

    def decide(self, texts: pa.Array) -> dict[str, Sequence]:
        """Classify texts without Spark. For ``DistributedModels``, use ``identify_languages`` instead."""
        return _predict_languages(
            self.languages, self.thresholds, *cross_entropies(self.models, texts)
        )


def train_language_identifier(
    labelled: DataFrame,
    discount: float = 0.75,
    max_task_entries: int = 2_000_000,
    max_false_rejection: float = 0.001,
) -> LanguageIdentifier:
    """Train on all rows of ``labelled`` with a non-null ``lang`` and at least one letter in ``text``.

    Rows are not deduplicated and n-grams are not pruned. Each task holds at most ``max_task_entries`` model entries
    and looks up the rest with a join, which affects cost but not scores. ``max_false_rejection`` caps the fraction
    of a language's labelled texts that exceed its threshold.
    """
    labelled = labelled.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna()
    table = _kneser_ney_table(labelled, discount)
    if table.count() <= max_task_entries:
        languages, models = _collect_models(table)
    else:
        models = DistributedModels.of(table, discount, max_task_entries)
        languages = models.languages
    return LanguageIdentifier(
        languages,
        models,
        _calibrate_thresholds(labelled, languages, models, max_false_rejection),
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add or replace the columns ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``.

    Rejected texts still get the closest language, with ties broken by sort order. The score, from 0 to 1, is the
    confidence in that language relative to the others and to an unknown language at the threshold. Null texts and
    texts without letters are rejected as ``und`` with score 0, as are all texts if no language was trained.
    Every row is kept and classified independently on its full text.
    """
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    if not isinstance(identifier.models, DistributedModels):
        return with_computed(
            documents, sanitize_text(text_col), identifier.decide, schema
        )
    scored = identifier.models.measure(
        documents.select(
            sanitize_text(text_col).alias("text"), F.struct("*").alias("row")
        )
    )
    temp_col = unused_name(documents, "_measures")
    scored = scored.select("row.*", F.struct("entropies", "length").alias(temp_col))
    predict = partial(
        _predict_from_measures, identifier.languages, identifier.thresholds
    )
    return with_computed(scored, F.col(temp_col), predict, schema).drop(temp_col)


def cross_entropies(
    models: Sequence[CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cross-entropy (bits per character) under each model, and its normalized length."""
    grams, bounds = character_ngrams(texts)
    unique_grams, inverse = factorize(grams)
    lengths = np.diff(bounds)
    totals = np.empty((len(texts), len(models)))
    for model, bits in enumerate(-np.log2(ngram_probabilities(models, unique_grams))):
        totals[:, model] = row_sums(bits.take(inverse), bounds, np.float64)
    return totals / np.maximum(lengths, 1)[:, None], lengths


def character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character, and per-text bounds. Texts without letters have no n-grams."""
    code_points = np.frombuffer(
        str(TextBatch.of(texts).data, "utf-8").encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    bounds = bounds_of(pc.utf8_length(texts).to_numpy() + 1)
    alphabet = np.flatnonzero(np.bincount(code_points))
    symbol_lookup = np.zeros(alphabet[-1] + 1, np.uint16)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    symbol_lookup[alphabet] = [
        _encode_character(chr(code_point)) for code_point in alphabet
    ]
    is_letter[alphabet] = [chr(code_point).isalpha() for code_point in alphabet]

    symbols = symbol_lookup.take(code_points)
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] != _SPACE
    keep_mask &= np.repeat(
        np.logical_or.reduceat(is_letter.take(code_points), bounds[:-1]),
        np.diff(bounds),
    )
    bounds = bounds_of(row_sums(keep_mask, bounds))

    padded = np.concatenate(
        [np.full(ORDER - 1, _SPACE, np.uint16), symbols[keep_mask]]
    ).astype(">u2")
    grams = np.ndarray(bounds[-1], ">u8", padded, strides=(2,)).astype(np.uint64)
    for size in range(1, ORDER):
        prefix_ends = bounds[:-1][np.diff(bounds) >= size] + size - 1
        mask = _SUFFIX_MASKS[size]
        grams[prefix_ends] = grams[prefix_ends] & np.uint64(mask) | np.uint64(
            _ALL_SPACES & ~mask
        )
    return grams, bounds


def _predict_languages(
    languages: list[str],
    thresholds: np.ndarray,
    entropies: np.ndarray,
    lengths: np.ndarray,
) -> dict[str, Sequence]:
    is_scorable = (lengths > 0) & bool(languages)
    entropies = np.column_stack([entropies, np.where(is_scorable, np.inf, -1)])
    best = entropies.argmin(axis=1)
    min_entropy = entropies.min(axis=1)
    entropies[:, -1] = row_thresholds = np.append(thresholds, 0)[best]
    # Adjacent characters are highly correlated, so scale the evidence by the square root of the length.
    log_odds = (min_entropy[:, None] - entropies) * np.sqrt(lengths)[:, None]
    return {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(best),
        "score": np.where(
            is_scorable, np.exp2(-np.logaddexp2.reduce(log_odds, axis=1)), 0
        ),
        "cross_entropy": pa.array(min_entropy, mask=~is_scorable),
        "rejected": ~is_scorable | (min_entropy > row_thresholds),
    }


def _predict_from_measures(
    languages: list[str], thresholds: np.ndarray, measures: pa.Array
) -> dict[str, Sequence]:
    entropies, lengths = measures.flatten()
    return _predict_languages(
        languages,
        thresholds,
        lists_to_matrix(entropies, len(languages)),
        lengths.to_numpy(),
    )


def _encode_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point >> _SYMBOL_BITS == 0
        else _FIRST_SURROGATE + code_point % _SURROGATES
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per slice, merging and flushing the partial counts whenever the buffer exceeds its limit."""
    buffers: dict[str, list[pa.Array]] = defaultdict(list)

    def flush() -> Iterator[pa.RecordBatch]:
        while buffers:
            language, parts = buffers.popitem()
            grams, counts = (
                part.to_numpy() for part in pa.concat_arrays(parts).flatten()
            )
            grams, inverse = factorize(grams)
            counts = np.bincount(inverse, counts).astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(grams)),
                    "gram": grams,
                    "count": counts,
                }
            )

    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            buffers[language] += (
                pc.value_counts(character_ngrams(part)[0].view(np.int64))
                for part in slices(texts)
            )
        if (
            sum(len(part) for parts in buffers.values() for part in parts)
            > _MAX_BUFFERED_NGRAMS
        ):
            yield from flush()
    yield from flush()


def _kneser_ney_table(labelled: DataFrame, discount: float) -> DataFrame:
    """Compute the ``order``, ``count`` and ``discounted`` probability for each ``lang`` and ``gram``.

    Lower-order n-grams use continuation counts: the number of distinct preceding characters.
    """
    partial_counts = configure_small_batches(labelled).mapInArrow(
        _count_ngrams, "lang string, gram long, count long"
    )
    counts_by_order = {
        ORDER: materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
    }
    for order in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(_SUFFIX_MASKS[order]).alias("gram")
        counts_by_order[order] = (
            counts_by_order[order + 1].groupBy("lang", suffix).count()
        )
    grams = union_all(
        counts.withColumn("order", F.lit(order))
        for order, counts in counts_by_order.items()
    )

    # Window partitions are bounded: a context has at most one row for each of the 65,536 symbols.
    context_total = F.sum("count").over(
        Window.partitionBy("lang", F.shiftrightunsigned("gram", _SYMBOL_BITS))
    )
    return materialize(
        grams.withColumn("discounted", (F.col("count") - discount) / context_total)
    )


def _collect_models(table: DataFrame) -> tuple[list[str], list[CharacterModel]]:
    collected = table.select("lang", "gram", "discounted").toArrow().sort_by("gram")
    languages = sorted(pc.unique(collected["lang"]).to_pylist())
    parts = (collected.filter(pc.field("lang") == language) for language in languages)
    models = [
        CharacterModel.of(
            p["gram"].to_numpy().view(np.uint64), p["discounted"].to_numpy()
        )
        for p in parts
    ]
    return languages, models


def _build_weight_table(table: DataFrame, discount: float) -> DataFrame:
    """Map each ``key`` to per-language ``weights``: backoff if ``is_context``, otherwise discounted probability."""
    contexts = table.groupBy(
        "lang", F.shiftrightunsigned("gram", _SYMBOL_BITS).alias("key")
    )
    backoff = contexts.agg(
        F.greatest(discount * F.count("*") / F.sum("count"), F.lit(_MIN_BACKOFF)).alias(
            "weight"
        )
    )
    grams = table.select(
        "lang", F.col("gram").alias("key"), F.col("discounted").alias("weight")
    )
    weights = grams.withColumn("is_context", F.lit(False)).unionByName(
        backoff.withColumn("is_context", F.lit(True))
    )
    by_language = F.map_from_entries(F.collect_list(F.struct("lang", "weight")))
    return weights.groupBy("key", "is_context").agg(by_language.alias("weights"))


def _frequent_ngrams(table: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent n-grams to shrink the join. A histogram avoids a global sort."""
    bucket = F.floor(F.log(F.sum("count")) * 10).alias("step")
    bucketed = table.filter(F.col("order") == ORDER).groupBy("gram").agg(bucket)
    buckets, counts = zip(
        *sorted(bucketed.groupBy("step").count().collect(), reverse=True), strict=True
    )
    top_buckets = buckets[: np.searchsorted(np.cumsum(counts), limit, side="right")]
    return bucketed.filter(F.col("step").isin(list(top_buckets))).select("gram")


def _score_ngrams_by_join(
    grams: DataFrame, weights: DataFrame, languages: list[str]
) -> DataFrame:
    """Compute per-language ``bits`` for each distinct ``gram``, using the ``ngram_probabilities`` formula in a join."""
    suffixes = [
        *(F.col("gram").bitwiseAND(mask) for mask in _SUFFIX_MASKS[1:ORDER]),
        F.col("gram"),
    ]
    keys = F.array(
        *suffixes, *(F.shiftrightunsigned(suffix, _SYMBOL_BITS) for suffix in suffixes)
    )
    lookup_keys = grams.select("gram", F.posexplode(keys).alias("slot", "key"))
    lookup_keys = lookup_keys.withColumn("is_context", F.col("slot") >= ORDER)
    # Every n-gram matches at least the empty context, so the join drops none.
    joined = join_lookup(
        lookup_keys, weights, ["key", "is_context"], spread_by=["gram"]
    )
    slots = joined.groupBy("gram").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "weights"))).alias("slots")
    )

    def compute_bits(language: Column) -> Column:
        probability = F.lit(0.5**_SYMBOL_BITS)
        for slot in range(ORDER):
            discounted, backoff = (
                F.col("slots")[index][language] for index in (slot, slot + ORDER)
            )
            probability = (
                F.coalesce(discounted, F.lit(0.0))
                + F.coalesce(backoff, F.lit(1.0)) * probability
            )
        return -F.log2(probability)

    return slots.select(
        "gram", F.transform(F.lit(languages), compute_bits).alias("bits")
    )


def _score_frequent_ngrams(
    frequent: np.ndarray, bits: np.ndarray, texts: pa.Array
) -> dict[str, Sequence]:
    """Return each text's total bits per model over ``frequent`` n-grams, its length, and its remaining n-grams."""
    grams, bounds = character_ngrams(texts)
    unique_grams, indices = factorize(grams.view(np.int64))
    indices = find_sorted(frequent, unique_grams).take(indices)
    totals = np.column_stack(
        [row_sums(row.take(indices), bounds, np.float64) for row in bits]
    )
    is_rare = indices == len(frequent)
    return {
        "totals": list_array(totals.ravel(), np.arange(len(texts) + 1) * len(bits)),
        "length": np.diff(bounds),
        "rare": list_array(
            grams[is_rare].view(np.int64), bounds_of(row_sums(is_rare, bounds))
        ),
    }


def _entropy_lists(
    models: Sequence[CharacterModel], texts: pa.Array
) -> dict[str, pa.Array]:
    entropies, lengths = cross_entropies(models, texts)
    return {
        "entropies": list_array(
            entropies[lengths > 0].ravel(), bounds_of((lengths > 0) * len(models))
        )
    }


def _calibrate_thresholds(
    labelled: DataFrame,
    languages: list[str],
    models: list[CharacterModel] | DistributedModels,
    max_false_rejection: float,
) -> np.ndarray:
    """Set each threshold midway between in-language and foreign cross-entropy, or higher to cap false rejections."""
    if not languages:
        return np.empty(0)
    if isinstance(models, DistributedModels):
        scored = models.measure(labelled).filter(F.col("length") > 0)
    else:
        scored = with_computed(
            labelled,
            F.col("text"),
            partial(_entropy_lists, models),
            "entropies array<double>",
        )
    histogram = (
        scored.select("lang", F.posexplode("entropies").alias("model", "bits"))
        .groupBy(
            "model",
            (F.col("lang") == F.lit(languages)[F.col("model")]).alias("own"),
            (F.ceil(F.col("bits") * _STEPS_PER_BIT) / _STEPS_PER_BIT).alias("bits"),
        )
        .count()
        .toArrow()
    )

    def compute_quantile(model: int, in_language: bool, q: float) -> float | None:
        bins = histogram.filter(
            (pc.field("model") == model) & (pc.field("own") == in_language)
        )
        if not len(bins):
            return None
        return np.quantile(
            bins["bits"].to_numpy(),
            q,
            weights=bins["count"].to_numpy(),
            method="inverted_cdf",
        )

    def compute_threshold(model: int) -> float:
        median_entropy = compute_quantile(model, True, 0.5)
        foreign_entropy = (
            compute_quantile(model, False, _FOREIGN_QUANTILE) or _SYMBOL_BITS
        )
        return max(
            (median_entropy + foreign_entropy) / 2,
            compute_quantile(model, True, 1 - max_false_rejection),
        )

    return np.array([compute_threshold(model) for model in range(len(languages))])
