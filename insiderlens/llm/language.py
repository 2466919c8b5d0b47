"""Language identification using character n-gram models with interpolated Kneser-Ney smoothing.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Text is normalised to lowercase letters, with one space after each word.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_min,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from insiderlens.llm.arrays import (
    from_binary_array,
    matrix_to_list_array,
    list_sums,
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
)
from insiderlens.llm.tasks import map_column, map_chunks, to_valid_utf8
from insiderlens.operators.joins import join_salted
from insiderlens.scratch import Materializer, scratch_tables

UNDETERMINED = "und"

# Unigram probabilities back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16

_SPACE = ord(" ")
_WINDOW_CHARS = 1 << 20
_CALIBRATE_EVERY = 5
_MIN_HEADROOM_BITS = 0.5

# Odds that a document is in a language when its cross-entropy equals that language's median.
_MEDIAN_ODDS = 99.0


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for fitting the language models.

    Training uses a sample of whole, deduplicated texts. To bound model size, `max_chars` is split
    equally across languages, each exceeding its budget by at most one text. Every fifth text is
    held out to calibrate the rejection thresholds, which reject at most a `false_rejects` fraction
    of the held-out texts.
    """

    order: int = 4
    max_chars: int = 8_000_000
    false_rejects: float = 0.001


class CharModel(NamedTuple):
    """Character model for one language, stored as sorted n-gram and context hashes with weights.

    P(character | context) is the n-gram's discounted probability (`shares`), plus the context's
    backoff weight (`backoffs`) times the probability under the next shorter context.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    def bits(self, grams: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return the log loss in bits for each row of hashes, with columns in ascending n-gram order."""
        discounted_probs = _lookup_sorted(self.grams, self.shares, grams, 0.0)
        backoffs = _lookup_sorted(self.contexts, self.backoffs, contexts, 1.0)
        probability = 1 / ALPHABET_SIZE
        for discounted_prob, backoff in zip(discounted_probs.T, backoffs.T):
            probability = discounted_prob + backoff * probability
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageModels:
    """Fitted models, with each language's median (`typical`) and maximum accepted cross-entropy."""

    order: int
    languages: Sequence[str]
    models: Sequence[CharModel]
    typical: Sequence[float]
    limits: Sequence[float]


class Ngrams:
    """The distinct highest-order n-grams in a batch of texts, and their occurrences.

    `grams` has one row per n-gram, holding the hashes of its suffixes from shortest to longest.
    `contexts` holds the hashes of the same suffixes without their last character. `occurrences`
    maps each character to its row index.
    """

    def __init__(
        self, code_points: np.ndarray, lengths: np.ndarray, order: int, context: int = 0
    ):
        """Extract n-grams, using the first `context` code points of each text as left context only."""
        starts = lengths_to_offsets(lengths)[:-1]
        self.lengths = lengths - context
        padded = np.insert(code_points, np.repeat(starts, order - 1), _SPACE).astype(
            np.uint64
        )
        padding = (order - 1) * np.arange(1, len(lengths) + 1)
        positions = concat_ranges(starts + padding + context, self.lengths)

        weights = mix_hashes(np.arange(1, order + 1, dtype=np.uint64))
        hashes = padded * weights[0]
        for lag in range(1, order):
            hashes[lag:] += padded[:-lag] * weights[lag]
        encoded = pa.array(hashes[positions]).dictionary_encode()
        self.occurrences = encoded.indices.to_numpy()

        gram_positions = np.empty(len(encoded.dictionary), np.int64)
        gram_positions[self.occurrences] = positions
        terms = padded[gram_positions[:, None] - np.arange(order)] * weights
        self.grams = np.cumsum(terms, axis=1).view(np.int64)
        self.contexts = self.grams - self.grams[:, :1]

    @classmethod
    def in_windows(cls, texts: pa.Array, order: int) -> Iterator[Self]:
        """Yield all n-grams. A very long text arrives in its own batch and is split into windows."""
        if len(texts) > 1 or texts.nbytes <= _WINDOW_CHARS:
            yield cls(*_extract_code_points(texts), order)
            return
        text, context = texts[0].as_py(), ""
        for start in range(0, len(text), _WINDOW_CHARS):
            # Append a sentinel letter so the window boundary is not treated as the end of a word.
            # The sentinel and its trailing space are removed below.
            has_more = start + _WINDOW_CHARS < len(text)
            window = context + text[start : start + _WINDOW_CHARS] + "a" * has_more
            code_points, lengths = _extract_code_points(pa.array([window]))
            code_points = code_points[: len(code_points) - 2 * has_more]
            yield cls(code_points, lengths - 2 * has_more, order, len(context))
            context = "".join(map(chr, code_points[-order:])).lstrip(" ")


def fit_language_models(
    labelled_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModels:
    """Fit one model per language label, ignoring rows with a null label or no letters."""
    texts_df = labelled_df.select(
        col(language_column).cast("string"), to_valid_utf8(text_column)
    )
    texts_df = texts_df.toDF("lang", "text").where(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )

    with scratch_tables(labelled_df.sparkSession) as materialize:
        sample_df = materialize(
            _sample_training_texts(texts_df, config.max_chars, materialize)
        )
        counts = _kneser_ney_counts(
            sample_df.where(~col("held_back")), config.order
        ).toArrow()
        languages = sorted(counts["lang"].unique().to_pylist())
        models = [
            _build_smoothed_model(counts.filter(pc.field("lang") == name))
            for name in languages
        ]
        entropies = _cross_entropies(
            labelled_df.sparkSession, "text", models, config.order
        )
        scored = sample_df.select(
            "lang", "held_back", entropies.alias("bits")
        ).toArrow()

    calibrations = [
        _calibrate_rejection_threshold(scored, *entry, config.false_rejects)
        for entry in enumerate(languages)
    ]
    medians, thresholds = [
        [calibration[i] for calibration in calibrations] for i in (0, 1)
    ]
    return LanguageModels(config.order, languages, models, medians, thresholds)


def identify_language(
    docs: DataFrame, language_models: LanguageModels, text_column: str = "text"
) -> DataFrame:
    """Classify each whole text independently, adding `lang_pred`, `score`, `cross_entropy` and `rejected`.

    `lang_pred` is the language with the lowest cross-entropy in bits per character, with ties broken
    by name. A text is `rejected` if its cross-entropy exceeds that language's threshold. `score` is
    0.99 at the language's median, 0.5 at the threshold, and approaches 0 beyond it.

    Texts that are null or contain no letters are labelled `und`, scored 0 and rejected, as are all
    texts if no models were fitted. Very long texts are processed in windows, which does not affect
    the result. Existing columns with the same names are overwritten. Empty input returns no rows.
    """
    entropies = _cross_entropies(
        docs.sparkSession, text_column, language_models.models, language_models.order
    )
    min_entropy = array_min("cross_entropy")
    best_index = array_position(col("cross_entropy"), min_entropy).cast("int") - 1

    def lookup_best(values: Sequence, data_type: str) -> Column:
        return get(array(*map(lit, values)).cast(f"array<{data_type}>"), best_index)

    threshold = lookup_best(language_models.limits, "double")
    median = lookup_best(language_models.typical, "double")
    odds_against = F.pow(_MEDIAN_ODDS, (min_entropy - threshold) / (threshold - median))
    return docs.withColumn("cross_entropy", entropies).withColumns(
        {
            "lang_pred": coalesce(
                lookup_best(language_models.languages, "string"), lit(UNDETERMINED)
            ),
            "score": coalesce(1 / (1 + odds_against), lit(0.0)),
            "rejected": coalesce(min_entropy > threshold, lit(True)),
            "cross_entropy": min_entropy,
        }
    )


def _extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, normalised code points and the number of code points per text."""
    space_terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    decoded = from_binary_array(space_terminated)[0].tobytes().decode()
    code_points = np.frombuffer(decoded.encode("utf-32-le"), np.uint32)

    char_map = np.zeros(code_points.max() + 1, np.uint32)
    char_map[code_points] = _SPACE
    for code_point in np.flatnonzero(char_map).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            char_map[code_point] = ord(chr(code_point).lower()[0])
    code_points = char_map[code_points]

    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return code_points[keep_mask], list_sums(
        keep_mask.astype(np.int32), pc.utf8_length(space_terminated).to_numpy()
    )


def _sample_training_texts(
    texts_df: DataFrame, max_chars: int, materialize: Materializer
) -> DataFrame:
    """Sample each language in hash order up to its character budget, returning (lang, text, held_back).

    A hash-based prefilter keeps about twice the required data, so only that subset is sorted.
    """
    hashed_df = texts_df.select("lang", "text", xxhash64("text").alias("hash"))
    stats_df = materialize(
        hashed_df.groupBy("lang").agg(
            approx_count_distinct("hash").alias("texts"),
            avg(length("text")).alias("chars"),
        )
    )
    char_budget = max_chars / max(1, stats_df.count())
    target_count = 2 * char_budget / col("chars") + 4 * _CALIBRATE_EVERY
    rates_df = stats_df.select("lang", (target_count / col("texts")).alias("rate"))

    lang_window = Window.partitionBy("lang").orderBy("hash")
    rank = row_number().over(lang_window)
    num_chars = length("text")
    return (
        join_salted(hashed_df, rates_df, ["lang"], row_id="hash")
        .where(col("hash") / 2.0**64 + 0.5 <= col("rate"))
        .dropDuplicates(["lang", "hash"])
        .withColumns(
            {"before": F.sum(num_chars).over(lang_window) - num_chars, "rank": rank}
        )
        .where(col("before") < char_budget)
        .select(
            "lang", "text", (col("rank") % _CALIBRATE_EVERY == 0).alias("held_back")
        )
    )


def _kneser_ney_counts(texts_df: DataFrame, order: int) -> DataFrame:
    """Return (lang, level, gram, context, count) for n-grams of every order, with unigrams at level 0.

    The highest order uses raw counts. Lower orders use continuation counts, i.e. the number of
    distinct characters that precede the n-gram.
    """

    def count_highest_order(batch: pa.RecordBatch) -> pa.RecordBatch:
        count_batches = []
        for language in batch["lang"].unique():
            language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for ngrams in Ngrams.in_windows(language_texts, order):
                counts = np.bincount(ngrams.occurrences)
                hashes = {
                    "gram": matrix_to_list_array(ngrams.grams),
                    "context": matrix_to_list_array(ngrams.contexts),
                }
                labels = pa.repeat(language, len(counts))
                count_batches.append(
                    pa.record_batch({"lang": labels, **hashes, "occurrences": counts})
                )
        return pa.concat_batches(count_batches)

    output_schema = (
        "lang string, gram array<long>, context array<long>, occurrences long"
    )
    levels = arrays_zip("gram", "context", F.slice("gram", 2, order).alias("longer"))
    count = when(col("level") == order - 1, F.sum("occurrences")).otherwise(
        F.count("*")
    )
    return (
        map_chunks(texts_df.select("lang", "text"), count_highest_order, output_schema)
        .select("lang", "occurrences", posexplode(levels).alias("level", "hashes"))
        .groupBy("lang", "level", "hashes.gram", "hashes.context", "hashes.longer")
        .agg(F.sum("occurrences").alias("occurrences"))
        .groupBy("lang", "level", "gram", "context")
        .agg(count.alias("count"))
    )


def _build_smoothed_model(table: pa.Table) -> CharModel:
    table = table.sort_by("gram")
    levels, grams, counts = (
        table[name].to_numpy() for name in ("level", "gram", "count")
    )
    # Add one to both counts-of-counts so that discounts stay within (0, 1) for tiny samples.
    singletons, doubletons = (
        np.bincount(levels, weights=counts == frequency) + 1 for frequency in (1, 2)
    )
    discounts = (singletons / (singletons + 2 * doubletons))[levels]
    contexts, context_indices = np.unique(
        table["context"].to_numpy(), return_inverse=True
    )
    totals = np.bincount(context_indices, weights=counts)
    backoffs = np.bincount(context_indices, weights=discounts) / totals
    return CharModel(
        grams, (counts - discounts) / totals[context_indices], contexts, backoffs
    )


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], default)


def _cross_entropies(
    spark: SparkSession, text_column: str, models: Sequence[CharModel], order: int
) -> Column:
    """Return a text's bits per character under each model, or null if it contains no letters."""
    broadcast_models = spark.sparkContext.broadcast([tuple(model) for model in models])

    def compute_entropies(texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), len(broadcast_models.value)))
        lengths = np.zeros(len(texts), np.int64)
        for ngrams in Ngrams.in_windows(texts, order):
            lengths += ngrams.lengths
            for model_index, model_arrays in enumerate(broadcast_models.value):
                losses = CharModel(*model_arrays).bits(ngrams.grams, ngrams.contexts)
                bits[:, model_index] += list_sums(
                    losses.take(ngrams.occurrences), ngrams.lengths
                )
        bits_per_char = matrix_to_list_array(bits / np.maximum(lengths, 1)[:, None])
        has_letter = pc.and_(pc.match_substring_regex(texts, r"\pL"), lengths > 0)
        return pc.if_else(has_letter, bits_per_char, None)

    return map_column(to_valid_utf8(text_column), compute_entropies, "array<double>")


def _calibrate_rejection_threshold(
    scored: pa.Table, model_index: int, language: str, false_reject_rate: float
) -> tuple[float, float]:
    """Return a language's median cross-entropy under its own model, and its rejection threshold.

    The threshold is at least halfway to the median cross-entropy of texts in other languages.
    A language with too few texts for a holdout set is calibrated on its training texts.
    """
    scored = scored.drop_null()
    bits = pc.list_element(scored["bits"], model_index).to_numpy()
    in_language = scored["lang"].to_numpy() == language
    is_holdout = in_language & scored["held_back"].to_numpy()
    calibration_bits = bits[is_holdout if is_holdout.any() else in_language]

    median = np.median(calibration_bits)
    other_median = (
        np.log2(ALPHABET_SIZE) / 2
        if in_language.all()
        else np.median(bits[~in_language])
    )
    headroom = max(_MIN_HEADROOM_BITS, (other_median - median) / 2)
    threshold = max(
        median + headroom,
        np.quantile(calibration_bits, 1 - false_reject_rate, method="higher"),
    )
    return float(median), float(threshold)
