"""Quality filtering by count heuristics and a likelihood ratio of trusted text to the raw corpus.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023),
with a threshold in place of resampling. Implemented with built-in Spark expressions only.
"""

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    zip_with,
)

from insiderlens.llm.columns import named
from insiderlens.scratch import scratch_tables

_OTHER_WHITE_SPACE = "\t\n\v\f\r"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"
_REPEAT_WINDOW = 3

# Log-ratios are stored as fixed-point integers in units of this many nats, so sums are exact.
_WEIGHT_SCALE_UNIT = 1e-4


@dataclass(frozen=True)
class QualityRules:
    """Requires at least `min_words` words, at most `max_repeat_percent` in repeated trigrams."""

    min_words: int = 50
    max_repeat_percent: int = 50


@dataclass(frozen=True)
class LikelihoodRatios:
    """log(trusted frequency / raw frequency) per hash bucket: unigram buckets, then bigram buckets.

    Text that is equally likely in the trusted and raw corpora scores 0. `threshold` is the minimum
    passing score, in nats per n-gram.
    """

    weights: tuple[int, ...]
    threshold: float = 0.0

    def score(self, words: Column) -> Column:
        """Return the mean log-ratio over the n-grams of a word array, or 0 if it is empty."""
        weight_table = split(lit(",".join(map(str, self.weights))), ",").cast(
            "array<long>"
        )

        def lookup_weight(word: Column, next_word: Column) -> Column:
            unigram_bucket, bigram_bucket = _buckets(
                word, next_word, len(self.weights) // 2
            )
            return weight_table[unigram_bucket] + weight_table[bigram_bucket]

        weights = zip_with(words, _drop_first(words), lookup_weight)
        total = aggregate(weights, lit(0).cast("long"), lambda acc, x: acc + x)
        return total * _WEIGHT_SCALE_UNIT / greatest(2.0 * size(words), lit(1.0))


def fit_likelihood_ratios(
    raw_df: DataFrame,
    trusted_df: DataFrame,
    num_buckets: int = 1 << 15,
    prior_count: float = 10.0,
    outlier_fraction: float = 0.01,
    tolerance: float = 0.08,
    text_column: str = "text",
) -> LikelihoodRatios:
    """Fit likelihood ratios from the hashed unigram and bigram counts of `raw_df` and `trusted_df`.

    Each ratio compares a bucket's trusted count with the count expected from the raw corpus. Both
    are smoothed by adding `prior_count`, so rare buckets have little influence. Only aggregated
    counts are collected to the driver.

    The threshold is `min(0, q) - tolerance`, where q is the word-weighted `outlier_fraction`
    quantile of the trusted scores. This avoids dropping good documents when the corpus is already
    clean or the trusted set has a different topic mix. If either input has no words, every text
    passes.
    """
    with scratch_tables(raw_df.sparkSession) as materialize:
        raw_df, trusted_df = (
            df.select(col(text_column).alias("text")) for df in (raw_df, trusted_df)
        )
        trusted_df = materialize(trusted_df.where(isnotnull("text")))
        ratios = LikelihoodRatios(
            _log_ratios(raw_df, trusted_df, num_buckets, prior_count)
        )
        outlier_cutoff = _score_quantile(trusted_df, ratios, outlier_fraction)
    return replace(ratios, threshold=min(0.0, outlier_cutoff) - tolerance)


def assess_quality(
    docs_df: DataFrame,
    ratios: LikelihoodRatios,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add count metrics, a `score`, and the `base_failed` and `kept` flags to each document.

    Words are split on ASCII whitespace. The counts are `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in a
    trigram that occurs more than once).

    Null text is treated as empty and fails; long text is never truncated. Rows are evaluated
    independently regardless of id, and a score equal to the threshold passes. Added columns
    overwrite existing columns of the same name. Empty input produces empty output.
    """
    text = coalesce(col(text_column), lit(""))

    def compute_metrics(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            length(concat_ws("", words)).cast("long").alias("word_chars"),
            regexp_count(text, lit(_SYMBOL)).cast("long").alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            ratios.score(words).alias("score"),
        )

    # Use a generator so the metrics are computed once, however often a filter references them.
    metrics = inline(transform(array(_words(text)), compute_metrics))
    passthrough_df = docs_df.drop(*docs_df.select(metrics).columns)
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (
        docs_df.select(*map(named, passthrough_df.columns), metrics)
        .withColumn("base_failed", (col("n_words") < rules.min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("score") >= ratios.threshold))
    )


def _log_ratios(
    raw_df: DataFrame, trusted_df: DataFrame, num_buckets: int, prior_count: float
) -> tuple[int, ...]:
    tokenized_dfs = [
        df.select(_words(col("text")).alias("word"), lit(is_trusted).alias("trusted"))
        for df, is_trusted in ((raw_df, False), (trusted_df, True))
    ]
    bigrams = arrays_zip("word", _drop_first(col("word")).alias("following"))
    stacked_buckets = stack(
        lit(2), *_buckets(col("word"), col("following"), num_buckets)
    )
    bucket_counts = (
        DataFrame.union(*tokenized_dfs)
        .select("trusted", inline(bigrams))
        .select("trusted", stacked_buckets.alias("bucket"))
        .groupBy("bucket")
        .agg(
            count_if("trusted").alias("trusted"), count_if(~col("trusted")).alias("raw")
        )
        .collect()
    )

    weights = [0] * (2 * num_buckets)
    if raw_total := sum(row.raw for row in bucket_counts):
        scale = sum(row.trusted for row in bucket_counts) / raw_total
        for bucket, trusted_count, raw_count in bucket_counts:
            ratio = (trusted_count + prior_count) / (raw_count * scale + prior_count)
            weights[bucket] = round(math.log(ratio) / _WEIGHT_SCALE_UNIT)
    return tuple(weights)


def _score_quantile(
    texts_df: DataFrame, ratios: LikelihoodRatios, quantile: float
) -> float:
    """Return the word-weighted score `quantile`, from a histogram with a bin width of 0.001."""

    def score_words(words: Column) -> Column:
        return struct(
            F.round(ratios.score(words), 3).alias("score"), size(words).alias("n")
        )

    scored_df = texts_df.select(
        inline(transform(array(_words(col("text"))), score_words))
    )
    histogram = sorted(scored_df.groupBy("score").sum("n").collect())
    cumulative = list(accumulate(word_count for _, word_count in histogram))
    return (
        histogram[bisect_left(cumulative, quantile * cumulative[-1])].score
        if histogram
        else 0.0
    )


def _words(text: Column) -> Column:
    """Split on ASCII whitespace. Replacing then splitting costs half as much as a regex class."""
    for whitespace in _OTHER_WHITE_SPACE:
        text = F.replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def _drop_first(words: Column) -> Column:
    return F.slice(words, 2, size(words))


def _buckets(
    word: Column, next_word: Column, num_buckets: int
) -> tuple[Column, Column]:
    """Return the unigram and bigram hash buckets. `next_word` is null at the end of the text."""
    unigram_bucket = pmod(F.hash(word), lit(num_buckets))
    return unigram_bucket, pmod(F.hash(word, next_word), lit(num_buckets)) + num_buckets


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it inside a loop."""
    return transform(array(value), func)[0]


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)
    )
    return _evaluate_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once, in O(n log n) time.

    Sorting packed integers finds the few n-grams with equal hashes; only those are compared as text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [
            words[start + offset if offset else start]
            for offset in range(_REPEAT_WINDOW)
        ]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return shiftleft(F.hash(*ngram_at(start)).cast("long"), 32).bitwiseOR(start)

    def unpack_candidate(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << 31) - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    packed_hashes = transform(
        F.slice(words, _REPEAT_WINDOW, size(words)), pack_hash_and_start
    )
    candidates = transform(
        _filter_duplicates_by_key(packed_hashes, lambda packed: shiftright(packed, 32)),
        unpack_candidate,
    )
    starts = _filter_duplicates_by_key(candidates, lambda candidate: candidate["text"])[
        "start"
    ]
    positions = transform(
        starts, lambda start: sequence(start, start + _REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(positions)))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the values whose `key` occurs more than once. The key must be their sort prefix."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return key(value).eqNullSafe(prev_key) | key(value).eqNullSafe(next_key)

        return F.filter(sorted_values, is_duplicate)

    return _evaluate_once(sort_array(values), keep_adjacent_duplicates)
