"""Detect and redact PII: identifiers in known formats, and others that appear in similar contexts.

Bootstrapping follows Agichtein and Gravano, "Snowball: Extracting Relations from Large Plain-Text
Collections" (2000). Identifiers that pass format validation are the seeds. Each mention yields
patterns from its context words and its character shape, and patterns and identifiers form a
bipartite graph over the corpus. A pattern is scored by the identifiers it matches, and an
identifier by its best pattern, so known contexts reveal new shapes and vice versa.

Only built-in Spark expressions are used, and span detection never shuffles the document text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from insiderlens.llm.columns import named
from insiderlens.llm.mentions import (
    CANDIDATE,
    IDENTIFIER_FORMATS,
    IDENTIFIER_PATTERN,
    find_mentions,
    resolve_mention_spans,
    sanitize_text,
)
from insiderlens.operators.joins import join_salted
from insiderlens.scratch import Materializer, keep_table, scratch_tables

# String indexing in Spark is a linear scan, so `redact` slices from blocks of this length.
_BLOCK_CHARS = 512


@dataclass(frozen=True)
class BootstrapConfig:
    """Candidate selection and evidence thresholds for bootstrapping.

    A candidate is a match of the `candidates` regex with at least `min_chars` characters. A
    pattern's confidence is the mean confidence of its distinct identifiers, where unknown ones
    score 0 and `doubt` is a smoothing pseudocount added to the denominator. A pattern is accepted
    once it reaches `min_confidence` and matches at least `min_support` known identifiers.
    Discovered identifiers are at most `rounds` hops from a seed, which limits semantic drift.
    """

    candidates: str = IDENTIFIER_PATTERN
    min_chars: int = 6
    min_support: int = 3
    min_confidence: float = 0.6
    doubt: float = 1.0
    rounds: int = 4


@dataclass(frozen=True)
class Findings:
    """Detected spans and learned patterns.

    `documents` has columns (id, text_hash, spans), and `patterns` has columns
    (pattern, kind, confidence, support).
    """

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    method: BootstrapConfig = BootstrapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Findings:
    """Find the PII `spans` (start, end, kind, learned, confidence) in each row of `docs`.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, then by kind in
    `IDENTIFIER_FORMATS` order. Every valid format match is a span, and matches of different kinds
    may overlap. A `learned` span never overlaps another span. It is a case-insensitive match of a
    discovered identifier or of one of the supplied `seeds` (kind, value), which may add new kinds.

    Null and empty texts have no spans, and texts are never truncated. Every row gets a result,
    including duplicate rows and rows with a duplicate or null id, but duplicates add no evidence.
    Ties between kinds go to the name that sorts last. Other columns are ignored, and empty input
    gives an empty result.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        raw_mentions = materialize(
            find_mentions(docs, method.candidates, id_column, text_column)
        )
        resolved = resolve_mention_spans(raw_mentions, method.min_chars)
        mentions = materialize(
            resolved.withColumn("instance", lower("value")).drop("value")
        )
        is_known = col("kind") != CANDIDATE

        all_seeds = mentions.where(is_known).select("instance", "kind")
        if seeds is not None:
            all_seeds = all_seeds.union(seeds.select(lower("value"), "kind").dropna())
        unique_seeds = all_seeds.groupBy("instance").agg(F.max("kind").alias("kind"))
        edges = mentions.select(
            "instance", explode(_mention_patterns()).alias("pattern")
        ).distinct()
        instances, patterns = _bootstrap(
            materialize(edges), unique_seeds, method, materialize
        )

        candidates = mentions.where(~is_known).select("row", "start", "end", "instance")
        learned = join_salted(candidates, instances, ["instance"], row_id="row")
        known_spans = _as_spans(
            mentions.where(is_known).withColumn("confidence", lit(1.0)), False
        )
        doc_keys = raw_mentions.select("row", "id", "text_hash").distinct()
        doc_spans = keep_table(
            _collect_spans(doc_keys, known_spans.union(_as_spans(learned, True)))
        )
        return Findings(
            doc_spans.withColumnRenamed("id", id_column), keep_table(patterns)
        )


def redact(
    docs: DataFrame,
    findings: Findings,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each span with a placeholder such as `[EMAIL]`, leaving everything else unchanged.

    Overlapping spans are merged and labeled with the first span's kind. Runtime per text is linear
    in its length and number of spans.
    """
    text = col("doc").getField(text_column)

    def redact_blocks(blocks: Column) -> Column:
        def render_segment(mark: Column) -> Column:
            start = mark["clear_from"]
            length = mark["start"] - mark["clear_from"]
            first_block, full_blocks = (
                (n / _BLOCK_CHARS).cast("int") for n in (start, length)
            )
            excerpt = array_join(F.slice(blocks, first_block + 1, full_blocks + 2), "")
            return concat(
                substring(excerpt, start % _BLOCK_CHARS + 1, length), mark["label"]
            )

        suffix = substring("text", col("last_end") + 1, F.length("text"))
        return concat(array_join(transform("marks", render_segment), ""), suffix)

    keyed = docs.select(
        struct("*").alias("doc"),
        named(id_column).alias("id"),
        sanitize_text(text_column).alias("text"),
    ).withColumn("text_hash", xxhash64("text"))
    join_keys = ["id", "text_hash"]
    marks = _build_redaction_marks(
        findings.documents.toDF(*join_keys, "spans"), join_keys
    )
    # Pass the blocks as a lambda argument so they are evaluated once rather than once per mark.
    blocks = array(regexp_extract_all("text", lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0))
    redacted = when(isnull("marks"), text).otherwise(
        transform(blocks, redact_blocks)[0]
    )
    return join_salted(keyed, marks, join_keys, "left", row_id="text_hash").select(
        [
            (redacted if name == text_column else col("doc").getField(name)).alias(name)
            for name in docs.columns
        ]
    )


def _build_redaction_marks(documents: DataFrame, keys: list[str]) -> DataFrame:
    """Return the sorted `marks` (start, clear_from, label) and `last_end` per text with spans."""
    with_spans = documents.where(size("spans") > 0).dropDuplicates(keys)
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    label = concat(lit("["), upper("span.kind"), lit("]")).alias("label")
    starts_mark = col("span.start") >= col("clear_from")
    marks = sort_array(
        collect_list(when(starts_mark, struct("span.start", "clear_from", label)))
    )
    return (
        with_spans.select(*keys, posexplode("spans").alias("place", "span"))
        .withColumn("clear_from", coalesce(F.max("span.end").over(preceding), lit(0)))
        .groupBy(*keys)
        .agg(marks.alias("marks"), F.max("span.end").alias("last_end"))
    )


def _mention_patterns() -> Column:
    """Build a mention's patterns: its character shape, and its token type with context words."""
    words_before, words_after = (
        regexp_extract_all(lower(side), lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    second_prev_word, prev_word, next_word = (
        try_element_at(words, lit(index))
        for words, index in ((words_before, -2), (words_before, -1), (words_after, 1))
    )
    token_type = (
        when(col("instance").contains("@"), "<address>")
        .when(col("instance").rlike(r"\p{L}"), "<code>")
        .otherwise("<number>")
    )
    left = concat(prev_word, lit(" "), token_type)
    right = concat(lit(" "), next_word)
    contexts = (
        left,
        concat(second_prev_word, lit(" "), left),
        concat(left, right),
        concat(token_type, right),
    )
    char_shape = regexp_replace(
        translate("instance", "012345678", "9" * 9), r"\p{L}+", "a"
    )
    return array_compact(array(char_shape, *contexts))


def _bootstrap(
    edges: DataFrame,
    seeds: DataFrame,
    method: BootstrapConfig,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Expand the seeds and return the accepted (instance, kind, confidence) rows and patterns.

    Stops after `method.rounds` rounds, or as soon as a round adds no instances.
    """
    degrees = edges.groupBy("pattern").agg(F.count("*").alias("n"))
    degrees = materialize(degrees.where(col("n") >= method.min_support))
    edges = materialize(
        join_salted(edges, degrees, ["pattern"], row_id="instance", counts=degrees)
    )
    instances = materialize(seeds.withColumn("confidence", lit(1.0)))
    patterns = _score_patterns(edges, instances, method)
    count = instances.count()
    for _ in range(method.rounds):
        patterns = materialize(_score_patterns(edges, instances, method))
        matched = join_salted(
            edges, patterns, ["pattern"], row_id="instance", counts=degrees
        )
        best = F.max(struct("confidence", "kind")).alias("best")
        merged = (
            instances.union(matched.select(*instances.columns))
            .groupBy("instance")
            .agg(best)
        )
        instances = materialize(
            merged.select("instance", "best.kind", "best.confidence")
        )
        count, previous_count = instances.count(), count
        if count == previous_count:
            break
    return instances, patterns


def _score_patterns(
    edges: DataFrame, instances: DataFrame, method: BootstrapConfig
) -> DataFrame:
    """Return the patterns that `instances` support well enough, each with its top-weighted kind."""
    # Decimal sums are order-independent, so a pattern right at the threshold is deterministic.
    weight = F.sum(col("confidence").cast("decimal(13,12)"))
    confidence = F.sum("weight").cast("double") / (col("n") + method.doubt)
    return (
        join_salted(edges, instances, ["instance"], row_id="pattern")
        .groupBy("pattern", "n", "kind")
        .agg(weight.alias("weight"), F.count("*").alias("support"))
        .groupBy("pattern", "n")
        .agg(
            F.max(struct("weight", "kind"))["kind"].alias("kind"),
            confidence.alias("confidence"),
            F.sum("support").alias("support"),
        )
        .where(col("confidence") >= method.min_confidence)
        .where(col("support") >= method.min_support)
        .drop("n")
    )


def _as_spans(mentions: DataFrame, learned: bool) -> DataFrame:
    rank = array_position(lit(list(IDENTIFIER_FORMATS)), col("kind")).alias("rank")
    span = struct(
        "start", rank, "end", "kind", lit(learned).alias("learned"), "confidence"
    )
    return mentions.select("row", span.alias("span"))


def _collect_spans(doc_keys: DataFrame, spans: DataFrame) -> DataFrame:
    sorted_spans = transform(
        sort_array(collect_list("span")), lambda s: s.dropFields("rank")
    )
    per_row = spans.groupBy("row").agg(sorted_spans.alias("spans"))
    return doc_keys.join(per_row, "row", "left").select(
        "id", "text_hash", coalesce("spans", array()).alias("spans")
    )
