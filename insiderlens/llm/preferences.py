"""Format preference pairs for training: a shared prompt and two completions with loss masks.

Implemented with built-in Spark expressions only.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from insiderlens.operators.joins import join_salted
from insiderlens.operators.membership import bloom_might_contain
from insiderlens.operators.ordered import (
    GroupOrdering,
    apply_per_group,
    preceding_sum_measure,
)
from insiderlens.scratch import materialize

_SIDES = ("chosen", "rejected")
_LAST_TURN = (1 << 63) - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `before_role`, role, `after_role`, text, `end_of_turn`, `separator`.

    The loss mask covers the text and `end_of_turn` of the `trained_roles`. Defaults to ChatML.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return array_join(transform(turns, lambda turn: concat(*self._parts(turn))), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask of `render(turns)` as (start, end) spans in 0-based code points."""

        def add_turn(acc: Column, turn: Column) -> Column:
            header_len, body_len, separator_len = map(length, self._parts(turn))
            start = acc["length"] + header_len
            span = struct(start.alias("start"), (start + body_len).alias("end"))
            is_trained = turn["role"].isin(*self.trained_roles)
            spans = acc["spans"]
            spans = when(is_trained, array_append(spans, span)).otherwise(spans)
            return struct(
                (start + body_len + separator_len).alias("length"), spans.alias("spans")
            )

        empty = struct(lit(0), array())
        initial = empty.cast(
            "struct<length: int, spans: array<struct<start: int, end: int>>>"
        )
        return aggregate(turns, initial, add_turn, lambda acc: acc["spans"])

    def last_trained(self, turns: Column | str) -> Column:
        """Return the 1-based position of the last turn included in the loss, or 0 if none is."""
        positions = transform(
            turns,
            lambda turn, index: when(turn["role"].isin(*self.trained_roles), index + 1),
        )
        return coalesce(array_max(positions), lit(0))

    def _parts(self, turn: Column) -> tuple[Column, Column, Column]:
        header = concat(lit(self.before_role), turn["role"], lit(self.after_role))
        return header, concat(turn["text"], lit(self.end_of_turn)), lit(self.separator)


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
    id_column: str = "conv_id",
) -> DataFrame:
    """Match two DataFrames of turns (id, turn, role, text) by id and render each preference pair.

    `prompt` is the longest common prefix of turns, compared by role and text, and `prompt_turns` is
    its length. `chosen` and `rejected` hold the remaining turns of each side, and `chosen_mask` and
    `rejected_mask` hold their loss mask spans. `trainable` is true if both masks are non-empty.

    A pair normally produces one row, with `part` 0. A pair with more than `turns_per_row` turns is
    split into `n_parts` rows, whose prompts and completions concatenate to the full texts.
    `prompt_turns` and `trainable` describe the whole pair and are repeated on every part. Turns are
    never dropped and text is never truncated.

    Turns are sorted by turn number (nulls last), with ties broken by role and text. Duplicate rows
    are removed. Null text is treated as empty, and a null role as the template's `missing_role`.
    Identical sides go entirely into the prompt, and a missing side has no turns. Rows with a null
    id and extra columns are ignored. Empty input produces empty output.
    """
    side_dfs = [
        df.where(isnotnull(id_column)).select(
            col(id_column).alias("pair"),
            lit(side).alias("side"),
            coalesce(col("turn").cast("long"), lit(_LAST_TURN)).alias("turn"),
            coalesce("role", lit(template.missing_role)).alias("role"),
            coalesce("text", lit("")).alias("text"),
        )
        for side, df in zip(_SIDES, (chosen_df, rejected_df))
    ]
    turns_df = DataFrame.union(*side_dfs)

    # Most pairs need only one shuffle. Long pairs, plus a few Bloom filter false positives, take
    # the general path, which handles any length.
    long_sides_df = (
        turns_df.groupBy("pair", "side").count().where(col("count") > turns_per_row)
    )
    may_be_long = bloom_might_contain(
        col("pair"), materialize(long_sides_df.select("pair"))
    )
    short_df = _collect_turns(
        turns_df.where(~may_be_long).withColumn("part", lit(0).cast("long"))
    )
    long_df = _collect_turns(_with_parts(turns_df.where(may_be_long), turns_per_row))
    last_trained = least(*map(template.last_trained, _SIDES))
    short_df = short_df.withColumns(
        {"n_parts": lit(1), "prompt_turns": col("shared"), "last_trained": last_trained}
    )
    long_df = _with_pair_stats(long_df, template, turns_per_row)

    completions = {
        side: F.slice(side, col("shared") + 1, size(side)) for side in _SIDES
    }
    return short_df.unionByName(long_df).select(
        col("pair").alias(id_column),
        "part",
        "prompt_turns",
        template.render(F.slice("chosen", 1, col("shared"))).alias("prompt"),
        *[template.render(turns).alias(side) for side, turns in completions.items()],
        *[
            template.mask(turns).alias(f"{side}_mask")
            for side, turns in completions.items()
        ],
        (col("last_trained") > col("prompt_turns")).alias("trainable"),
        "n_parts",
    )


def _collect_turns(turns_df: DataFrame) -> DataFrame:
    """Collect both sides' sorted turns per pair and part; `shared` is the common prefix length."""
    turn = struct("turn", "role", "text")
    side_aggs = [
        sort_array(collect_set(when(col("side") == side, turn))).alias(side)
        for side in _SIDES
    ]

    def turns_match(left: Column, right: Column) -> Column:
        return left["role"].eqNullSafe(right["role"]) & left["text"].eqNullSafe(
            right["text"]
        )

    first_mismatch = array_position(
        array_append(zip_with(*_SIDES, turns_match), False), False
    )
    grouped_df = turns_df.groupBy("pair", "part").agg(*side_aggs)
    return grouped_df.withColumn("shared", first_mismatch.cast("int") - 1)


def _with_parts(turns_df: DataFrame, turns_per_row: int) -> DataFrame:
    """Deduplicate turns and assign each a `part` based on its position within its side."""

    def count_preceding(df: DataFrame, ordering: GroupOrdering) -> DataFrame:
        return ordering.scan(df, earlier=preceding_sum_measure(size("tied")))

    tied_turns = sort_array(collect_set(struct("role", "text")))
    grouped_df = materialize(
        turns_df.groupBy("pair", "side", "turn").agg(tied_turns.alias("tied"))
    )
    part = floor((col("earlier") + col("rank")) / turns_per_row)
    return (
        apply_per_group(grouped_df, ["pair", "side"], "turn", count_preceding)
        .select(
            "pair",
            "side",
            "turn",
            "earlier",
            posexplode("tied").alias("rank", "message"),
        )
        .select("pair", "side", "turn", "message.*", part.alias("part"))
    )


def _with_pair_stats(
    parts_df: DataFrame, template: ChatTemplate, turns_per_row: int
) -> DataFrame:
    """Add each pair's `n_parts`, `prompt_turns` and `last_trained` (the minimum over both sides).

    `shared` is reset to 0 for all parts after the first one in which the sides differ.
    """
    offset = col("part") * turns_per_row
    prefix_len = col("shared")
    first_mismatch = F.min(
        when(prefix_len < greatest(*map(size, _SIDES)), offset + prefix_len)
    )
    last_trained = [
        when(n > 0, offset + n).otherwise(0) for n in map(template.last_trained, _SIDES)
    ]
    pair_stats_df = parts_df.groupBy("pair").agg(
        count("*").alias("n_parts"),
        coalesce(first_mismatch, F.sum(prefix_len)).alias("prompt_turns"),
        least(*map(F.max, last_trained)).alias("last_trained"),
    )
    joined_df = join_salted(parts_df, pair_stats_df, ["pair"], row_id="part")
    return joined_df.withColumn(
        "shared", when(offset > col("prompt_turns"), 0).otherwise(prefix_len)
    )
