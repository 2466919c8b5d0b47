"""Test preference pair formatting against a turn-by-turn reference on synthetic conversations."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from insiderlens.llm.preferences import ChatTemplate, format_preferences
from tests.support.compare import collect_rows
from tests.support.failures import losing_executors

SHORT_TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", end_of_turn="$", separator="/"
)


@pytest.fixture
def turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    return lambda rows: spark.createDataFrame(rows, schema).withColumn(
        "side", lit("clash")
    )


def in_order(rows, conv_id):
    distinct_turns = {
        (n is None, n, role or "unknown", text or "")
        for key, n, role, text in rows
        if key == conv_id
    }
    return [turn[2:] for turn in sorted(distinct_turns)]


def expected_pair(chosen, rejected):
    prefix_len = 0
    while (
        prefix_len < min(len(chosen), len(rejected))
        and chosen[prefix_len] == rejected[prefix_len]
    ):
        prefix_len += 1
    parts = chosen[:prefix_len], chosen[prefix_len:], rejected[prefix_len:]
    texts = ["".join(f"[{role}]{text}$/" for role, text in part) for part in parts]
    targets = [
        [text + "$" for role, text in part if role == "assistant"] for part in parts[1:]
    ]
    return prefix_len, all(targets), *texts, *targets


def join_parts(parts):
    texts = [
        "".join(part[name] for part in parts)
        for name in ("prompt", "chosen", "rejected")
    ]
    targets = [
        [part[side][start:end] for part in parts for start, end in part[f"{side}_mask"]]
        for side in ("chosen", "rejected")
    ]
    (pair_metadata,) = {(part.prompt_turns, part.trainable) for part in parts}
    assert all(
        (part.part, part.n_parts) == (n, len(parts)) for n, part in enumerate(parts)
    )
    return *pair_metadata, *texts, *targets


def test_prompt_is_rendered_once_and_loss_mask_covers_only_assistant_turns(turns):
    question = (1, 0, "user", "Hi")
    chosen = [question, (1, 1, "assistant", "Yes 😀")]
    rejected = [question, (1, 1, "assistant", "No"), (1, 2, "user", "Oh")]
    assert collect_rows(format_preferences(turns(chosen), turns(rejected))) == [
        (
            *(1, 0, 1),
            "<|im_start|>user\nHi<|im_end|>\n",
            "<|im_start|>assistant\nYes 😀<|im_end|>\n",
            "<|im_start|>assistant\nNo<|im_end|>\n<|im_start|>user\nOh<|im_end|>\n",
            [{"start": 22, "end": 37}],
            [{"start": 22, "end": 34}],
            *(True, 1),
        )
    ]


@pytest.mark.parametrize("turns_per_row", [1024, 4, 1])
def test_edge_case_pairs_match_reference_for_any_turns_per_row(
    turns, as_if_large, turns_per_row
):
    rng = random.Random(0)
    roles = ["user", "assistant", None]
    texts = ["a", "é 😀", "$/", "", None]

    def make_turn(conv_id, turn_index):
        return (
            conv_id,
            rng.choice([turn_index] * 9 + [None, 0]),
            rng.choice(roles),
            rng.choice(texts),
        )

    chosen = [
        make_turn(conv_id, 2 * i) for conv_id in [*range(60), None] for i in range(6)
    ]
    rejected = [
        row if rng.random() < 0.85 else make_turn(row[0], 5) for row in chosen[9:]
    ]
    rejected += [make_turn(99, 0), *rejected[::7]]
    chosen += [(-1, i, "assistant", "x" * 100_000 * (i == 3)) for i in range(300)]
    rejected += [
        (-1, 1000 + n, role, "y" if n == 150 else text)
        for key, n, role, text in chosen
        if key == -1
    ]

    parts = defaultdict(list)
    formatted_df = format_preferences(
        turns(chosen), turns(rejected), SHORT_TEMPLATE, turns_per_row
    )
    for row in formatted_df.orderBy("part").collect():
        parts[row.conv_id].append(row)
    assert set(parts) == {-1, *range(60), 99} and len(parts[-1]) == -(
        -300 // turns_per_row
    )
    for conv_id, rows in parts.items():
        assert join_parts(rows) == expected_pair(
            in_order(chosen, conv_id), in_order(rejected, conv_id)
        )


def test_pairs_are_complete_after_executor_loss(spark, turns, as_if_large):
    roles = ["user", "assistant"] * 5
    chosen = [
        (conv_id, n, role, f"{conv_id} {n}")
        for conv_id in range(40)
        for n, role in enumerate(roles)
    ]
    rejected = [
        (conv_id, n, role, text + "!" * (n >= conv_id % 10))
        for conv_id, n, role, text in chosen
    ]

    parts = defaultdict(list)
    formatted_df = format_preferences(
        turns(chosen), turns(rejected), SHORT_TEMPLATE, 4
    ).orderBy("part")
    with losing_executors(spark, 0.5, 1, 1.5):
        for row in formatted_df.collect():
            parts[row.conv_id].append(row)
    assert {conv_id: join_parts(rows) for conv_id, rows in parts.items()} == {
        conv_id: expected_pair(in_order(chosen, conv_id), in_order(rejected, conv_id))
        for conv_id in range(40)
    }


def test_empty_input_returns_no_pairs(turns):
    assert format_preferences(turns([]), turns([])).isEmpty()
