"""Tests for feed polls whose attempts arrive across multiple batches. All pages are synthetic."""

from datetime import timedelta

import pytest

from insiderlens.plans.discover import discover_incremental
from insiderlens.sources.inputs import InputTables
from insiderlens.streaming.polls import get_current_polls
from insiderlens.streaming.stages import StreamingPipeline
from tests.support import builders as make
from tests.support.compare import assert_same_rows, collect_column
from tests.support.failures import crash_on_write
from tests.support.folders import InputFolder, read_lines, write_lines

# Three batches. One feed succeeds on its second attempt, one exhausts its retries, one is pending.
POLL_ATTEMPTS = [
    [
        ("retried", 1, None),
        ("hopeless", 14, ""),
        ("slow", 3, None),
        ("no feed", 15, None),
    ],
    [
        ("retried", 2, "ab"),
        ("hopeless", 15, None),
        ("hopeless", 2, "x"),
        ("slow", 1, None),
    ],
    [
        ("retried", 3, "y"),
        ("retried", 15, None),
        ("hopeless", 3, "z"),
        ("slow", 16, "w"),
    ],
]
CAPTURE_BATCHES = [
    [
        make.capture(url, names and make.listing_page(*names), attempt)
        for url, attempt, names in batch
    ]
    for batch in POLL_ATTEMPTS
]
QUEUED_LINES = [make.queued(name)["line"] for name in "ab"]


def continuously(warehouse, inputs):
    StreamingPipeline(warehouse, inputs).start_discover().awaitTermination()


def incrementally(warehouse, inputs):
    discover_incremental(warehouse, inputs.read("listing_captures"))


@pytest.fixture
def arrivals(spark, warehouse, tmp_path):
    write_lines(warehouse.location("feeds"), "retried", "hopeless", "slow")
    return InputFolder(spark, tmp_path / "inputs", "listing_captures"), InputTables(
        spark, tmp_path / "inputs"
    )


@pytest.mark.parametrize("run", [continuously, incrementally])
@pytest.mark.parametrize(
    "batches", [CAPTURE_BATCHES, [sum(CAPTURE_BATCHES, [])]], ids=["split", "whole"]
)
def test_poll_is_queued_once_and_rejected_only_after_retries_are_exhausted(
    warehouse, arrivals, run, batches
):
    input_folder, inputs = arrivals
    for batch in batches:
        input_folder.deliver(*batch)
        run(warehouse, inputs)
        if batch is CAPTURE_BATCHES[0]:
            assert warehouse.rejects.read().isEmpty()

    assert read_lines(warehouse.queue.folder) == QUEUED_LINES
    assert_same_rows(warehouse.rejects.read(), [("hopeless", "discover", "no_table")])


@pytest.mark.parametrize("place", ["queue", "poll_log"])
def test_crash_recovery_keeps_pending_polls_without_duplicating_queue_lines(
    warehouse, arrivals, place
):
    input_folder, inputs = arrivals
    old_poll_time = make.NOON - timedelta(days=700_000, microseconds=1)
    input_folder.deliver(*CAPTURE_BATCHES[0], *CAPTURE_BATCHES[1])
    with crash_on_write(place, after=True):
        continuously(warehouse, inputs)
    input_folder.deliver(
        *CAPTURE_BATCHES[2], make.capture("slow", None, at=old_poll_time)
    )
    continuously(warehouse, inputs)

    assert_same_rows(warehouse.queue.read().select("line"), zip(QUEUED_LINES))
    successful_id, last_attempt_id = (
        capture["capture_id"] for capture in CAPTURE_BATCHES[1][:2]
    )
    assert_same_rows(
        get_current_polls(warehouse),
        [
            ("retried", make.NOON, "queued", successful_id, QUEUED_LINES, None),
            ("hopeless", make.NOON, "no_table", last_attempt_id, [], None),
            ("slow", make.NOON, "waiting", None, [], 4),
            ("slow", old_poll_time, "waiting", None, [], 2),
        ],
    )


@pytest.mark.parametrize(
    "place, after",
    [
        ("taken_listing_captures", True),
        ("queue", True),
        ("taken_listing_captures_progress", False),
    ],
)
def test_interrupted_incremental_run_completes_before_new_captures_are_processed(
    warehouse, arrivals, place, after
):
    input_folder, inputs = arrivals
    input_folder.deliver(*CAPTURE_BATCHES[0], *CAPTURE_BATCHES[1])
    with crash_on_write(place, after):
        incrementally(warehouse, inputs)
    input_folder.deliver(
        *CAPTURE_BATCHES[2], make.capture("slow", make.listing_page("c"), 4)
    )
    incrementally(warehouse, inputs)

    queue_df = warehouse.queue.read().orderBy("line_no")
    assert collect_column(queue_df, "line") == [*QUEUED_LINES, make.queued("c")["line"]]
    assert_same_rows(warehouse.rejects.read(), [("hopeless", "discover", "no_table")])


def test_run_without_new_captures_queues_nothing_and_does_not_affect_next_run(
    warehouse, arrivals
):
    input_folder, inputs = arrivals
    input_folder.deliver(*CAPTURE_BATCHES[0])
    outcomes = [
        discover_incremental(warehouse, inputs.read("listing_captures"))
        for _ in range(2)
    ]
    input_folder.deliver(*CAPTURE_BATCHES[1])
    outcomes.append(discover_incremental(warehouse, inputs.read("listing_captures")))
    assert [outcome.figures["queued"] for outcome in outcomes] == [
        0,
        0,
        len(QUEUED_LINES),
    ]


def test_polls_resolve_without_stateful_operators_after_crash_on_progress_write(
    warehouse, arrivals
):
    input_folder, inputs = arrivals
    input_folder.deliver(*CAPTURE_BATCHES[0], *CAPTURE_BATCHES[1])
    with crash_on_write("poll_progress", after=True):
        continuously(warehouse, inputs)
    write_lines(warehouse.location("feeds"), "no feed")
    input_folder.deliver(
        *CAPTURE_BATCHES[2], make.capture("no feed", make.listing_page("v"))
    )
    query = StreamingPipeline(warehouse, inputs).start_discover()
    query.awaitTermination()

    assert not query.lastProgress.stateOperators
    assert read_lines(warehouse.queue.folder) == QUEUED_LINES
    assert sorted(collect_column(get_current_polls(warehouse), "state")) == [
        "no_table",
        "queued",
        "waiting",
    ]
