"""Replay the screen as if it had run every hour, to find when each record would have been flagged.

Each run depends on earlier runs, but only within one stock and day and only through counts.
Records are therefore counted per run, and the runs of each stock and day are folded in a single
expression instead of one job per hour. Array sizes are bounded by the hours in the history.

The fold state tracks a pool of pending records per code. `rows` counts those not yet admitted, and
`stuck` the subset that fails the volume or cap check, which counts in every run but never drains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from insiderlens.functions.dates import next_full_hour
from insiderlens.functions.numbers import acquisition_ratio, sum_if
from insiderlens.operators.joins import join_salted
from insiderlens.operators.screening import CODE_GROUP_KEY, candidates, is_liquid
from insiderlens.schemas import CODE, STOCK_DAY_KEY
from insiderlens.session import estimate_partition_count
from insiderlens.settings import DEFAULTS, Thresholds


def replay_screen_runs(
    records: DataFrame, limits: Thresholds = DEFAULTS.thresholds
) -> DataFrame:
    """Return (id, date, symbol, code, admitted_at) for the records that hourly runs would admit."""
    rows = candidates(records).select(
        "id",
        *CODE_GROUP_KEY,
        next_full_hour("loaded_at").alias("run"),
        is_liquid(limits).alias("liquid"),
    )
    arrivals = rows.groupBy(*CODE_GROUP_KEY, "run").agg(
        count("*").alias("rows"), count_if(~col("liquid")).alias("stuck")
    )
    partitioned = arrivals.repartition(
        estimate_partition_count(records), *STOCK_DAY_KEY
    )
    admissions = _compute_admission_runs(
        partitioned, _find_high_ratio_runs(partitioned, limits), limits
    )
    counts = arrivals.withColumn("n", col("rows") - col("stuck"))
    admitted = join_salted(
        rows.where("liquid"), admissions, [*CODE_GROUP_KEY, "run"], counts=counts
    )
    return admitted.select("id", *CODE_GROUP_KEY, "admitted_at")


def _find_high_ratio_runs(arrivals: DataFrame, limits: Thresholds) -> DataFrame:
    """Return the `high_runs` exceeding the ratio threshold per stock and day, using codes A and D."""

    def sum_arrivals(code: str) -> Column:
        has_code = col(CODE) == code
        return _make_pool(sum_if(has_code, "rows"), sum_if(has_code, "stuck")).alias(
            code
        )

    def apply_run(state: Column, run: Column) -> Column:
        acquired = _add_to_pool(state["A"], run["A"])
        disposed = _add_to_pool(state["D"], run["D"])
        is_high_ratio = (
            acquisition_ratio(acquired["rows"], disposed["rows"]) > limits.min_ratio
        )
        return struct(
            _update_pool_after_run(acquired, is_high_ratio, limits).alias("A"),
            _update_pool_after_run(disposed, is_high_ratio, limits).alias("D"),
            _append_if(is_high_ratio, state["runs"], run["run"]).alias("runs"),
        )

    high_runs = aggregate("runs", _initial_state("A", "D"), apply_run)["runs"]
    return (
        arrivals.groupBy(*STOCK_DAY_KEY, "run")
        .agg(sum_arrivals("A"), sum_arrivals("D"))
        .groupBy(*STOCK_DAY_KEY)
        .agg(sort_array(collect_list(struct("run", "A", "D"))).alias("runs"))
        .select(*STOCK_DAY_KEY, high_runs.alias("high_runs"))
    )


def _compute_admission_runs(
    arrivals: DataFrame, high_runs: DataFrame, limits: Thresholds
) -> DataFrame:
    """Find the run that admits the rows of each code group and arrival `run`.

    Each code group processes two event types: arrivals of its own rows, and high-ratio runs.
    Within the same hour, the arrival sorts first.
    """

    def make_event(run: Column, is_high_ratio: bool, pool: Column) -> Column:
        return struct(
            run.alias("run"), lit(is_high_ratio).alias("high"), pool.alias("arrival")
        )

    def apply_event(state: Column, event: Column) -> Column:
        pool = _add_to_pool(state["pool"], event["arrival"])
        is_high_ratio = event["high"]
        return struct(
            _update_pool_after_run(pool, is_high_ratio, limits).alias("pool"),
            _append_if(
                _meets_thresholds(pool, is_high_ratio, limits),
                state["runs"],
                event["run"],
            ).alias("runs"),
        )

    arrival_event = make_event(col("run"), False, _make_pool(col("rows"), col("stuck")))
    code_groups = arrivals.groupBy(*CODE_GROUP_KEY).agg(
        collect_list(arrival_event).alias("arrivals")
    )
    high_ratio_events = transform(
        "high_runs", lambda run: make_event(run, True, _empty_pool())
    )
    events = sort_array(concat("arrivals", high_ratio_events))
    first_admitting_run = get(F.filter("admitting", lambda run: run >= col("run")), 0)
    return (
        code_groups.join(high_runs, STOCK_DAY_KEY)
        .withColumn(
            "admitting", aggregate(events, _initial_state("pool"), apply_event)["runs"]
        )
        .withColumn("run", explode("arrivals.run"))
        .select(*CODE_GROUP_KEY, "run", first_admitting_run.alias("admitted_at"))
        .where(isnotnull("admitted_at"))
    )


def _make_pool(row_count: Column, illiquid_count: Column) -> Column:
    return struct(
        row_count.cast("long").alias("rows"), illiquid_count.cast("long").alias("stuck")
    )


def _empty_pool() -> Column:
    return _make_pool(lit(0), lit(0))


def _add_to_pool(pool: Column, arrival: Column) -> Column:
    return _make_pool(pool["rows"] + arrival["rows"], pool["stuck"] + arrival["stuck"])


def _meets_thresholds(
    pool: Column, is_high_ratio: Column, limits: Thresholds
) -> Column:
    return is_high_ratio & (pool["rows"] >= limits.min_count)


def _update_pool_after_run(
    pool: Column, is_high_ratio: Column, limits: Thresholds
) -> Column:
    drained_pool = _make_pool(pool["stuck"], pool["stuck"])
    return when(_meets_thresholds(pool, is_high_ratio, limits), drained_pool).otherwise(
        pool
    )


def _append_if(condition: Column, runs: Column, run: Column) -> Column:
    return when(condition, array_append(runs, run)).otherwise(runs)


def _initial_state(*pool_names: str) -> Column:
    empty_runs = array().cast("array<timestamp_ntz>")
    return struct(
        *[_empty_pool().alias(name) for name in pool_names], empty_runs.alias("runs")
    )
