"""Screening jobs that append passing records to the screened table and their keys to the summary.

Screened records are excluded from the counts of later runs, so a third acquisition that arrives
alone passes only once a fourth arrives. `rebuild_screen` gives a result independent of run timing.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from insiderlens.operators import screening
from insiderlens.operators.joins import semi_join
from insiderlens.operators.membership import bloom_prefilter
from insiderlens.plans.outcome import JobResult
from insiderlens.reports.audits import get_summary_status
from insiderlens.schemas import STOCK_DAY_KEY
from insiderlens.scratch import Materializer, materialize, scratch_tables
from insiderlens.session import can_broadcast
from insiderlens.settings import DEFAULTS, Thresholds
from insiderlens.sources.records import DateIndex
from insiderlens.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ScreenResult(JobResult):
    """Screening result: `rows` holds the passing records, `new_keys` the appended summary keys."""

    new_keys: DataFrame


def screen_clusters(
    warehouse: Warehouse,
    limits: Thresholds = DEFAULTS.thresholds,
    changed: DataFrame | None = None,
    run_label: str | None = None,
    scattered: bool = False,
) -> ScreenResult:
    """Screen the records not yet in the screened table, and append those that pass.

    A passing record whose id is already stored with different values is returned with `appended`
    set to false. If `changed` holds the records changed since the last run, only their stock-days
    are read, since no others can newly pass. Set `scattered` when the changes touch a few records
    on each of many dates, as quote updates do.
    """
    records = warehouse.records.read(dates := _collect_changed_dates(changed))
    undated = screening.undated_rejects(records if changed is None else changed)
    with (
        warehouse.rejecting(undated, "screen") as rejected,
        scratch_tables(warehouse.spark) as persist,
    ):
        if is_large := not can_broadcast(records):
            screened = warehouse.screened.read(dates)
            records = _prefilter_candidates(
                records, screened, changed, limits, persist, scattered
            )
        elif changed is not None:
            records = semi_join(records, screening.candidates(changed), STOCK_DAY_KEY)
        history = _read_screened_history(warehouse, records, changed)
        if is_large and not can_broadcast(history):
            history = persist(bloom_prefilter(history, records, ["id"]))
        passing = screening.screen(persist(unseen_candidates(records, history)), limits)
        accepted = materialize(
            passing.withColumn("appended", ~col("id_taken")).drop("id_taken")
        )

    # Write the screened table last: until that write commits, a rerun accepts the same records
    # again and completes any missing writes.
    summary_write = warehouse.summary.append_missing(screening.summary_keys(accepted))
    labelled = accepted.where("appended").withColumn("run_label", lit(run_label))
    screened_write = warehouse.screened.append(labelled)
    metrics = warehouse.report(
        "screen",
        screened=screened_write.count,
        summary_keys=summary_write.count,
        rejected=rejected.result(),
    )
    return ScreenResult(accepted, metrics, summary_write.rows())


def screen_incremental(
    warehouse: Warehouse,
    limits: Thresholds = DEFAULTS.thresholds,
    run_label: str | None = None,
) -> ScreenResult:
    """Run `screen_clusters` on the records written since this job's last checkpoint.

    All records are screened on the first run and whenever the thresholds change between runs.
    """
    checkpoint = warehouse.recall("screen_progress")
    new_checkpoint = {
        "commit": warehouse.records.last_commit(),
        "limits": asdict(limits),
    }
    can_resume = checkpoint.get("limits") == new_checkpoint["limits"]
    changed = warehouse.records.read(after=checkpoint["commit"]) if can_resume else None
    result = screen_clusters(warehouse, limits, changed, run_label)
    if new_checkpoint != checkpoint:
        warehouse.remember("screen_progress", new_checkpoint)
    return result


def unseen_candidates(records: DataFrame, screened: DataFrame) -> DataFrame:
    """Return the candidates with no identical row in `screened`, with an `id_taken` flag."""
    flagged = screening.with_screened_flag(screening.candidates(records), screened)
    return flagged.where(~col("screened")).drop("screened")


def rebuild_screen(
    warehouse: Warehouse, limits: Thresholds = DEFAULTS.thresholds
) -> JobResult:
    """Overwrite the screened and summary tables by screening the full history as one batch."""
    screened_write = warehouse.screened.replace(
        screening.screen(warehouse.records.read(), limits)
    )
    accepted = screened_write.rows()
    summary_write = warehouse.summary.replace(screening.summary_keys(accepted))
    metrics = warehouse.report(
        "rebuild_screen",
        screened=screened_write.count,
        summary_keys=summary_write.count,
    )
    return JobResult(accepted, metrics)


def repair_summary(warehouse: Warehouse) -> JobResult:
    """Append the keys missing from the summary table, and return each key's pre-repair status."""
    key_statuses = get_summary_status(
        warehouse.screened.read(), warehouse.summary.read()
    )
    summary_write = warehouse.summary.append(
        key_statuses.where(col("status") == "missing")
    )
    return JobResult(
        key_statuses,
        warehouse.report("repair_summary", summary_keys=summary_write.count),
    )


def _collect_changed_dates(changed: DataFrame | None) -> list[str] | None:
    """Collect the distinct dates of the changed candidates, or return None if `changed` is None.

    The list is bounded by the number of calendar days, and literal dates enable file pruning.
    """
    if changed is None:
        return None
    return (
        screening.candidates(changed)
        .agg(collect_set("date").cast("array<string>"))
        .first()[0]
    )


def _prefilter_candidates(
    records: DataFrame,
    screened: DataFrame,
    changed: DataFrame | None,
    limits: Thresholds,
    persist: Materializer,
    scattered: bool,
) -> DataFrame:
    """Return the candidates in stock-days that could pass, limited to those in `changed` if given.

    The stock-days are found from aggregate counts, so few other records are shuffled or written.
    """
    if changed is None:
        stock_days = persist(
            screening.find_candidate_stock_days(records, screened, limits)
        )
    else:
        changed_keys = persist(
            screening.candidates(changed).select(*STOCK_DAY_KEY).distinct()
        )
        records_subset, screened_subset = (
            bloom_prefilter(df, changed_keys, STOCK_DAY_KEY)
            for df in (records, screened)
        )
        if scattered:
            # Date pruning skips few files here, so materialize the subset to avoid a second scan.
            records = records_subset = persist(screening.candidates(records_subset))
        stock_days = persist(
            semi_join(
                screening.find_candidate_stock_days(
                    records_subset, screened_subset, limits
                ),
                changed_keys,
                STOCK_DAY_KEY,
            )
        )
    prefiltered = bloom_prefilter(
        screening.candidates(records), stock_days, STOCK_DAY_KEY
    )
    return persist(semi_join(prefiltered, stock_days, STOCK_DAY_KEY))


def _read_screened_history(
    warehouse: Warehouse, records: DataFrame, changed: DataFrame | None
) -> DataFrame:
    """Read the screened rows that may share an id with `records`.

    A stale copy can have any date, so the index of screened ids determines which dates to read.
    """
    if changed is None:
        return warehouse.screened.read()
    return DateIndex(warehouse.screened, "id").rows_near(records)
