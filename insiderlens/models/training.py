"""Train models by name, selecting the holdout period used to evaluate each one."""

from datetime import date

from insiderlens.functions.dates import month_start
from insiderlens.models.average_volume import estimate_average_volume
from insiderlens.models.missing_code import predict_missing_code
from insiderlens.models.repeat_cluster import predict_repeat_cluster
from insiderlens.models.unusual_clusters import unusual_cluster_scores
from insiderlens.plans.outcome import JobResult
from insiderlens.settings import DEFAULTS, Settings
from insiderlens.sources.inputs import InputTables
from insiderlens.sources.warehouse import Warehouse

MODELS = ("repeat_cluster", "average_volume", "missing_code", "unusual_clusters")


def train_model(
    warehouse: Warehouse,
    inputs: InputTables,
    name: str,
    as_of: date,
    settings: Settings = DEFAULTS,
) -> JobResult:
    """Train and save one of the `MODELS`, and publish its scores as `scores/<name>`.

    The current month is held out. Repeat-cluster labels take a month to become known, so that
    model also holds out the previous month.
    """
    match name:
        case "repeat_cluster":
            holdout_start = month_start(as_of, months_back=1)
            result = predict_repeat_cluster(
                warehouse, holdout_start, as_of, settings.thresholds
            )
        case "average_volume":
            provider_quotes = inputs.read("provider_quotes")
            result = estimate_average_volume(
                warehouse, provider_quotes, month_start(as_of)
            )
        case "missing_code":
            result = predict_missing_code(warehouse, month_start(as_of))
        case "unusual_clusters":
            result = unusual_cluster_scores(warehouse, settings.thresholds)
        case _:
            raise ValueError(f"the model must be one of {MODELS}, not {name!r}")
    return JobResult(
        warehouse.publish_table(f"scores/{name}", result.rows), result.figures
    )
