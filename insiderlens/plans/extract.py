"""Extraction jobs outside the daily run: user-defined fields, dates, and stored label rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, lit

from insiderlens.operators import (
    alignment,
    date_forms,
    field_specs,
    fields,
    labels,
    queue,
)
from insiderlens.plans.outcome import JobResult
from insiderlens.settings import DEFAULTS, FieldSpec, IngestSettings, Settings
from insiderlens.sources.inputs import InputTables
from insiderlens.sources.warehouse import Warehouse


def extract_quote_fields(warehouse: Warehouse, inputs: InputTables) -> JobResult:
    """Publish `quote_fields` (one row per capture, one column per field); return it unpivoted."""
    specs, metrics = _load_valid_specs(
        warehouse, inputs, "quote", field_specs.PAGE_FIELD_KINDS
    )
    extracted = fields.extract_fields(
        inputs.read("quote_captures"), specs, ["capture_id"]
    )
    published = warehouse.publish_table("quote_fields", extracted)
    unpivoted = fields.unpivot_fields(published, "capture_id", specs)
    return JobResult(unpivoted.select("capture_id", "field_name", "value"), metrics)


def extract_filing_fields(
    warehouse: Warehouse, inputs: InputTables, layout: IngestSettings = DEFAULTS.ingest
) -> JobResult:
    """Publish `filing_fields` (one row per filing, one column per field); return it unpivoted."""
    specs, metrics = _load_valid_specs(
        warehouse, inputs, "filing", field_specs.FILING_FIELD_KINDS
    )
    extracted = fields.extract_filing_fields(
        inputs.read("filing_captures"), specs, layout
    )
    published = warehouse.publish_table("filing_fields", extracted)
    return JobResult(fields.unpivot_fields(published, "url", specs), metrics)


def align_label_rows(
    warehouse: Warehouse,
    label_rows: DataFrame,
    layout: IngestSettings = DEFAULTS.ingest,
) -> JobResult:
    """Publish `aligned_filings` from stored label rows, and return the accepted transactions.

    The export also includes the rows of rejected filings, flagged by the `problem` column.
    """
    normalized = labels.normalize_labels(label_rows, layout.labels)
    aligned = labels.apply_per_filing(
        normalized, alignment.ALIGNMENTS[layout.alignment]
    )
    transactions = warehouse.publish_table("aligned_filings", aligned)
    rejected = warehouse.reject(alignment.rejected_filings(transactions), "parse")
    metrics = warehouse.report("align_label_rows", rejected=rejected)
    return JobResult(alignment.accepted_transactions(transactions), metrics)


def infer_written_dates(
    warehouse: Warehouse,
    label_rows: DataFrame,
    lines: DataFrame,
    settings: Settings = DEFAULTS,
) -> JobResult:
    """Parse each distinct date string in the filings and the queue, and publish `written_dates`.

    The `settings.signature` field specifies the label of the filing dates and the `date_format`
    of all output dates. Each source's date formats and their votes are published as `date_forms`.
    """
    spec = settings.signature
    field_specs.validate_specs(warehouse.spark, [spec], ["lookup"])
    signature_dates = label_rows.where(col("label") == spec.value).select(
        lit(spec.name), "value"
    )
    queue_dates = queue.parse_valid_entries(lines, settings.queue_delimiter).select(
        lit("queue"), "date"
    )
    inferred = date_forms.infer_dates(
        signature_dates.union(queue_dates).toDF("source", "value")
    )
    formatted = inferred.withColumn(
        "date", date_format("date", spec.date_format or "yyyy-MM-dd")
    )
    dates = warehouse.publish_table("written_dates", formatted)
    formats = warehouse.publish_table("date_forms", date_forms.date_forms(dates))
    metrics = warehouse.report(
        "infer_dates", forms=formats.count(), folder=warehouse.export("date_forms")
    )
    return JobResult(dates, metrics)


def _load_valid_specs(
    warehouse: Warehouse,
    inputs: InputTables,
    page_kind: str,
    allowed_kinds: Sequence[str],
) -> tuple[list[FieldSpec], dict]:
    """Load and validate specs before any page is read. Invalid specs are reported and skipped."""
    specs = field_specs.specs_from_table(inputs.read("field_specs"), page_kind)
    errors = field_specs.find_spec_errors(inputs.spark, specs, allowed_kinds)
    valid_specs = [spec for spec in specs if spec.name not in errors]
    return valid_specs, warehouse.report(
        f"{page_kind}_specs", usable=len(valid_specs), problems=errors
    )
