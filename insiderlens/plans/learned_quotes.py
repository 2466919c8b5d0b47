"""Learn extraction rules for quote pages, and apply the saved rules to later pages."""

from datetime import date

from pyspark.sql import DataFrame

from insiderlens.functions.dates import to_calendar_date
from insiderlens.models import quote_layout
from insiderlens.models.quote_layout import FIELD_PARSERS, InductionConfig
from insiderlens.plans.outcome import JobResult
from insiderlens.scratch import keep_table, scratch_tables
from insiderlens.settings import DEFAULTS, FieldSpec, QuoteSettings
from insiderlens.sources.files import HadoopFileSystem
from insiderlens.sources.warehouse import Warehouse


def learn_quote_layout(
    warehouse: Warehouse,
    captures: DataFrame,
    feed: DataFrame,
    holdout_start: date,
    layout: QuoteSettings = DEFAULTS.quotes,
    induction_config: InductionConfig = InductionConfig(),
) -> JobResult:
    """Train on pages fetched before `holdout_start`, and return the quotes extracted from the rest.

    Publishes `quote_layout`, with the rules in `rules.json` and the support of each top candidate
    selector in `selectors`. Only `url_prefix` is used from `layout`.
    """
    is_training = to_calendar_date("fetched_at") < holdout_start
    training = captures.where(is_training)
    holdout = captures.where(~is_training)
    with scratch_tables(warehouse.spark) as store:
        training_feed = feed.where(to_calendar_date("quoted_at") < holdout_start)
        hints = store(
            quote_layout.build_url_hints(training, training_feed, layout.url_prefix)
        )
        rules, top_selectors = quote_layout.learn_rules(
            training, hints, induction_config
        )
    with warehouse.publishing("quote_layout") as output_dir:
        top_selectors.write.parquet(f"{output_dir}/selectors")
        HadoopFileSystem(warehouse.spark).write_text(
            f"{output_dir}/rules.json", quote_layout.rules_to_json(rules)
        )

    extracted = keep_table(
        quote_layout.extract_with_rules(holdout, load_learned_specs(warehouse))
    )
    hints = quote_layout.build_url_hints(holdout, feed, layout.url_prefix)
    metrics = warehouse.report(
        "learn_quote_layout",
        rules=len(rules),
        selectors=[
            row.asDict() for row in top_selectors.orderBy("field", "rank").collect()
        ],
        held_out_agreement=quote_layout.compute_agreement_rates(
            extracted, hints, induction_config
        ),
    )
    return JobResult(extracted.drop("url"), metrics)


def load_learned_specs(warehouse: Warehouse) -> list[FieldSpec]:
    """Load the rules most recently published by `learn_quote_layout`."""
    path = f"{warehouse.export('quote_layout')}/rules.json"
    return quote_layout.rules_from_json(
        HadoopFileSystem(warehouse.spark).read_text(path)
    )


def store_learned_quotes(warehouse: Warehouse, captures: DataFrame) -> JobResult:
    """Append quotes from new captures to `page_quotes` if the saved rules extract every field."""
    extracted = quote_layout.extract_with_rules(captures, load_learned_specs(warehouse))
    appended = warehouse.page_quotes.append_missing(
        extracted.dropna(subset=[*FIELD_PARSERS]), ["capture_id"]
    )
    return JobResult(
        appended.rows(),
        warehouse.report("store_learned_quotes", appended=appended.count),
    )
