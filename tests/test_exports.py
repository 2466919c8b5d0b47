"""Tests for the warehouse output of the export and extraction jobs. All input is synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from insiderlens.operators import fields
from insiderlens.plans import extract
from insiderlens.settings import FieldSpec, Selector
from insiderlens.sources.inputs import InputTables
from tests.brute_force import transactions
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def odd_inputs(spark, odd):
    return InputTables(spark, odd.folder)


def test_rejects_filings_that_cannot_be_aligned(warehouse, odd_inputs, odd):
    extract.align_label_rows(warehouse, odd_inputs.read("label_rows"))
    expected_rejects = {
        (row[0], "parse", row[-1]) for row in transactions.zip_explode(odd) if row[-1]
    }
    assert {reason for *_, reason in expected_rejects} == {
        "orphan_value",
        "no_section",
        "short_list",
    }
    assert_same_rows(warehouse.rejects.read(), expected_rejects)


def test_exports_one_column_per_field_and_reports_invalid_specs(warehouse, odd_inputs):
    extract.extract_filing_fields(warehouse, odd_inputs)

    array_type = "array<struct<section:string,value:string>>"
    assert dict(warehouse.read_export("filing_fields").dtypes) == {
        **dict.fromkeys(["url", "URL_", "owners", "year"], "string"),
        **dict.fromkeys(["prices", "unlabelled"], array_type),
    }
    (report_path,) = Path(warehouse.location("run_reports")).glob("*.json")
    assert json.loads(report_path.read_text())["problems"] == {
        "bad_link": "invalid_expression"
    }


def test_extract_fields_applies_date_format(table):
    spec = FieldSpec("day", selector=Selector("b"), date_format="yyyyMMdd")
    pages = [
        dict(page_id=1, html="<b>Jan 5, 2024</b>"),
        dict(page_id=2, html="<b>soon</b>"),
    ]
    extracted_df = fields.extract_fields(table("pages", pages), [spec], ["page_id"])
    assert collect_rows(extracted_df) == [(1, "20240105"), (2, "")]


def test_invalid_spec_raises_before_reading_pages(table):
    with pytest.raises(ValueError, match="unknown_kind"):
        fields.extract_fields(
            table("pages", []), [FieldSpec("x", kind="lookup")], ["page_id"]
        )
