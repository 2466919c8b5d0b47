"""Test PII span detection and redaction. All addresses, numbers and accounts are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import create_map, lit, size

from insiderlens.llm.mentions import (
    IDENTIFIER_PATTERN,
    find_mentions,
    resolve_mention_spans,
)
from insiderlens.llm.personal_data import BootstrapConfig, find_personal_data, redact
from tests.llm.brute_force import known_spans
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.support.compare import assert_same_rows, collect_column, collect_rows
from tests.support.failures import losing_executors

CARD_NUMBER = "4111 1111 1111 1111"
PHONE_NUMBERS = [f"+1 202 555 01{number:02d}" for number in range(40)]
LOCAL_PHONE_NUMBERS = [f"555-02{number:02d}" for number in range(10)]


def spans_by_id(findings, learned):
    return {
        doc_id: [
            (s["kind"], s["start"], s["end"]) for s in spans if s["learned"] == learned
        ]
        for doc_id, _, spans in collect_rows(findings.documents)
    }


def learned_values(findings, texts):
    spans = spans_by_id(findings, learned=True)
    return {
        (kind, texts[doc_id][start:end])
        for doc_id in spans
        for kind, start, end in spans[doc_id]
    }


def test_known_formats_match_reference_regexes_on_fuzzed_texts(documents):
    fragments = [
        CARD_NUMBER,
        "a.b@c.d",
        "@x.y",
        "10.0.0.1",
        "256",
        "0001",
        PHONE_NUMBERS[1],
    ]
    fragments += "..--  ++@()_a19é😀\n"
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.999.1.1.1",
        "+" + "0" * 12,
        "1.1.1." + "9" * 30,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    docs = documents(texts).withColumns(
        dict.fromkeys(["row", "spans", "kind"], lit("clash"))
    )
    actual = spans_by_id(find_personal_data(docs), learned=False)
    assert actual == dict(enumerate(map(known_spans, texts)))


def test_finds_all_spans_in_texts_with_long_runs_or_many_matches(documents):
    runs = ["x" * 500_000, "7" * 500_000, "7 " * 250_000, "a." * 250_000]
    texts = [f"{run}; a@b.c" for run in runs] + [
        "a@b" + ".c" * 250_000,
        "é a@b.c" * 30_000,
    ]
    actual = spans_by_id(find_personal_data(documents(texts)), learned=False)
    assert [actual[n] for n in range(4)] == [[("email", 500_002, 500_007)]] * 4
    assert actual[4] == [("email", 0, 500_003)]
    assert actual[5] == [("email", 7 * n + 2, 7 * n + 7) for n in range(30_000)]


@pytest.mark.parametrize("rounds", [1, 4])
def test_bootstrapping_learns_context_and_format_patterns_across_rounds(
    spark, documents, as_if_large, rounds
):
    texts = [f"Please call {number}." for number in PHONE_NUMBERS + LOCAL_PHONE_NUMBERS]
    texts += [f"Fax: {number}" for number in [*LOCAL_PHONE_NUMBERS, "555 03 00"]] + [
        "Or else 555-0400"
    ]
    texts += [
        f"Order {number}" for number in [*PHONE_NUMBERS[:3], *range(700_000, 700_020)]
    ]
    with losing_executors(spark, 1, 2, 4):
        findings = find_personal_data(
            documents(texts), method=BootstrapConfig(rounds=rounds)
        )

    first_round = {
        "call <number>": 40 / 51,
        "please call <number>": 40 / 51,
        "+9 999 999 9999": 40 / 41,
    }
    later_rounds = (
        {"fax <number>": "555 03 00", "999-9999": "555-0400"} if rounds > 1 else {}
    )
    assert learned_values(findings, texts) == {
        ("phone", n) for n in [*LOCAL_PHONE_NUMBERS, *later_rounds.values()]
    }
    patterns = dict(collect_rows(findings.patterns.select("pattern", "confidence")))
    assert patterns.keys() == {*first_round, *later_rounds} and (
        rounds > 1 or patterns == first_round
    )


def test_duplicates_of_one_seed_add_no_learned_spans_and_keep_their_rows(documents):
    texts = [f"call {PHONE_NUMBERS[0]}"] * 50 + [f"call {LOCAL_PHONE_NUMBERS[0]}", None]
    findings = find_personal_data(documents(texts, ids=[1] * 50 + [None] * 2))
    span_counts_df = findings.documents.select("doc_id", size("spans"))
    assert_same_rows(span_counts_df, [(1, 1)] * 50 + [(None, 0)] * 2)
    assert find_personal_data(documents([])).documents.isEmpty()


def test_custom_seeds_add_new_pii_type_and_all_spans_are_redacted(documents):
    accounts = [f"AC-{number}X" for number in range(1000, 1010)]
    seeds_df = documents(accounts[1:]).selectExpr("'account' AS kind", "text AS value")
    texts = [f"é account {account}!" for account in accounts]
    texts += ["Later ac-1000x again", "x 1.2.3.4@b.c 😀 a@b.c", "Model ZX-81000", None]
    docs = documents(texts).withColumn("odd`name", create_map(lit(1), lit(2)))

    redacted_df = redact(docs, find_personal_data(docs, seeds_df))

    assert redacted_df.columns == docs.columns
    expected_tail = [
        "Later [ACCOUNT] again",
        "x [EMAIL] 😀 [EMAIL]",
        "Model ZX-81000",
        None,
    ]
    assert (
        collect_column(redacted_df.orderBy("doc_id"), "text")
        == ["é account [ACCOUNT]!"] * 10 + expected_tail
    )


def test_redacts_all_emails_in_long_text(documents):
    separators = [
        " é😀\n" * (n % 200 if n % 50 < 3 else 1) + " " for n in range(30_000)
    ]
    text = "".join(
        f"user{n}@mail.example{separator}" for n, separator in enumerate(separators)
    )
    docs = documents([text, text, "a@b.c"], ids=[1, 1, None])

    redacted_df = redact(
        docs, find_personal_data(docs, method=BootstrapConfig(rounds=0))
    )

    expected_text = "".join(f"[EMAIL]{separator}" for separator in separators)
    assert_same_rows(
        redacted_df, [(1, expected_text), (1, expected_text), (None, "[EMAIL]")]
    )


def test_mention_extraction_avoids_python_udfs_and_shuffling_text(spark):
    docs = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    spans_df = resolve_mention_spans(
        find_mentions(docs, IDENTIFIER_PATTERN, "doc_id", "text"), 6
    )
    plan = spans_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow", plan) and plan.count("Exchange") == 1
    assert "text#" not in plan.partition("Generate")[0]
