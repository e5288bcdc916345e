"""Tests for name matching under a collation that ignores case, accents and trailing spaces."""

from datetime import date
from functools import partial

import pytest

from cohortloom.plans.close import collated_close_run, weekly_close_run
from cohortloom.plans.matrices import payment_matrix
from cohortloom.plans.reports import build_report
from cohortloom.sources import spellings
from cohortloom.sources.spellings import LOOSE_COLLATION, NameNormalizer
from tests.extracts import at, write_extract
from tests.support import collect_sorted_rows

OLD, NEW = date(2015, 9, 7), date(2015, 10, 19)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    """Write an extract with spelling variants of product and source names.

    Member 1 has two signups with equivalent product names, member 3 is in an old cohort, and
    member 4 has a placeholder product.
    """
    signups = [
        (1, "Café ", NEW),
        (1, "CAFÉ", NEW),
        (2, "café", NEW),
        (3, "café  ", OLD),
    ]
    signups += [(4, "###Témp### ", NEW), (5, " café", NEW)]
    transactions = [
        (1, 1, "Sueños"),
        (1, 2, "suenos "),
        (2, 2, "SUEÑOS"),
        (3, 1, "sueños"),
    ]
    return write_extract(
        tmp_path_factory.mktemp("spellings"),
        subscriptions=[
            (member_id, product, at(str(day)), 1) for member_id, product, day in signups
        ]
        + [(None, "Cafe ", None, -1)],
        payments=[(member_id, member_id, at(str(NEW)), 2) for member_id in range(1, 6)],
        signup_transactions=transactions,
        entrances=[(1, 1), (2, 2)],
        traffic_rates=[(1, "Ñet", 0), (2, "net ", 1)],
        stored_cohort_sizes=[("CAFE", OLD, "SUENOS", 4), ("càfe ", OLD, "other", 3)],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_normalizes_only_equivalent_names(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(spellings, "BROADCAST_BYTES", broadcast_bytes)
    canonical_names = {
        "Café ": "cafe",
        "café": "cafe",
        "CAFE": "cafe",
        " ": "",
        "": "",
        None: None,
    }
    distinct_names = [" cafe", "cafe\t", "cafe\n", "ca-fe", "ca fe", "007", "7"]
    expected = canonical_names | dict(zip(distinct_names, distinct_names))
    df = spark.createDataFrame(zip(expected, expected), "given string, product string")
    assert (
        dict(NameNormalizer(df, "product", LOOSE_COLLATION).respell(df).collect())
        == expected
    )


def test_deduplicates_members_and_sums_stored_sizes_across_equivalent_names(
    spark, data, tmp_path
):
    columns = ("product", "cohort", "originalSubscribers", "payments")
    report = collated_close_run(spark, data, output=str(tmp_path))
    expected = [(" café", NEW, 1, 1), ("cafe ", OLD, 7, 1), ("cafe ", NEW, 2, 2)]
    assert collect_sorted_rows(report, *columns) == expected
    stored_sizes = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/cohort_sizes"), "product", "subscribers"
    )
    assert stored_sizes == [(" café", 1), ("CAFE", 4), ("cafe ", 2), ("càfe ", 3)]
    expected_default = [(" café", 1), ("###témp### ", 1), ("café", 2), ("café ", 1)]
    assert (
        collect_sorted_rows(weekly_close_run(spark, data), "product", "payments")
        == expected_default
    )


def test_collation_applies_to_sources_stored_sizes_and_allowlists(spark, data):
    run_payment_matrix = partial(
        payment_matrix, spark, data, collation=LOOSE_COLLATION, products=["CÁFE"]
    )
    columns = ("source", "A_W", "originalSubscribers", "payments")
    declared_df = run_payment_matrix(
        attribution="declared", sources=["SUÉNOS", "absent"]
    )
    assert collect_sorted_rows(declared_df, *columns) == [
        ("suenos ", "unknown", size, size) for size in (1, 2)
    ]
    stored_df = run_payment_matrix(
        attribution="declared", size_table=f"{data}/stored_cohort_sizes.parquet"
    )
    assert collect_sorted_rows(stored_df, *columns) == [("suenos ", "unknown", 4, 1)]
    tracked_df = run_payment_matrix(attribution="tracked", sources=["NET"])
    assert collect_sorted_rows(tracked_df, *columns) == [
        ("net ", "Affiliate", 2, 2),
        ("net ", "Webmaster", 1, 1),
    ]
    assert collect_sorted_rows(run_payment_matrix(products=["absent"])) == []


def test_spelling_variants_in_query_result_form_one_series(spark, data, tmp_path):
    (tmp_path / "query.sql").write_text(
        """SELECT 'unknown' A_W, PRODUCT, 'source' source, DATE '2015-10-12' cohort,
            date_add(DATE '2015-10-05', 7 * weeks) payWeek, 2 originalSubscribers, 0 subscribers,
            1 payments, 0 payers, weeks, 2 * weeks possiblePayments
        FROM VALUES ('Café', 1), ('cafe ', 2) AS cells(PRODUCT, weeks)"""
    )
    options = {"query_file": f"{tmp_path}/query.sql", "products": ["CAFÉ"]}
    report = build_report(spark, data, collation=LOOSE_COLLATION, **options)
    assert collect_sorted_rows(report, "product", "paymentsRT") == [
        ("cafe ", 1),
        ("cafe ", 2),
    ]
