"""Tests for synthetic data generation: IDs, value ranges, distributions and reproducibility."""

import math
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgermatch import write_dataset
from ledgermatch.plans.synthetic.records import (
    make_claims,
    make_invoices,
    make_ledger,
    make_patients,
)
from ledgermatch.sources.tables import read_tables
from tests.support.rows import collect_tuples

PATIENT_COUNT = 10_500


@pytest.fixture(scope="module")
def generated(sliced_spark, tmp_path_factory):
    dataset = write_dataset(
        sliced_spark, PATIENT_COUNT, str(tmp_path_factory.mktemp("synthetic"))
    )
    tables = [
        df.toArrow().to_pandas()
        for df in (dataset.patients, dataset.claims, dataset.invoices)
    ]
    return *tables, dataset.profile


def assert_proportions(values, expected):
    observed = values.value_counts(normalize=True)
    if isinstance(expected, int):
        assert len(observed) == expected
        expected = dict.fromkeys(observed.index, 1 / expected)
    assert set(observed.index) == set(expected)
    for category, proportion in expected.items():
        standard_error = math.sqrt(proportion * (1 - proportion) / len(values))
        assert observed[category] == pytest.approx(proportion, abs=4 * standard_error)


def test_ids_are_contiguous_and_ordered_by_parent_id(generated):
    patients, claims, invoices, profile = generated
    assert set(patients.patient_id) == {
        f"P{n:04d}" for n in range(1, PATIENT_COUNT + 1)
    }
    for children, parents, id_format in (
        (claims, patients, "C{:06d}"),
        (invoices, claims, "I{:07d}"),
    ):
        key, parent_key = children.columns[:2]
        sorted_children = children.set_index(key).loc[
            [id_format.format(n) for n in range(1, len(children) + 1)]
        ]
        assert sorted_children[parent_key].str[1:].astype(int).is_monotonic_increasing
        assert set(children[parent_key]) == set(parents[parent_key])
    assert not any(df.isna().any(axis=None) for df in (patients, claims, invoices))
    assert list(profile.values())[:3] == [PATIENT_COUNT, len(claims), len(invoices)]


def test_patient_distributions(generated):
    patients = generated[0]
    assert set(patients.age) == set(range(18, 91))
    assert patients.age.mean() == pytest.approx(54, abs=1)
    assert_proportions(patients.state, 20)
    assert_proportions(patients.insurance_plan, 6)


def test_claim_distributions(generated):
    _, claims, _, profile = generated
    charges = claims.charges_amount.astype(float)
    benefit = claims.benefit_amount.astype(float)
    assert set(claims.patient_id.value_counts()) == set(range(2, 21))
    assert profile["claims_per_patient"] == pytest.approx(11, abs=0.3)
    assert (claims.date_of_service.min(), claims.date_of_service.max()) == (
        date(2023, 1, 1),
        date(2024, 12, 31),
    )
    assert (
        charges.between(100, 5000).all()
        and benefit.between(charges / 2 - 0.005, charges).all()
    )
    assert (charges.mean(), benefit.mean()) == pytest.approx((2550, 1912.5), rel=0.015)
    assert abs(charges.corr(benefit / charges)) < 0.02
    assert_proportions(
        claims.claim_status, {"Approved": 0.7, "Pending": 0.2, "Denied": 0.1}
    )
    assert_proportions(claims.provider_name, 9)
    assert_proportions(claims.insurance_company, 6)


def test_invoice_distributions(generated):
    _, claims, invoices, profile = generated
    values = invoices.transaction_value.astype(float)
    invoices_with_claims = invoices.merge(claims, on="claim_id")
    lags = pd.to_datetime(invoices_with_claims.invoice_date) - pd.to_datetime(
        invoices_with_claims.date_of_service
    )
    assert set(lags.dt.days) == set(range(1, 61))
    assert set(invoices.claim_id.value_counts()) == set(range(1, 6))
    assert profile["invoices_per_claim"] == pytest.approx(3, abs=0.03)
    assert values.between(-500, 2000).all() and values.mean() == pytest.approx(
        712.5, abs=10
    )
    assert_proportions(values == 0, {True: 0.05, False: 0.95})
    assert_proportions(invoices.type_of_bill, {"fee": 0.5, "procedure payment": 0.5})
    assert_proportions(
        invoices.payment_status, {"Paid": 0.7, "Pending": 0.2, "Overdue": 0.1}
    )
    assert_proportions(invoices.payment_method, 5)


def test_same_seed_generates_same_rows_regardless_of_partitioning(
    spark, sliced_spark, data_dirs
):
    base, split = (
        read_tables(session, data_dirs["odd"], "patients", "claims")
        for session in (spark, sliced_spark)
    )
    for generate, base_df, split_df in zip((make_claims, make_invoices), base, split):
        expected = collect_tuples(generate(base_df))
        assert (
            collect_tuples(
                generate(split_df.repartition(7).sortWithinPartitions(F.rand()))
            )
            == expected
        )
        assert collect_tuples(generate(base_df, seed=43)) != expected


def test_patients_can_have_zero_claims(spark):
    claims = collect_tuples(
        make_claims(make_patients(spark, 50), per_patient=(0, 1)), "claim_id patient_id"
    )
    assert 0 < len(claims) == len({patient_id for _, patient_id in claims}) < 50
    assert [claim_id for claim_id, _ in claims] == [
        f"C{n:06d}" for n in range(1, len(claims) + 1)
    ]


def test_make_ledger_matches_table_by_table_generation(spark):
    claims, invoices = make_ledger(spark, 2500)
    assert collect_tuples(claims) == collect_tuples(
        make_claims(make_patients(spark, 2500))
    )
    assert collect_tuples(invoices) == collect_tuples(make_invoices(claims))
