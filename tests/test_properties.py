"""Properties: dense keys on arbitrary text, and spend reports adding up to the payment total."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokeyard.operators.surrogate import dense_ids
from spokeyard.plans import pipeline


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(max_size=6)), max_size=40))
def test_dense_ids_number_distinct_values_in_code_point_order(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = sorted((r.id, r.v) for r in dense_ids(df, "v", "id", partitions=3).collect())
    distinct = sorted({v for v in values if v is not None}, key=lambda s: [ord(c) for c in s])
    expected = ([None] if None in values else []) + distinct
    assert got == list(enumerate(expected, start=1))


def test_spend_reports_add_up_to_the_payment_total(spark, small_dir):
    payments = pipeline.silver_views(spark, small_dir)[1]
    total = payments.agg(F.sum(F.col("amount").cast("double"))).first()[0]
    for name in ("spend_by_month", "spend_by_quarter", "spend_by_year"):
        got = getattr(pipeline, name)(spark, small_dir).agg(F.sum("sum_amount")).first()[0]
        groups = getattr(pipeline, name)(spark, small_dir).count()
        assert abs(got - total) <= 0.005 * groups + 1e-6
