"""Data-quality checks that report every result instead of stopping at the first failure.

Each check is a one-row DataFrame of ``check_name``, what was observed,
the comparison, what was expected and whether it passed; a suite is their
union, evaluated as one job.  Thresholds are parameters; the defaults are
the figures the warehouse's original assertion suite used on its own data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from spokeyard import schemas
from spokeyard.plans.pipeline import Warehouse, silver_views
from spokeyard.plans import reports, silver
from spokeyard.session import configure, new_work_root
from spokeyard.sources.feeds import Feeds
from spokeyard.sources.storage import TableStore

# Row-count thresholds: report, comparison, expected rows.
ROW_COUNT_RULES = [
    ("duration_by_weekday", "<=", 7),
    ("duration_by_hour", "<=", 24),
    ("duration_by_start_station", "=", 74),
    ("duration_by_end_station", "=", 67),
    ("duration_by_membership", "=", 2),
    ("spend_by_month", "<=", 12),
    ("spend_by_quarter", "=", 4),
]

# Extreme-value thresholds: check, report, column, min or max, comparison, expected.
EXTREME_RULES = [
    ("max_rider_age", "duration_by_age", "rider_age", "max", "<=", 71.0),
    ("max_year", "spend_by_year", "year", "max", "<=", 2022.0),
    ("min_age_at_start", "spend_by_signup_age", "age_at_start", "min", "=", 7.0),
    ("max_number_of_rides", "member_spend_by_rides", "number_of_rides", "max", "=", 2.0),
    ("max_sum_amount_till_now", "member_spend_by_minutes", "sum_amount_till_now", "max", "=", 927.0),
]

# Payment control total and its relative tolerance.
PAYMENT_CONTROL_TOTAL = 19457105.250142574
CONTROL_TOLERANCE = 1e-9

SCHEMA_CHECKS = StructType([
    StructField("check_name", StringType()),
    StructField("observed", StringType()),
    StructField("expected", StringType()),
    StructField("passed", BooleanType()),
])


def _compare(observed: Column, op: str, expected: Column) -> Column:
    ops = {"<=": observed <= expected, "=": observed == expected, "<": observed < expected,
           ">=": observed >= expected, ">": observed > expected}
    return F.coalesce(ops[op], F.lit(False))


def row_count_check(name: str, df: DataFrame, op: str, expected: int) -> DataFrame:
    observed = F.count(F.lit(1))
    return df.agg(observed.alias("observed")).select(
        F.lit(name).alias("check_name"), F.col("observed").cast("bigint").alias("observed"),
        F.lit(op).alias("comparison"), F.lit(expected).cast("bigint").alias("expected"),
        _compare(F.col("observed"), op, F.lit(expected)).alias("passed"),
    )


def extreme_check(name: str, df: DataFrame, column: str, which: str, op: str, expected: float) -> DataFrame:
    value = F.col(column).try_cast("double")
    agg = F.max(value) if which == "max" else F.min(value)
    return df.agg(agg.alias("observed")).select(
        F.lit(name).alias("check_name"), F.col("observed"), F.lit(op).alias("comparison"),
        F.lit(expected).cast("double").alias("expected"),
        _compare(F.col("observed"), op, F.lit(expected)).alias("passed"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_count_checks(report_frames: dict[str, DataFrame], rules=ROW_COUNT_RULES) -> DataFrame:
    return _union([row_count_check(name, report_frames[name], op, exp) for name, op, exp in rules])


def extreme_checks(report_frames: dict[str, DataFrame], rules=EXTREME_RULES) -> DataFrame:
    return _union([extreme_check(name, report_frames[rep], col, which, op, exp) for name, rep, col, which, op, exp in rules])


def control_total_check(fact_payment: DataFrame, expected: float = PAYMENT_CONTROL_TOTAL, tolerance: float = CONTROL_TOLERANCE) -> DataFrame:
    observed = F.sum(F.col("amount").cast("double"))
    return fact_payment.agg(observed.alias("observed")).select(
        F.lit("payment_amount_total").alias("check_name"), "observed", F.lit(expected).alias("expected"),
        F.coalesce(F.abs(F.col("observed") - F.lit(expected)) <= F.lit(abs(expected) * tolerance), F.lit(False)).alias("passed"),
    )


def schema_checks(spark: SparkSession, stored: dict[str, DataFrame], declared: dict[str, StructType] = schemas.GOLD) -> DataFrame:
    """Compare each stored table's names, order, types and nullability with its declaration.

    Schemas are metadata, so the comparison runs on the driver over the
    tables' declared and stored schemas only; no data is read.
    """
    rows = []
    for name, want in declared.items():
        got = stored[name].schema
        same = [(f.name, f.dataType) for f in got.fields] == [(f.name, f.dataType) for f in want.fields]
        rows.append((f"schema_{name}", schemas.describe(got), schemas.describe(want), same and all(f.nullable for f in got.fields)))
    return spark.createDataFrame(rows, SCHEMA_CHECKS)


def _feed_reports(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    """The reports from the feeds, with the typed trip and payment views stored
    once (columnar, in a new work folder) so the several reports a suite
    checks do not each re-scan and re-parse the feeds."""
    configure(spark)
    trips, payments, riders, stations = silver_views(spark, feed_dir)
    store = TableStore(spark, new_work_root(spark, "checks"))
    trips = store.write(trips, "trip_view", declared=trips.schema)
    payments = store.write(payments, "payment_view", declared=payments.schema)
    return reports.all_reports(trips, payments, riders, stations)


def check_row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row-count checks on the reports computed from the feeds."""
    return row_count_checks(_feed_reports(spark, feed_dir))


def check_extremes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Minimum and maximum checks on report columns computed from the feeds."""
    return extreme_checks(_feed_reports(spark, feed_dir))


def check_control_total(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The payment fact's amount total against the control total."""
    configure(spark)
    # The fact keeps every typed payment and its amount, so the payments alone give its total.
    return control_total_check(silver.type_payments(Feeds(spark, feed_dir).payment))


def check_schemas(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build and store gold, then check each stored table's schema."""
    configure(spark)
    wh = Warehouse(spark, feed_dir)
    wh.gold_build()
    return schema_checks(spark, {name: wh.store.read(name) for name in schemas.GOLD})


def run_assertions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build and store gold, then evaluate all nineteen assertions over the stored tables."""
    configure(spark)
    wh = Warehouse(spark, feed_dir)
    wh.gold_build()
    stored = {name: wh.store.read(name) for name in schemas.GOLD}
    frames = wh.gold_reports()
    parts = [
        schema_checks(spark, stored).select("check_name", "passed"),
        row_count_checks(frames).select("check_name", "passed"),
        extreme_checks(frames).select("check_name", "passed"),
    ]
    return _union(parts)
