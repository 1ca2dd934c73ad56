"""Quality rules: every rule type seen passing and failing; key tests."""

from pyspark.sql import functions as F

from playmart.quality import rules
from playmart.quality.rules import gate_passes, key_test, validate


def results(df, suite):
    return {(r.rule, r.column_name): (r.observed, r.passed) for r in validate(df, suite).collect()}


def test_each_rule_type_fails(spark):
    df = spark.createDataFrame(
        [("a", 2.0, 1), ("a", None, 2), (None, 0.5, 3)], "id string, x double, n int"
    )
    suite = [
        rules.exists("missing"),
        rules.not_null("id"),
        rules.between("x", 0, 1),
        rules.unique("id"),
        rules.of_type("n", "DOUBLE_PRECISION"),
        rules.row_count(min_value=10),
        rules.not_null("missing"),
        {"expectation_type": "expect_something_unknown", "kwargs": {"column": "x"}},
    ]
    got = results(df, suite)
    assert got[("exists", "missing")] == (0.0, False)
    assert got[("not_null", "id")][1] is False and abs(got[("not_null", "id")][0] - 2 / 3) < 1e-12
    assert got[("between", "x")] == (0.5, False)
    assert got[("unique", "id")] == (1.0, False)
    assert got[("type", "n")] == (0.0, False)
    assert got[("row_count", None)] == (3.0, False)
    assert got[("not_null", "missing")] == (None, False)
    assert got[("expect_something_unknown", "x")][1] is False
    assert not gate_passes(validate(df, suite))


def test_each_rule_type_passes(spark):
    df = spark.createDataFrame([("a", 0.5, 1.0), ("b", float("nan"), 2.0)], "id string, x double, n double")
    suite = [
        rules.exists("id"), rules.not_null("id"), rules.between("x", 0, 1, mostly=0.5),
        rules.unique("id"), rules.of_type("n", "DOUBLE_PRECISION"), rules.row_count(min_value=2, max_value=2),
    ]
    got = results(df, suite)
    assert all(passed for _, passed in got.values())
    assert got[("between", "x")][0] == 0.5  # NaN is outside the bounds
    assert gate_passes(validate(df, suite))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "id string")
    got = results(empty, [rules.not_null("id")])
    assert got[("not_null", "id")] == (0.0, False)
    kt = key_test(empty, "t", "id", "unique").first()
    assert kt.violations == 0 and kt.passed
    kt = key_test(empty, "t", "id", "not_null").first()
    assert kt.violations == 0 and kt.passed


def test_key_tests_count_repeated_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("b",), ("c",), (None,)], "id string")
    assert key_test(df, "t", "id", "unique").first().violations == 2
    assert key_test(df, "t", "id", "not_null").first().violations == 1


def test_suite_runs_as_one_aggregate(spark):
    df = spark.range(10).withColumn("x", F.col("id") * 1.0)
    plan = validate(df, [rules.not_null("x"), rules.between("x", 0, 5), rules.row_count(1)])
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("HashAggregate") <= 2


def test_grouped_key_tests_match_single_tests(spark):
    from playmart.quality.rules import key_tests_for

    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("b",), ("c",), (None,), (None,)], "id string")
    got = {r.test: (r.violations, r.passed) for r in key_tests_for(df, "t", "id").collect()}
    assert got == {"not_null": (2, False), "unique": (2, False)}
    empty = {r.test: (r.violations, r.passed) for r in key_tests_for(spark.createDataFrame([], "id string"), "t", "id").collect()}
    assert empty == {"not_null": (0, True), "unique": (0, True)}
