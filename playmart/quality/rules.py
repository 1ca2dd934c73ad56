"""Rule suites evaluated in one aggregate per table.

A suite is a list of `{"expectation_type": ..., "kwargs": {...}}` entries in
the Great Expectations JSON format. All rules of a suite become columns of a
single `agg`, so the table is scanned once however many rules there are; the
one-row result is unpivoted into `(rule, column_name, observed, passed)`
without leaving Spark.

Rule types, by their short name in the output:
    exists     column present (observed 1 or 0)
    type       column has the stated type (observed 1 or 0)
    not_null   share of non-NULL values >= mostly; an empty table scores 0
    between    share of non-NULL values inside [min, max] >= mostly
    unique     no non-NULL value twice (observed: repeated rows)
    row_count  rows >= min (and <= max when given)
A rule on a missing column fails and the other rules still run. An unknown
rule type fails.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULE_NAMES = {
    "expect_column_to_exist": "exists",
    "expect_column_values_to_be_of_type": "type",
    "expect_column_values_to_not_be_null": "not_null",
    "expect_column_values_to_be_between": "between",
    "expect_column_values_to_be_unique": "unique",
    "expect_table_row_count_to_be_between": "row_count",
}

# Type names a suite may use, mapped to Spark types.
TYPE_NAMES = {
    "DOUBLE_PRECISION": T.DoubleType(), "DOUBLE": T.DoubleType(), "FLOAT8": T.DoubleType(),
    "FLOAT": T.DoubleType(), "REAL": T.FloatType(), "FLOAT4": T.FloatType(),
    "INTEGER": T.IntegerType(), "INT": T.IntegerType(), "BIGINT": T.LongType(),
    "TEXT": T.StringType(), "VARCHAR": T.StringType(), "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(), "TIMESTAMP": T.TimestampType(), "DATE": T.DateType(),
}

RESULT_SCHEMA = "rule string, column_name string, observed double, passed boolean"


def load_suite(path: str) -> list[dict]:
    """The expectations of a Great Expectations JSON suite file."""
    with open(path, encoding="utf-8") as fh:
        return json.load(fh)["expectations"]


def _rule(kind: str, **kwargs) -> dict:
    inverse = {v: k for k, v in RULE_NAMES.items()}
    return {"expectation_type": inverse[kind], "kwargs": kwargs}


def exists(column):
    return _rule("exists", column=column)


def not_null(column, mostly=1.0):
    return _rule("not_null", column=column, mostly=mostly)


def between(column, min_value, max_value, mostly=1.0):
    return _rule("between", column=column, min_value=min_value, max_value=max_value, mostly=mostly)


def unique(column):
    return _rule("unique", column=column)


def of_type(column, type_):
    return _rule("type", column=column, type_=type_)


def row_count(min_value=0, max_value=None):
    return _rule("row_count", min_value=min_value, max_value=max_value)


def _row(rule: str, column: str | None, observed: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(column).cast("string").alias("column_name"),
        observed.cast("double").alias("observed"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def validate(df: DataFrame, suite: Sequence[dict]) -> DataFrame:
    """Evaluate every rule of `suite` on `df` in one aggregate.

    Returns one row per rule: `rule, column_name, observed, passed`.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs: list[Column] = []
    rows: list = []  # each entry builds the result struct from the agg row

    def agg(expr: Column) -> str:
        name = f"_m{len(aggs)}"
        aggs.append(expr.alias(name))
        return name

    total = agg(F.count(F.lit(1)))
    for spec in suite:
        kind = RULE_NAMES.get(spec.get("expectation_type"), spec.get("expectation_type"))
        kw = dict(spec.get("kwargs", {}))
        col = kw.get("column")
        if kind not in RULE_NAMES.values():
            rows.append(lambda kind=kind, col=col: _row(str(kind), col, F.lit(None), F.lit(False)))
            continue
        if col is not None and col not in fields:
            rows.append(lambda kind=kind, col=col: _row(kind, col, F.lit(0.0) if kind in ("exists", "type") else F.lit(None), F.lit(False)))
            continue
        if kind == "exists":
            rows.append(lambda col=col: _row("exists", col, F.lit(1.0), F.lit(True)))
        elif kind == "type":
            wanted = TYPE_NAMES.get(str(kw.get("type_")).upper())
            ok = wanted is not None and fields[col] == wanted
            rows.append(lambda col=col, ok=ok: _row("type", col, F.lit(1.0 if ok else 0.0), F.lit(ok)))
        elif kind == "not_null":
            present = agg(F.count(F.col(col)))
            mostly = float(kw.get("mostly", 1.0))

            def build(col=col, present=present, mostly=mostly):
                share = F.when(F.col(total) > 0, F.col(present) / F.col(total)).otherwise(F.lit(0.0))
                return _row("not_null", col, share, share >= mostly)

            rows.append(build)
        elif kind == "between":
            c = F.col(col)
            lo, hi = kw.get("min_value"), kw.get("max_value")
            inside = F.lit(True)
            if lo is not None:
                inside = inside & (c >= F.lit(lo))
            if hi is not None:
                inside = inside & (c <= F.lit(hi))
            present = agg(F.count(c))
            hits = agg(F.count_if(c.isNotNull() & inside))
            mostly = float(kw.get("mostly", 1.0))

            def build(col=col, present=present, hits=hits, mostly=mostly):
                share = F.when(F.col(present) > 0, F.col(hits) / F.col(present))
                return _row("between", col, share, F.when(share.isNull(), True).otherwise(share >= mostly))

            rows.append(build)
        elif kind == "unique":
            present = agg(F.count(F.col(col)))
            distinct = agg(F.count_distinct(F.col(col)))

            def build(col=col, present=present, distinct=distinct):
                repeated = F.col(present) - F.col(distinct)
                return _row("unique", col, repeated, repeated == 0)

            rows.append(build)
        elif kind == "row_count":
            lo, hi = kw.get("min_value"), kw.get("max_value")

            def build(lo=lo, hi=hi):
                ok = F.lit(True)
                if lo is not None:
                    ok = ok & (F.col(total) >= F.lit(lo))
                if hi is not None:
                    ok = ok & (F.col(total) <= F.lit(hi))
                return _row("row_count", None, F.col(total), ok)

            rows.append(build)
    measured = df.agg(*aggs)
    return measured.select(F.inline(F.array(*[build() for build in rows]))).select(
        "rule", "column_name", "observed", "passed"
    )


def gate_passes(results: DataFrame) -> bool:
    """True when every rule passed (an action: runs the suite's aggregate)."""
    return results.filter(~F.col("passed")).limit(1).count() == 0


def key_test(df: DataFrame, table: str, column: str, test: str) -> DataFrame:
    """Violations of one key test as a one-row DataFrame.

    not_null counts NULL keys; unique counts distinct non-NULL keys occurring
    more than once (a grouped count, so no key's rows meet in one task beyond
    their partial counts). An empty table passes.
    """
    c = F.col(column)
    if test == "not_null":
        v = df.agg(F.count_if(c.isNull()).alias("violations"))
    elif test == "unique":
        v = (
            df.filter(c.isNotNull())
            .groupBy(c)
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.count_if(F.col("_n") > 1).alias("violations"))
        )
    else:
        raise ValueError(f"unknown key test {test!r}")
    return v.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(test).alias("test"),
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def key_tests_for(df: DataFrame, table: str, column: str, tests: Sequence[str] = ("not_null", "unique")) -> DataFrame:
    """Several key tests of one column from a single grouped pass.

    Rows are counted per key value (a partial aggregate, so a repeated key
    costs one row per task); NULL rows and repeated values are then read off
    the per-key counts. Returns one row per test, as `key_test`.
    """
    per_key = df.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    counts = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).alias("not_null"),
        F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).alias("unique"),
    )
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(test).alias("test"),
            F.col(test).cast("bigint").alias("violations"),
            (F.col(test) == 0).alias("passed"),
        )
        for test in tests
    ]
    return counts.select(F.inline(F.array(*rows)))
