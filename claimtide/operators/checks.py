"""Declarative data quality checks.

A check can list its violations, and :func:`run_checks` counts them for a whole suite, with all row-level checks in
one scan. Nulls pass every check except :class:`NotNull`.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.functions.times import MICROS_PER_HOUR, micros_between


@dataclass(frozen=True, eq=False)
class Check(ABC):
    """An expectation about one column of a table."""

    name: ClassVar[str]
    column: str

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return the violations; an empty result means the check passes."""


class RowCheck(Check):
    """A check that evaluates each row independently."""

    @abstractmethod
    def violated(self) -> Column:
        """Return a predicate that is true when an in-scope row fails the check."""

    def covered(self) -> Column:
        """Return a predicate that selects the rows in scope for the check."""
        return F.lit(True)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the check."""
        return df.filter(self.covered() & self.violated())

    def failures(self) -> Column:
        """Return an aggregate expression that counts failures in the checked table."""
        return F.count_if(self.covered() & self.violated())


class KeyCheck(Check):
    """A check that evaluates each distinct value. Rows are pre-aggregated by value before any shuffle."""

    @abstractmethod
    def with_failures(self, counts_df: DataFrame) -> DataFrame:
        """Add a ``failures`` count to each distinct value, given its ``row_count``."""

    def judged_values(self, df: DataFrame) -> DataFrame:
        """Return each distinct value of the column, including null, with its ``row_count`` and ``failures``."""
        evaluated_df = self.with_failures(
            df.groupBy(self.column).agg(F.count("*").alias("row_count"))
        )
        failures = F.when(F.col(self.column).isNull(), 0).otherwise(F.col("failures"))
        return evaluated_df.select(self.column, "row_count", failures.alias("failures"))

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the values that fail the check, each with its ``row_count``."""
        return self.judged_values(df).filter("failures > 0").drop("failures")


class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    name = "not_null"

    def violated(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True, eq=False)
class AcceptedRange(RowCheck):
    """Check an inclusive or exclusive ``minimum`` on the rows that match the SQL condition ``where``."""

    name = "accepted_range"
    minimum: float
    inclusive: bool = True
    where: str = "true"

    def covered(self) -> Column:
        return F.expr(self.where)

    def violated(self) -> Column:
        value = F.col(self.column)
        return value < self.minimum if self.inclusive else value <= self.minimum


@dataclass(frozen=True, eq=False)
class AcceptedValues(RowCheck):
    """Check that the column contains only ``values``. Each distinct unexpected value is one failure."""

    name = "accepted_values"
    values: Sequence
    ignore_case: bool = False

    def violated(self) -> Column:
        if self.ignore_case:
            return ~F.lower(self.column).isin([value.lower() for value in self.values])
        return ~F.col(self.column).isin(list(self.values))

    def failures(self) -> Column:
        return F.count_distinct(F.when(self.violated(), F.col(self.column)))


class Unique(KeyCheck):
    """Check that the column has no duplicates. Each duplicated value is one failure."""

    name = "unique"

    def with_failures(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.withColumn("failures", (F.col("row_count") > 1).cast("long"))


@dataclass(frozen=True, eq=False)
class Relationship(KeyCheck):
    """Check referential integrity against the same-named column of ``parent``. Each orphan row is one failure."""

    name = "relationships"
    parent: DataFrame

    def with_failures(self, counts_df: DataFrame) -> DataFrame:
        parent_keys_df = self.parent.select(
            self.column, F.lit(True).alias("is_known")
        ).distinct()
        failures = F.when(F.col("is_known"), 0).otherwise(F.col("row_count"))
        return counts_df.join(parent_keys_df, self.column, "left").withColumn(
            "failures", failures
        )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: ``column_name``, ``check_name``, ``rows_checked``, ``failures`` and ``status``."""

    def build_result(check: Check, rows_checked: Column, failures: Column) -> Column:
        return F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            F.coalesce(rows_checked, F.lit(0)).alias("rows_checked"),
            F.coalesce(failures, F.lit(0)).alias("failures"),
        )

    report_dfs = [
        _aggregate_check_results(
            check.judged_values(df),
            [build_result(check, F.sum("row_count"), F.sum("failures"))],
        )
        for check in checks
        if isinstance(check, KeyCheck)
    ]
    if row_checks := [check for check in checks if isinstance(check, RowCheck)]:
        results = [
            build_result(check, F.count_if(check.covered()), check.failures())
            for check in row_checks
        ]
        report_dfs.append(_aggregate_check_results(df, results))
    return _with_status(reduce(DataFrame.union, report_dfs))


def null_profile(df: DataFrame) -> DataFrame:
    """Run the not-null check on every column, and count the blank strings that the check doesn't catch."""
    results = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("rows_checked"),
            NotNull(name).failures().alias("failures"),
            F.count_if(F.trim(name) == "" if dtype == "string" else F.lit(False)).alias(
                "blank_rows"
            ),
        )
        for name, dtype in df.dtypes
    ]
    return _with_status(_aggregate_check_results(df, results))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null value of a column with its ``row_count``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )


@dataclass(frozen=True)
class Freshness:
    """Warning and error thresholds for the age of a source's latest row."""

    warn_after_hours: float
    error_after_hours: float

    def grade(
        self, df: DataFrame, timestamp: Column, checked_at: Sequence[datetime]
    ) -> DataFrame:
        """Return one row per check time: ``checked_at``, ``newest_at``, ``age_hours`` and ``status``."""
        age = F.col("age_hours")
        status = F.when(age <= self.warn_after_hours, "pass").when(
            age <= self.error_after_hours, "warn"
        )
        return (
            df.agg(F.max(timestamp).alias("newest_at"))
            .select(F.explode(F.lit(list(checked_at))).alias("checked_at"), "newest_at")
            .withColumn(
                "age_hours", micros_between("newest_at", "checked_at") / MICROS_PER_HOUR
            )
            .withColumn("status", status.otherwise("error"))
        )


def _aggregate_check_results(df: DataFrame, results: Sequence[Column]) -> DataFrame:
    """Evaluate the aggregate structs in ``results`` in a single pass over ``df``, returning one row per struct."""
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _with_status(results_df: DataFrame) -> DataFrame:
    return results_df.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )
