"""Declarative model tests. Each test can list its failing rows, and ``report`` counts failures."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar, Literal, Protocol

from pyspark.sql import DataFrame

from doorstep.functions.sql import LiteralValue, literal, aliased_columns, is_in
from doorstep.operators.frames import union_all
from doorstep.operators.joins import lookup_join
from doorstep.operators.key_sets import find_duplicate_keys

# Matches 32-character hex digests, including all surrogate keys, which are shuffled as 16 bytes.
_IS_DIGEST = "octet_length(value) = 32 AND lower(hex(unhex(value))) <=> value"


class Catalog(Protocol):
    """A lookup from model name to DataFrame, such as ``Models`` or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class ModelTest(ABC):
    """Base class for a data quality test on one column of a model.

    Attributes:
        where: A SQL predicate that filters the rows under test.
        severity: The status to report if the test fails.
    """

    kind: ClassVar[str]
    model: str
    column: str
    _: KW_ONLY
    where: str = "true"
    severity: Literal["error", "warn"] = "error"

    @property
    def name(self) -> str:
        """The test identifier, such as ``unique:dim_zone.zone_key``."""
        return f"{self.kind}:{self.model}.{self.column}"

    @abstractmethod
    def offenders(self, models: Catalog) -> DataFrame:
        """Return one row per failure."""

    def _rows_with_values(self, models: Catalog) -> DataFrame:
        return models[self.model].where(f"({self.where}) AND {self.column} IS NOT NULL")


@dataclass(frozen=True)
class Unique(ModelTest):
    """Check that the column is unique, alone or as a composite key with ``together_with``."""

    kind = "unique"
    together_with: tuple[str, ...] = ()

    def offenders(self, models: Catalog) -> DataFrame:
        duplicates = find_duplicate_keys(
            self._rows_with_values(models), [*self.together_with, self.column]
        )
        return duplicates.select(self.column, *self.together_with, "count")


@dataclass(frozen=True)
class Relationship(ModelTest):
    """Check that every non-null foreign key exists in ``parent_column`` of the ``parent`` model."""

    kind = "relationships"
    parent: str
    parent_column: str

    def offenders(self, models: Catalog) -> DataFrame:
        parent_df = models[self.parent].selectExpr(
            f"{self.parent_column} AS {self.column}"
        )
        return lookup_join(
            self._rows_with_values(models), parent_df, self.column, how="left_anti"
        )


@dataclass(frozen=True)
class RowTest(ModelTest):
    """Base class for row-level tests. All row-level tests on a model share one scan."""

    @property
    @abstractmethod
    def rule(self) -> str:
        """The SQL predicate that rows must satisfy. A null result counts as a pass."""

    @property
    def is_offender(self) -> str:
        """The SQL predicate for rows that match ``where`` and violate the rule."""
        return f"({self.where}) AND NOT ({self.rule})"

    def offenders(self, models: Catalog) -> DataFrame:
        return models[self.model].where(self.is_offender)


@dataclass(frozen=True)
class NotNull(RowTest):
    """Check that the column contains no nulls."""

    kind = "not_null"

    @property
    def rule(self) -> str:
        return f"{self.column} IS NOT NULL"


@dataclass(frozen=True)
class AcceptedValues(RowTest):
    """Check that every value is one of ``values``."""

    kind = "accepted_values"
    values: Sequence[LiteralValue]

    @property
    def rule(self) -> str:
        return is_in(self.column, self.values)


@dataclass(frozen=True)
class InRange(RowTest):
    """Check that every value is between ``lowest`` and ``highest``, inclusive."""

    kind = "range"
    lowest: float
    highest: float

    @property
    def rule(self) -> str:
        return (
            f"{self.column} BETWEEN {literal(self.lowest)} AND {literal(self.highest)}"
        )


@dataclass(frozen=True)
class Expression(RowTest):
    """Check that every row satisfies a SQL ``condition``."""

    kind = "expression"
    condition: str

    @property
    def rule(self) -> str:
        return self.condition


def report(tests: Iterable[ModelTest], models: Catalog) -> DataFrame:
    """Return one row per test with its ``failures`` and ``test_status`` (pass, warn or error)."""
    results = []
    key_tests = []
    row_tests = defaultdict(list)
    for test in tests:
        if isinstance(test, RowTest):
            row_tests[test.model].append(
                _result_struct(test, f"count_if({test.is_offender})")
            )
        elif isinstance(test, Unique) and test.together_with:
            results.append(
                _explode_results(
                    test.offenders(models), [_result_struct(test, "count(*)")]
                )
            )
        else:
            key_tests.append(test)
    results += [
        _explode_results(models[model], structs) for model, structs in row_tests.items()
    ]
    return union_all(
        [*results, _run_key_tests(key_tests, models)] if key_tests else results
    )


def _run_key_tests(
    tests: Sequence[Unique | Relationship], models: Catalog
) -> DataFrame:
    """Run all single-column key tests with one scan per model and one aggregation by value.

    Map-side partial aggregation means a frequently repeated key is shuffled only once per task.
    Tests on a key and on the foreign keys referencing it form a family and share the same groups.
    """
    tests_by_key = defaultdict(list)
    exprs_by_model = defaultdict(list)
    structs = []
    for test in tests:
        is_foreign_key = isinstance(test, Relationship)
        key = (
            (test.parent, test.parent_column)
            if is_foreign_key
            else (test.model, test.column)
        )
        tests_by_key[key].append(test)
    for family_id, ((model, column), family_tests) in enumerate(tests_by_key.items()):
        if any(isinstance(test, Relationship) for test in family_tests):
            exprs_by_model[model].append(f"{family_id}, string({column}), -1")
        for index, test in enumerate(family_tests):
            value_expr = f"IF({test.where}, string({test.column}), NULL)"
            exprs_by_model[test.model].append(f"{family_id}, {value_expr}, {index}")
            failures = (
                f"{'orphans' if isinstance(test, Relationship) else 'repeats'}_{index}"
            )
            structs.append(
                _result_struct(
                    test, f"coalesce(max(IF(family = {family_id}, {failures}, 0)), 0)"
                )
            )
    unpivoted_dfs = (
        models[model].selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (family, value, place)"
        )
        for model, exprs in exprs_by_model.items()
    )
    indices = range(max(map(len, tests_by_key.values())))
    value_counts = {f"uses_{index}": f"count_if(place = {index})" for index in indices}
    duplicate_counts = {
        f"repeats_{index}": f"count_if(uses_{index} > 1)" for index in indices
    }
    orphan_counts = {
        f"orphans_{index}": f"sum(IF(is_known, 0, uses_{index}))" for index in indices
    }
    per_family = (
        union_all(unpivoted_dfs)
        .where("value IS NOT NULL")
        .selectExpr("*", f"{_IS_DIGEST} AS is_hex")
        .groupBy(
            "family",
            "is_hex",
            *aliased_columns(packed="IF(is_hex, unhex(value), binary(value))"),
        )
        .agg(*aliased_columns(is_known="bool_or(place = -1)", **value_counts))
        .groupBy("family")
        .agg(*aliased_columns(**duplicate_counts, **orphan_counts))
    )
    return _explode_results(per_family, structs)


def _result_struct(test: ModelTest, failures_expr: str) -> str:
    return f"""
        struct({literal(test.kind)} AS test_kind,
               {literal(test.model)} AS model_name,
               {literal(test.column)} AS column_name,
               {failures_expr} AS failures,
               IF({failures_expr} = 0, 'pass', {literal(test.severity)}) AS test_status)"""


def _explode_results(df: DataFrame, structs: Sequence[str]) -> DataFrame:
    return df.selectExpr(f"inline(array({', '.join(structs)}))")
