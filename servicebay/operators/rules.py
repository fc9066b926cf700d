"""Validate rows against an ordered list of rules and report each row's first violation.

A condition that evaluates to null does not count as a violation.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    raise_error,
    when,
)

from servicebay.functions.logic import any_of, is_true, all_not_null
from servicebay.operators.joins import (
    broadcast_if_small,
    look_up_salted,
    shared,
    with_membership,
    with_memberships,
)
from servicebay.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class Check:
    """A row-level rule that fails when `condition` is true, unless the row matches `exempt`.

    As with all rules, the error message lists the values of `columns` followed by `problem`.
    """

    name: str
    columns: Sequence[str]
    condition: Column
    problem: str
    exempt: DataFrame | None = None

    @property
    def lookup(self) -> DataFrame | None:
        return self.exempt

    def broken(self, in_lookup: Column) -> Column:
        return self.condition & ~in_lookup


@dataclass(frozen=True, eq=False)
class Reference:
    """A foreign key constraint: the row's values must exist in the same-named columns of `lookup`.

    `target` describes the referenced entity. Null keys pass unless the reference is `required`.
    `derived` defines expressions for lookup columns that the row does not have.
    """

    name: str
    columns: Sequence[str]
    lookup: DataFrame
    target: str
    required: bool = False
    derived: Mapping[str, Column] = field(default_factory=dict)

    @property
    def problem(self) -> str:
        return f"no such {self.target}"

    def broken(self, in_lookup: Column) -> Column:
        return (
            ~in_lookup
            if self.required
            else ~in_lookup & all_not_null(self.lookup.columns)
        )


@dataclass(frozen=True, eq=False)
class Unique:
    """A unique constraint: a row must not share `columns` with another otherwise valid row.

    With `first_by`, a row conflicts only with rows that have a lower value in that column, so the
    first is kept. Without it, all duplicates fail. Keys already in `taken` always conflict. The
    constraint applies only to rows matching `among` and is scoped by the `within` columns.
    """

    name: str | Column
    columns: Sequence[str]
    first_by: str | None = None
    taken: DataFrame | None = None
    among: Column | bool = True
    within: Sequence[str] = ()
    problem: str = "already in use"

    @property
    def key(self) -> list[str]:
        return [*self.within, *self.columns]

    @property
    def competes(self) -> Column:
        return all_not_null(self.columns) & self.among

    @cached_property
    def lookup(self) -> DataFrame | None:
        return None if self.taken is None else self.taken.select(*self.columns)

    def broken(self, in_lookup: Column) -> Column:
        return self.competes & in_lookup

    def contested(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return the duplicate keys among the rows that the constraint applies to."""
        return (
            df.where(self.competes)
            .groupBy(self.key)
            .agg(count("*").alias("_rows"), *aggregates)
            .where(col("_rows") > 1)
            .drop("_rows")
        )

    def settle(self, df: DataFrame, flag_col: str, sound: Column) -> DataFrame:
        """Also set `flag_col` on rows that conflict with a valid row, as defined by `sound`."""
        if self.first_by:
            conflict_agg = F.min(when(sound, col(self.first_by)))
            is_duplicate = col("_rival") < col(self.first_by)
        else:
            conflict_agg = count_if(sound)
            is_duplicate = col("_rival") > sound.cast("int")
        duplicate_keys = broadcast_if_small(
            self.contested(df, conflict_agg.alias("_rival"))
        )
        return (
            look_up_salted(df, duplicate_keys, self.key, "left")
            .withColumn(flag_col, col(flag_col) | is_true(self.competes & is_duplicate))
            .drop("_rival")
        )


Rule = Check | Reference | Unique


def validate_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `rule` and `message` of each row's first violation; both are null for valid rows."""
    return audit_rows(df, rules).drop("broken_rules")


def audit_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Validate like `validate_rows`, and also list all violations in `broken_rules`."""
    if any(rule.lookup is not None for rule in rules):
        df = shared(df)
    return _resolve_violations(_with_rule_flags(df, rules), rules, df.columns)


def find_suspect_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Validate a large, mostly valid table and return only the suspect rows.

    A row is suspect if it violates a rule or shares a unique key; all others are valid. The result
    is deduplicated, with the row count in `copies`, all violations in `broken_rules`, and the first
    violation in `rule` and `message`. The last two are null if the row turns out to be valid.
    """
    return _validate_distinct_rows(_with_suspect_flag(df, rules), rules, df.columns)


def split_valid_and_suspect(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, DataFrame]:
    """Return the non-suspect rows and the result of `find_suspect_rows`.

    The flagged rows are materialized once, so each read of the first DataFrame is a plain scan.
    """
    flagged = materialize(_with_suspect_flag(df, rules))
    valid_df = flagged.where(~col("_in_doubt")).select(df.columns)
    return valid_df, _validate_distinct_rows(flagged, rules, df.columns)


class RuleViolation(ValueError):
    """Raised when a row in an atomic write violates a rule. No data is published."""


def raise_on_fatal(
    rejected: DataFrame, table: str, is_fatal: Column | bool = True
) -> DataFrame:
    """Make evaluating a fatal row of `rejected` fail the task with that row's message.

    Writing the result in place of a quarantine table makes a commit strict without an extra pass.
    """
    message = format_string("%s breaks %s: %s", lit(table), "rule", "message")
    error_expr = when(isnotnull("rule") & is_fatal, raise_error(message))
    return rejected.withColumn("message", error_expr.otherwise(col("message")))


@contextmanager
def raising_violations() -> Iterator[None]:
    """Re-raise job failures caused by `raise_on_fatal` as `RuleViolation`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = re.search(
            r"(?s)USER_RAISED_EXCEPTION] (\S+ breaks .*?) SQLSTATE", str(error)
        )
        if not match:
            raise
        raise RuleViolation(match[1]) from error


def _flag_names(rules: Sequence[Rule]) -> list[str]:
    return [f"_breaks_{index}" for index in range(len(rules))]


def _with_rule_flags(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a violation flag per rule. `_resolve_violations` handles duplicate keys within `df`."""
    references = [rule for rule in rules if isinstance(rule, Reference)]
    derived = {
        name: value for rule in references for name, value in rule.derived.items()
    }
    keys = df.withColumns(derived)
    parents = {f"_parent_{index}": rule.lookup for index, rule in enumerate(references)}
    joined = with_memberships(keys, parents)
    in_lookup = {id(None): lit(False)} | {
        id(lookup): col(flag) for flag, lookup in parents.items()
    }
    for rule in rules:
        if id(rule.lookup) not in in_lookup:
            flag = f"_found_{len(in_lookup)}"
            joined = with_membership(
                joined, rule.lookup, flag, usually=False, keys=keys
            )
            in_lookup[id(rule.lookup)] = col(flag)
    flags = [
        is_true(rule.broken(in_lookup[id(rule.lookup)])).alias(flag)
        for flag, rule in zip(_flag_names(rules), rules)
    ]
    return joined.select(*df.columns, *flags)


def _with_suspect_flag(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the rule flags and `_in_doubt`, which marks rows with a violation or a duplicate key."""
    flagged = _with_rule_flags(df, rules)
    flags = _flag_names(rules)
    suspect_flags = list(flags)
    for flag, rule in zip(flags, rules):
        if isinstance(rule, Unique):
            suspect_flags.append(f"{flag}_contested")
            duplicate_keys = shared(rule.contested(df))
            flagged = with_membership(
                flagged, duplicate_keys, suspect_flags[-1], usually=False, keys=df
            )
    is_suspect = is_true(any_of(col(name) for name in suspect_flags))
    return flagged.select(*df.columns, *flags, is_suspect.alias("_in_doubt"))


def _validate_distinct_rows(
    flagged: DataFrame, rules: Sequence[Rule], columns: Sequence[str]
) -> DataFrame:
    grouped = flagged.where("_in_doubt").groupBy(*columns, *_flag_names(rules))
    return _resolve_violations(
        grouped.agg(count("*").alias("copies")), rules, [*columns, "copies"]
    )


def _resolve_violations(
    flagged: DataFrame, rules: Sequence[Rule], columns: Sequence[str]
) -> DataFrame:
    """Apply the unique constraints in order, then report each row's first violation."""
    rules_by_flag = dict(zip(_flag_names(rules), rules))
    resolved_flags = [
        flag for flag, rule in rules_by_flag.items() if not isinstance(rule, Unique)
    ]
    if len(resolved_flags) < len(rules):
        flagged = materialize(flagged)
    for flag, rule in rules_by_flag.items():
        if isinstance(rule, Unique):
            flagged = rule.settle(
                flagged, flag, sound=~any_of(col(name) for name in resolved_flags)
            )
            resolved_flags.append(flag)
    names = [when(col(flag), rule.name) for flag, rule in rules_by_flag.items()]
    messages = [
        when(col(flag), _format_message(rule)) for flag, rule in rules_by_flag.items()
    ]
    return flagged.select(
        *columns,
        coalesce(*names).alias("rule"),
        coalesce(*messages).alias("message"),
        array_distinct(array_compact(array(*names))).alias("broken_rules"),
    )


def _format_message(rule: Rule) -> Column:
    if not rule.columns:
        return lit(rule.problem)
    template = ", ".join(f"{column} (%s)" for column in rule.columns)
    values = [col(column).cast("string") for column in rule.columns]
    return format_string(f"{template}: {rule.problem}", *values)
