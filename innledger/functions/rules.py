"""Row-level validation rules, built as column expressions from the schema."""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, lower

from innledger.schema import TEXT, Field, Table

MISSING_VALUE = "missing_value"
TOO_LONG = "too_long"
NOT_IN_LIST = "not_in_list"
CHECK_FAILED = "check_failed"


@dataclass(frozen=True)
class ValidationRule:
    """A rule on the column or check ``subject``, violated when SQL predicate ``broken`` is true."""

    fault: str
    subject: str
    broken: str


def get_row_rules(table: Table, exclude: Collection[str] = ()) -> list[ValidationRule]:
    """Return the table's rules in reporting order, omitting the subjects in ``exclude``."""
    return [rule for rule in _iter_rules(table) if rule.subject not in exclude]


def violates_column_rule(table: Table, column: str) -> Column:
    """Check whether ``column`` violates any of the table's rules for it; never null."""
    is_violated = violates_any_rule(
        rule for rule in get_row_rules(table) if rule.subject == column
    )
    return coalesce(is_violated, lit(False))


def violates_any_rule(rules: Iterable[ValidationRule]) -> Column:
    """Return a predicate matching rows that violate at least one rule."""
    return expr(" OR ".join(f"({rule.broken})" for rule in rules))


def first_violation(rules: Iterable[ValidationRule]) -> Column:
    """Return the error code of the first rule the row violates, or null."""
    when_clauses = " ".join(f"WHEN {rule.broken} THEN '{rule.fault}'" for rule in rules)
    return expr(f"CASE {when_clauses} END")


def violation_labels(rules: Iterable[ValidationRule]) -> list[Column]:
    """Return one column per rule: a label such as ``too_long:phone`` if violated, else null."""
    return [
        expr(f"IF({rule.broken}, '{rule.fault}:{rule.subject}', NULL)")
        for rule in rules
    ]


def normalize_unique_value(field: Field) -> Column:
    """Normalize a value for uniqueness checks, which are case-insensitive for text."""
    return lower(field.name) if field.type == TEXT else col(field.name)


def row_fingerprint(columns: Iterable[str]) -> Column:
    """Return a null-aware 64-bit hash of the columns, used to distinguish row versions."""
    return expr(f"xxhash64({', '.join(f'{name}, isnull({name})' for name in columns)})")


def _iter_rules(table: Table) -> Iterator[ValidationRule]:
    for field in table.fields:
        if field.required:
            yield ValidationRule(
                MISSING_VALUE, field.name, f"{field.name} IS NULL AND {field.required}"
            )
    for field in table.fields:
        if field.max_length:
            yield ValidationRule(
                TOO_LONG, field.name, f"char_length({field.name}) > {field.max_length}"
            )
    for field in table.fields:
        if field.choices:
            allowed_values = ", ".join(
                f"'{choice.lower()}'" for choice in field.choices
            )
            yield ValidationRule(
                NOT_IN_LIST,
                field.name,
                f"lower({field.name}) NOT IN ({allowed_values})",
            )
    for name, condition in table.checks.items():
        yield ValidationRule(CHECK_FAILED, name, f"NOT ({condition})")
