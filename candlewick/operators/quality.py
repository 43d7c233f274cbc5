"""Row-level validation rules and data quality checks that fail a job before it writes."""

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, try_divide, when

log = logging.getLogger(__name__)

MAX_DROP_FRACTION = 0.40


class QualityError(ValueError):
    """Raised when data fails a quality check."""


class DropRateError(QualityError):
    """Raised when validation drops too much of a batch for the remaining rows to be trusted."""


class Rule(NamedTuple):
    """A SQL condition that each row must satisfy. A null result counts as a failure."""

    reason: str
    condition: str


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return true for rows that satisfy all rules, and false or null otherwise."""
    return expr(" AND ".join(f"({rule.condition})" for rule in rules))


def first_failure_reason(rules: Sequence[Rule]) -> Column:
    """Return the reason of the first rule that a row fails, or null if it passes all rules."""
    return coalesce(
        *[when(expr(f"({rule.condition}) IS NOT TRUE"), rule.reason) for rule in rules]
    )


def drop_fraction(input_count: Column, output_count: Column) -> Column:
    """Return the fraction of rows dropped by validation, or null if the input was empty."""
    return try_divide(input_count - output_count, input_count)


def drop_rate_status(
    input_count: Column, output_count: Column, threshold: float = MAX_DROP_FRACTION
) -> Column:
    """Return EMPTY, FAIL or PASS for these counts, using the same logic as `check_drop_rate`."""
    drop_rate = drop_fraction(input_count, output_count)
    return (
        when(drop_rate.isNull(), "EMPTY")
        .when(drop_rate > threshold, "FAIL")
        .otherwise("PASS")
    )


def check_drop_rate(
    name: str, input_count: int, output_count: int, threshold: float = MAX_DROP_FRACTION
) -> None:
    """Raise if a batch's drop rate exceeds `threshold`. An empty batch only logs a warning."""
    if not input_count:
        log.warning("%s: the batch has no rows", name)
    elif (input_count - output_count) / input_count > threshold:
        raise DropRateError(
            f"Data quality check FAILED for {name}: the rules dropped {input_count - output_count} of "
            f"{input_count} rows, more than the limit of {threshold:.0%}"
        )


def require_columns(name: str, df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise a single error listing all missing top-level columns. Matching is case-sensitive."""
    missing_cols = sorted(set(required_cols).difference(df.columns))
    if missing_cols:
        raise QualityError(f"{name} lacks required columns: {', '.join(missing_cols)}")
