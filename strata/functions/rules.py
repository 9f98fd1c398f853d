"""Business rules of the compensation report, as Spark Column expressions.

Each rule takes and returns Columns, so it stays inside whole-stage code generation and can be
used in any projection, filter or SQL view.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.schemas import MONEY, SCORE

# Department spellings the report maps to one label; matching is exact (case-sensitive).
HR_SPELLINGS = ("HR", "Hr", "hr", "hR")
IT_SPELLINGS = ("IT",)
HUMAN_RESOURCE = "Human Resource"
INFORMATION_TECHNOLOGY = "Information Technology"

# Job levels by tenure; the senior label is spelled as the published report has always shown it.
SENIOR_CONSULTANT = "Senior Consulant"
CONSULTANT = "Consultant"
ANALYST = "Analyst"
SENIOR_AFTER_MONTHS = 72
CONSULTANT_AFTER_MONTHS = 48

# Performance bands by whole-point score.
HIGH_PERFORMER = "High Performer"
AVERAGE_PERFORMER = "Average Performer"
LOW_PERFORMER = "Low Performer"
HIGH_FROM_SCORE = 5
AVERAGE_ABOVE_SCORE = 3

# Share of salary paid as the derived annual bonus, in percent.
BONUS_PERCENT = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL when either part is NULL (unlike concat_ws)."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def percent_of(amount: Column | str, percent: int = BONUS_PERCENT) -> Column:
    """``percent`` % of a money amount, rounded half up to cents (exact decimal arithmetic)."""
    factor = F.lit(Decimal(percent) / Decimal(100))
    return (_col(amount) * factor).cast(MONEY)


def try_number(text: Column | str, precision: int = 38, scale: int = 0) -> Column:
    """Parse text as a number rounded to ``scale`` places, halves away from zero; NULL if unparsable."""
    return F.trim(_col(text).cast("string")).try_cast(f"decimal({precision},{scale})")


def whole_units(amount: Column | str) -> Column:
    """A money amount rounded to a whole number (halves away from zero), NULL as 0, kept in cents."""
    return F.coalesce(F.round(_col(amount), 0), F.lit(0)).cast(MONEY)


def round_score(score: Column | str) -> Column:
    """A score rounded to a whole point, halves away from zero; NULL stays NULL."""
    return F.round(_col(score), 0).cast(SCORE)


# Largest magnitude a decimal(10,2) column holds.
MONEY_LIMIT = Decimal("99999999.99")


def compensation(salary: Column | str, bonus: Column | str) -> Column:
    """Salary plus bonus, 0 when either is NULL; it may have a digit more than either."""
    return F.coalesce(_col(salary) + _col(bonus), F.lit(0)).cast("decimal(11,2)")


def total_compensation(salary: Column | str, bonus: Column | str) -> Column:
    """Salary plus bonus, 0 when either is NULL; raises if the sum leaves decimal(10,2),
    whether or not the session runs in ANSI mode."""
    total = compensation(salary, bonus)
    too_big = F.abs(total) > F.lit(MONEY_LIMIT)
    return F.when(too_big, F.raise_error(F.lit("total_salary exceeds decimal(10,2)")).cast(MONEY)) \
        .otherwise(total.cast(MONEY))


def normalize_department(department: Column | str) -> Column:
    """Map the exact HR and IT spellings to their report labels; everything else passes through."""
    d = _col(department)
    return (F.when(d.isin(*HR_SPELLINGS), F.lit(HUMAN_RESOURCE))
            .when(d.isin(*IT_SPELLINGS), F.lit(INFORMATION_TECHNOLOGY))
            .otherwise(d))


def tenure_months(hire_date: Column | str, as_of: Column | str, round_off: bool = True) -> Column:
    """Fractional months from hire date to ``as_of``: whole months plus day difference / 31.

    The fraction is 0 when the days of month are equal or both dates are month ends. Spark's
    months_between computes exactly this for dates; ``round_off`` rounds to 8 decimals.
    """
    return F.months_between(_col(as_of), _col(hire_date), roundOff=round_off)


def job_level(months: Column) -> Column:
    """Level from tenure in months; NULL or short tenure (including future hires) is Analyst."""
    return (F.when(months > SENIOR_AFTER_MONTHS, F.lit(SENIOR_CONSULTANT))
            .when(months > CONSULTANT_AFTER_MONTHS, F.lit(CONSULTANT))
            .otherwise(F.lit(ANALYST)))


def performance_status(score: Column | str) -> Column:
    """Band of a (rounded) score; a missing score is a low performer."""
    s = _col(score)
    return (F.when(s >= HIGH_FROM_SCORE, F.lit(HIGH_PERFORMER))
            .when(s > AVERAGE_ABOVE_SCORE, F.lit(AVERAGE_PERFORMER))
            .otherwise(F.lit(LOW_PERFORMER)))
