"""Calendar helpers for date-based reports and models."""

from datetime import date

# Default year for reports and models.
PLAN_YEAR = 2025


def trailing_months(end_date: date, num_months: int) -> list[date]:
    """Return ``num_months`` month start dates through the month of ``end_date``, oldest first."""
    end = end_date.year * 12 + end_date.month
    return [
        date(index // 12, index % 12 + 1, 1) for index in range(end - num_months, end)
    ]


def months_in_year(year: int) -> list[date]:
    """Return the start date of each month in ``year``."""
    return trailing_months(date(year, 12, 1), 12)
