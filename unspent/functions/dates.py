"""Date predicates, built as SQL because ``lit`` cannot handle mistyped years before 1000."""

from datetime import date


def on_or_after(column: str, start_date: date) -> str:
    """Return a SQL predicate for dates on or after ``start_date``."""
    return f"{column} >= DATE '{start_date}'"


def within(column: str, start_date: date, end_date: date) -> str:
    """Return a SQL predicate for dates between ``start_date`` and ``end_date``, inclusive."""
    return f"{on_or_after(column, start_date)} AND {column} <= DATE '{end_date}'"
