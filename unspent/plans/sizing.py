"""Scale shuffle parallelism with table size for steps that process the full history."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from unspent.models.graph import Models
from unspent.session import in_tasks

# Sorting or grouping this many lessons takes a few hundred megabytes.
_LESSONS_PER_TASK = 2_000_000

# A payment with its student attributes and usage takes as much memory as several lessons.
_LESSONS_PER_PAYMENT = 4

# Grouped by payment and week, this many snapshots take about 100 MB.
_GROUPED_SNAPSHOTS_PER_TASK = 4_000_000


def tune_shuffle_for_history(
    models: Models, *, narrowed: bool = False
) -> AbstractContextManager[None]:
    """Return a context manager that sizes tasks so their lessons and payments fit in memory.

    Args:
        narrowed: The scans are filtered to a subset of students, as in a daily run.
    """
    lessons = models.raw("raw_lessons")
    payments = models.raw("raw_payments")
    weighted_rows = lessons.count() + _LESSONS_PER_PAYMENT * payments.count()
    return in_tasks(
        lessons.sparkSession, 1 + weighted_rows // _LESSONS_PER_TASK, narrowed=narrowed
    )


def tune_shuffle_for_snapshots(snapshots: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sizes tasks to aggregate stored snapshots in memory."""
    return in_tasks(
        snapshots.sparkSession, 1 + snapshots.count() // _GROUPED_SNAPSHOTS_PER_TASK
    )
