"""Generators for a small random marketplace dataset with a high rate of edge cases.

All data, including the malformed CSV lines, is synthetic.
"""

from datetime import date
from random import Random

from tests.support import TODAY, lesson, payment, make_student, update
from unspent.sources.raw import COLUMNS

SHARED_ACCOUNT = 1

_EDGE_CASE_STRINGS = [
    "US",
    " us ",
    "Us\t",
    "",
    "  ",
    None,
    "ÉTUDIANT",
    "étudiant",
    'a, "b"',
    "null",
    "日本",
]
_PLAN_SIZES = [4, 4, 4, 6, 8, 8, 20, 3, 1, 0, -4, None]
_PRICES = [
    "10",
    "12.49",
    "0.01",
    "17.55",
    "33.33",
    "499.99",
    "8.05",
    "22.5",
    "0",
    "-1",
    None,
]
_LESSON_DURATIONS = [
    "0.5",
    "0.5",
    "1",
    "1",
    "1.5",
    "2",
    "0.83",
    "0.01",
    "0.25",
    "12",
    "0",
    "-1",
    None,
]
_TIMES_OF_DAY = [0, 0, 0.5, 0.5, 0.50001, 0.25, 0.99999]
# Day offsets from the as-of date to the minimum date, a mistyped year, and the maximum date.
_EXTREME_DATE_OFFSETS = [
    (day - TODAY).days for day in (date.min, date(226, 4, 10), date.max)
]
_LOAD_DELAY_DAYS = [0, 0, 0, 0, 0, 0, 1, 2, 3, 30, 80, -5]


def generate_edge_case_tables(seed: int, students: int = 40) -> dict[str, list[tuple]]:
    """Generate all input tables with ties, duplicates, nulls, overlaps and late-arriving rows."""
    rng = Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.02 else value

    def pick_student_id():
        return SHARED_ACCOUNT if rng.random() < 0.3 else rng.randint(2, students)

    def make_event(row_factory, event_id, student_id, day, *value_pools):
        event_time = maybe_null(day + rng.choice(_TIMES_OF_DAY))
        ids = maybe_null(event_id), maybe_null(student_id)
        return row_factory(
            *ids,
            event_time,
            *map(rng.choice, value_pools),
            loaded=day + rng.choice(_LOAD_DELAY_DAYS),
        )

    profiles = [
        make_student(
            maybe_null(rng.randint(1, students + 3)),
            maybe_null(rng.choice([-200, -100, -100, -20.5])),
            rng.choice(_EDGE_CASE_STRINGS),
            rng.choice(_EDGE_CASE_STRINGS),
            loaded=rng.choice([-200, -200, -20, -10, 0]),
        )
        for _ in range(students * 2)
    ] + [make_student(SHARED_ACCOUNT)]
    updates = [
        make_event(
            update,
            n,
            pick_student_id(),
            rng.randrange(-150, 5, 5),
            _EDGE_CASE_STRINGS[:6],
            _EDGE_CASE_STRINGS[:2],
        )
        for n in range(students * 5)
    ]

    payment_schedule = [
        (SHARED_ACCOUNT, rng.randint(-150, 6)) for _ in range(students * 2)
    ]
    payment_schedule += [
        (pick_student_id(), day)
        for day in (-35, -34, -29, -28, -27, -26, -2, -1, 0, 0, 0, 1) * 4
    ]
    for student_id in range(2, students - 1):
        day = rng.randint(-200, -20)
        while day < 10 and rng.random() < 0.9:
            payment_schedule.append((student_id, day))
            day += rng.choice([28, 28, 28, 28, 28, 0, 5, 27, 29, 34, 35, 70])
    payments = [
        make_event(
            payment, n - (rng.random() < 0.1), *student_day, _PLAN_SIZES, _PRICES
        )
        for n, student_day in enumerate(payment_schedule)
    ]
    lessons = [
        make_event(
            lesson,
            rng.randint(0, 9000),
            pick_student_id(),
            rng.randint(-205, 12),
            _LESSON_DURATIONS,
        )
        for _ in range(students * 55)
    ]

    tables = {
        "raw_students": profiles,
        "raw_payments": payments,
        "raw_lessons": lessons,
        "raw_student_updates": updates,
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return tables | {"csv_lines": _to_csv_lines(tables, rng)}


def generate_extreme_date_tables(seed: int) -> dict[str, list[tuple]]:
    """Extend :func:`generate_edge_case_tables` with recently loaded rows dated centuries off."""
    tables = generate_edge_case_tables(seed, students=10)
    for n, day in enumerate(_EXTREME_DATE_OFFSETS):
        tables["raw_payments"].append(
            payment(10_000 + n, SHARED_ACCOUNT, day, loaded=-n)
        )
        tables["raw_lessons"].append(lesson(10_000 + n, SHARED_ACCOUNT, day, loaded=-n))
    return tables


def _to_csv_lines(tables: dict[str, list[tuple]], rng: Random) -> list[tuple]:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if '"' in text or rng.random() < 0.1 else text

    def corrupt_line(line: str) -> str:
        pos = rng.randrange(len(line))
        insertion = rng.choice(['"', ",", " ", "-", "+", ".", "9", "e1", "9" * 20])
        return rng.choice([line[:pos], line[:pos] + insertion + line[pos:]])

    lines = [("refunds", "refunds.csv", "1,2")]
    for dataset in ("students", "payments", "lessons"):
        header = ",".join(COLUMNS[f"raw_{dataset}"])
        for *values, _ in tables[f"raw_{dataset}"]:
            line = ",".join(map(format_field, values))
            line = rng.choices([line, corrupt_line(line), header, ""], [14, 4, 1, 1])[0]
            lines.append((dataset, f"{dataset} {rng.randint(1, 5)}.csv", line))
    numbered_lines = [(line_id, *line) for line_id, line in enumerate(lines)]
    rng.shuffle(numbered_lines)
    return numbered_lines
