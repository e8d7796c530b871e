"""Source data audits: column profiles, rejected rows, duplicate keys and unknown students."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.functions.numbers import sum_or_zero
from unspent.models.staging import INGESTION_COLUMNS, VALIDATION_RULES
from unspent.operators.lookup import broadcast_if_small


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count, range and mode (smallest value on ties).

    All columns are counted in one pass, in their native types. Only results are cast to strings.
    """
    columns = df.columns
    value_counts = df.groupingSets([[column] for column in columns], *columns).count()

    def cast_to_string(expr: str, dtype: str) -> str:
        cast_sql = f"CAST({expr} AS STRING)"
        if dtype != "timestamp_ntz":
            return cast_sql
        return f"split_part({cast_sql}, '.', 1) || '.' || rpad(split_part({cast_sql}, '.', 2), 6, '0')"

    def build_profile_struct(column: str, dtype: str) -> str:
        not_null_filter = f"FILTER (WHERE {column} IS NOT NULL)"
        row_count = f"coalesce(sum(count), 0) DIV {len(columns)}"
        mode = f"(min(struct(-count AS rank, {column} AS value)) {not_null_filter})"
        return f"""struct(
            '{column}' AS column_name, {row_count} AS row_count,
            {row_count} - coalesce(sum(count) {not_null_filter}, 0) AS null_count,
            count({column}) AS distinct_count,
            {cast_to_string(f"min({column})", dtype)} AS min_value,
            {cast_to_string(f"max({column})", dtype)} AS max_value,
            {cast_to_string(f"{mode}.value", dtype)} AS top_value, coalesce(-{mode}.rank, 0) AS top_count)"""

    profile_structs = ", ".join(build_profile_struct(*field) for field in df.dtypes)
    return value_counts.selectExpr(f"inline(array({profile_structs}))")


def classify_raw_rows(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Return every raw row as JSON, with its first staging rejection reason or ``kept``."""

    def classify_table(table: str, df: DataFrame) -> DataFrame:
        when_clauses = " ".join(
            f"WHEN NOT ({condition}) THEN '{reason}'"
            for reason, condition in VALIDATION_RULES[table].items()
        )
        return df.selectExpr(
            f"'{table}' AS table_name",
            "load_date",
            f"CASE {when_clauses} ELSE 'kept' END AS outcome",
            "to_json(struct(*), map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')) AS record",
        )

    return reduce(
        DataFrame.union, (classify_table(*item) for item in raw_tables.items())
    )


def find_duplicate_keys(staged_df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys in staging, distinguishing exact duplicates from conflicting versions.

    Keys are counted first, so that only rows with a duplicate key are compared in full.
    """
    duplicate_keys = broadcast_if_small(
        staged_df.groupBy(key).count().filter("count > 1").select(key)
    )
    duplicate_rows = staged_df.join(duplicate_keys, key, "left_semi")
    business_columns = [
        column for column in staged_df.columns if column not in INGESTION_COLUMNS
    ]
    versions = duplicate_rows.groupBy(*business_columns).agg(
        F.expr("count(*) AS copies"),
        F.expr("min(load_date) AS first_loaded"),
        F.expr("max(load_date) AS last_loaded"),
    )
    return (
        versions.groupBy(F.col(key).alias("key_id"))
        .agg(
            F.expr("sum(copies) AS copies"),
            F.expr("count(*) AS versions"),
            F.expr("min(first_loaded) AS first_loaded"),
            F.expr("max(last_loaded) AS last_loaded"),
        )
        .withColumn("is_conflict", F.expr("versions > 1"))
    )


def find_unknown_students(
    students: DataFrame, payments: DataFrame, lessons: DataFrame
) -> DataFrame:
    """Return payment and lesson totals for student IDs that are missing from ``students``."""
    payment_activity = payments.selectExpr(
        "student_id", "payment_id", "total_plan_value_usd", "payment_date AS seen"
    )
    lesson_activity = lessons.selectExpr(
        "student_id", "hours_booked", "booking_date AS seen"
    )
    student_activity = (
        payment_activity.unionByName(lesson_activity, allowMissingColumns=True)
        .unionByName(
            students.selectExpr("student_id", "true AS known"), allowMissingColumns=True
        )
        .groupBy("student_id")
        .agg(
            F.expr("count(payment_id) AS payments"),
            sum_or_zero("total_plan_value_usd").alias("plan_value_usd"),
            F.expr("count(hours_booked) AS lessons"),
            sum_or_zero("hours_booked").alias("hours_booked"),
            F.expr("min(seen) AS first_seen"),
            F.expr("max(known) AS known"),
        )
    )
    return student_activity.filter("known IS NULL").drop("known")
