"""Data-quality operators: declared constraints, repeated keys and rows.

Parquet files enforce no NOT NULL, length, range or key constraint, so these
checks run before any table write.  Each is one or two aggregates combined
map-side before the shuffle; none collects a group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.schemas import TableContract

INT_MIN, INT_MAX = -2147483648, 2147483647


def _rows(pairs: list[tuple[str, str, F.Column]]) -> F.Column:
    return F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                 value.cast("long").alias("violations"))
        for rule, col, value in pairs]))


def constraint_violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """Offending rows per ``(rule, column_name)``, zeros included.

    Rules, in order: ``not_null`` for each declared column, ``max_length``
    (characters as Unicode code points), ``int_range`` (outside 32-bit INT) and
    ``unique_key`` (rows whose non-NULL key occurs more than once).  A NULL
    counts only under ``not_null``.

    Two aggregation levels, no join: rows are grouped by key with per-group
    partial counts, then the groups are summed.
    """
    key = list(contract.key)
    checks: list[tuple[str, str, F.Column]] = []
    for c in contract.not_null:
        checks.append(("not_null", c, F.col(c).isNull()))
    for c, limit in contract.max_length.items():
        checks.append(("max_length", c, F.col(c).isNotNull() & (F.length(F.col(c)) > limit)))
    for c in contract.int_columns:
        v = F.col(c)
        checks.append(("int_range", c, v.isNotNull() & ((v < INT_MIN) | (v > INT_MAX))))

    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(checks)])
    key_present = F.lit(True)
    for k in key:
        key_present = key_present & F.col(k).isNotNull()
    dup_rows = F.when(key_present & (F.col("_rows") > 1), F.col("_rows")).otherwise(0)
    totals = per_key.agg(
        *[F.coalesce(F.sum(f"_c{i}"), F.lit(0)).alias(f"_c{i}") for i in range(len(checks))],
        F.coalesce(F.sum(dup_rows), F.lit(0)).alias("_dup"))
    out = [(rule, col, F.col(f"_c{i}")) for i, (rule, col, _) in enumerate(checks)]
    out.append(("unique_key", ",".join(key), F.col("_dup")))
    return totals.select(_rows(out).alias("r")).select("r.*")


def assert_no_violations(violations: DataFrame, what: str) -> None:
    """Raise ``ConstraintViolation`` when any rule counts an offending row."""
    bad = violations.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.rule}({r.column_name})={r.violations}" for r in bad)
        raise ConstraintViolation(f"{what}: {detail}")


class ConstraintViolation(ValueError):
    """Rows break a declared table constraint; nothing was written."""


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values held by more than one row: ``copies`` and whether all those
    rows are ``identical`` in every column (NULLs equal)."""
    row = F.struct(*[F.col(c) for c in df.columns])
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"),
                                  F.min(row).alias("lo"), F.max(row).alias("hi"))
    key_text = (F.date_format(F.col(key), "yyyy-MM-dd")
                if dict(df.dtypes)[key] == "date" else F.col(key).cast("string"))
    return (grouped.where(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), key_text.alias("key_value"),
                    F.col("copies"), F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def exact_duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """``total_rows``, ``distinct_rows`` and ``surplus_rows`` for rows equal
    in every column, NULLs equal."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).select(F.lit(table_name).alias("table_name"), "total_rows", "distinct_rows",
             (F.col("total_rows") - F.col("distinct_rows")).alias("surplus_rows"))


def name_violations(products: DataFrame, max_chars: int = 50) -> DataFrame:
    """Product rows whose name is NULL (``null_name``) or longer than
    ``max_chars`` code points (``too_long``), repeats kept."""
    name = F.col("product_name")
    length = F.length(name)
    rule = F.when(name.isNull(), F.lit("null_name")).when(length > max_chars, F.lit("too_long"))
    return (products.select("product_id", "product_name",
                            length.cast("int").alias("name_length"), rule.alias("rule"))
            .where(F.col("rule").isNotNull()))


def null_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """NULLs per column in one pass (a one-row action)."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return {c: int(row[c]) for c in columns}
