"""Data quality: declared-constraint checks, checkout screening, integrity audit.

Constraint checks annotate every row with the list of problems it has, so
one pass per table serves both the violation list and per-row error counts.
Row-level rules are column expressions; uniqueness is a grouped count
combined inside each task; foreign keys are left joins to the distinct
target keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerodesk.functions import text
from aerodesk.sources import schemas
from aerodesk.sources.tables import Tables

_PROBLEM = "struct<key:string,column_name:string,rule:string,severity:string>"


def _problem(key: Column, column: str, rule: str, severity: str) -> Column:
    return F.struct(
        key.cast("string").alias("key"), F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"), F.lit(severity).alias("severity"),
    )


def _row_checks(name: str) -> list[Column]:
    """The problems that a row of the table shows on its own; null for each rule it keeps."""
    key = F.col(schemas.PRIMARY_KEYS[name]).cast("string")
    checks = [F.when(F.col(c).isNull(), _problem(key, c, "not_null", "error")) for c in schemas.NOT_NULL[name]]
    for c, limit in schemas.MAX_LENGTHS[name].items():
        checks.append(F.when(F.length(c) > limit, _problem(key, c, "too_long", "error")))
    for (t, c), values in schemas.DOMAINS.items():
        if t == name:
            checks.append(
                F.when(F.col(c).isNotNull() & ~F.col(c).isin(values), _problem(key, c, "off_domain", "warning"))
            )
    return checks


def annotate(tables: Tables) -> dict[str, DataFrame]:
    """Each state table with a ``_problems`` array listing the rules its row breaks.

    The rules on single rows are settled before the joins, so a reader of
    ``_problems`` alone moves only keys and the few problems found.
    """
    frames = tables.as_dict()
    out = {}
    for name, df in frames.items():
        pk = schemas.PRIMARY_KEYS[name]
        key = F.col(pk).cast("string")
        broken = lambda checks: F.filter(F.array(*[ch.cast(_PROBLEM) for ch in checks]), lambda p: p.isNotNull())
        checks = []
        annotated = df.select("*", broken(_row_checks(name)).alias("_problems"))
        for c in [pk] + schemas.UNIQUE_COLUMNS.get(name, []):
            dups = (
                df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(c, F.lit(True).alias(f"_dup_{c}"))
            )
            annotated = annotated.join(dups, c, "left")
            checks.append(F.when(F.col(f"_dup_{c}"), _problem(F.col(c), c, "duplicate", "error")))
        for (t, c), (target, target_col) in schemas.FOREIGN_KEYS.items():
            if t != name:
                continue
            keys = frames[target].select(F.col(target_col).alias(c)).where(F.col(c).isNotNull()).distinct()
            annotated = annotated.join(keys.withColumn(f"_ref_{c}", F.lit(True)), c, "left")
            checks.append(
                F.when(F.col(c).isNotNull() & F.col(f"_ref_{c}").isNull(), _problem(key, c, "missing_reference", "error"))
            )
        out[name] = annotated.select(*df.columns, F.concat("_problems", broken(checks)).alias("_problems"))
    return out


def _listed(parts: list[DataFrame]) -> DataFrame:
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select(
        "table_name", F.col("p.key").alias("key"), F.col("p.column_name").alias("column_name"),
        F.col("p.rule").alias("rule"), F.col("p.severity").alias("severity"),
    ).distinct()


def check_constraints(tables: Tables) -> DataFrame:
    """One row per distinct (table, key, column, rule) violation, errors and warnings.

    Rules on single rows take one scan without a join. Uniqueness and
    references read only the checked column; the rows behind a missing
    reference are looked up for the missing values alone, so a value with a
    large share of all rows is never moved row by row.
    """
    frames = tables.as_dict()
    parts = []
    for name, df in frames.items():
        pk = schemas.PRIMARY_KEYS[name]
        table = F.lit(name).alias("table_name")
        checks = F.array(*[check.cast(_PROBLEM) for check in _row_checks(name)])
        parts.append(df.select(table, F.explode(F.filter(checks, lambda p: p.isNotNull())).alias("p")))
        for c in [pk] + schemas.UNIQUE_COLUMNS.get(name, []):
            repeated = df.where(F.col(c).isNotNull()).groupBy(c).count().where("count > 1")
            parts.append(repeated.select(table, _problem(F.col(c), c, "duplicate", "error").cast(_PROBLEM).alias("p")))
        for (t, c), (target, target_col) in schemas.FOREIGN_KEYS.items():
            if t == name:
                known = frames[target].select(F.col(target_col).alias(c))
                missing = df.select(c).where(F.col(c).isNotNull()).distinct().join(known, c, "left_anti")
                lost = _problem(F.col(pk).cast("string"), c, "missing_reference", "error").cast(_PROBLEM)
                parts.append(df.select(pk, c).join(missing, c).select(table, lost.alias("p")))
    return _listed(parts)


def violations_of(annotated: dict[str, DataFrame]) -> DataFrame:
    """The violation list of tables already annotated by :func:`annotate`."""
    parts = [
        df.select(F.lit(name).alias("table_name"), F.explode("_problems").alias("p"))
        for name, df in annotated.items()
    ]
    return _listed(parts)


def error_row_counts(tables: Tables) -> DataFrame:
    """Rows read and rows with at least one error, per table."""
    return error_counts_of(annotate(tables))


def error_counts_of(annotated: dict[str, DataFrame]) -> DataFrame:
    """Per-table row and error-row counts of tables already annotated by :func:`annotate`."""
    parts = []
    for name, df in annotated.items():
        has_error = F.exists("_problems", lambda p: p["severity"] == "error")
        parts.append(df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.count_if(has_error).alias("error_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def screen_checkouts(requests: DataFrame) -> DataFrame:
    """Failed checkout-form rules per booking request; only the card's last four digits survive."""
    reqs = requests.dropDuplicates(["request_id"])

    def empty(c: str) -> Column:
        return text.blank(F.trim(F.col(c)))

    card = F.trim(F.col("payment_method")) == "card"
    gender = F.trim(F.col("passenger_gender"))
    digits = text.digits_only(F.coalesce(F.col("card_number"), F.lit("")))
    rules = [
        F.when(empty("passenger_name"), F.lit("name")),
        F.when(empty("passenger_email"), F.lit("email")),
        F.when(F.col("passenger_age").isNotNull() & ~F.col("passenger_age").between(0, 120), F.lit("age")),
        F.when(gender.isNotNull() & ~gender.isin("Male", "Female", "Other"), F.lit("gender")),
        F.when(card & empty("card_name"), F.lit("holder")),
        F.when(card & (F.length(digits) < 12), F.lit("number")),
        F.when(card & ~F.coalesce(F.trim(F.col("card_expiry")).rlike(r"^[0-9]{2}/[0-9]{2}$"), F.lit(False)),
               F.lit("expiry")),
        F.when(card & (F.coalesce(F.length(F.trim(F.col("card_cvv"))), F.lit(0)) < 3), F.lit("cvv")),
    ]
    failed = F.array_sort(F.array_compact(F.array(*rules)))
    first16 = F.substring(digits, 1, 16)
    return reqs.select(
        "request_id", failed.alias("failed"), (F.size(failed) == 0).alias("ok"),
        F.when(F.length(first16) > 0, text.last_four(first16)).alias("card_digits"),
    )


SCREEN_CHECKOUTS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM booking_requests),
f AS (
  SELECT request_id,
         list_sort(list_filter([
           CASE WHEN coalesce(trim(passenger_name), '') = '' THEN 'name' END,
           CASE WHEN coalesce(trim(passenger_email), '') = '' THEN 'email' END,
           CASE WHEN passenger_age IS NOT NULL AND (passenger_age < 0 OR passenger_age > 120) THEN 'age' END,
           CASE WHEN passenger_gender IS NOT NULL AND trim(passenger_gender) NOT IN ('Male', 'Female', 'Other')
                THEN 'gender' END,
           CASE WHEN trim(payment_method) = 'card' AND coalesce(trim(card_name), '') = '' THEN 'holder' END,
           CASE WHEN trim(payment_method) = 'card'
                 AND length(regexp_replace(coalesce(card_number, ''), '[^0-9]', '', 'g')) < 12 THEN 'number' END,
           CASE WHEN trim(payment_method) = 'card'
                 AND NOT coalesce(regexp_full_match(trim(card_expiry), '[0-9]{2}/[0-9]{2}'), false) THEN 'expiry' END,
           CASE WHEN trim(payment_method) = 'card' AND coalesce(length(trim(card_cvv)), 0) < 3 THEN 'cvv' END
         ], lambda x: x IS NOT NULL)) AS failed,
         left(regexp_replace(coalesce(card_number, ''), '[^0-9]', '', 'g'), 16) AS d16
  FROM r
)
SELECT request_id, failed, len(failed) = 0 AS ok, CASE WHEN d16 <> '' THEN right(d16, 4) END AS card_digits
FROM f
"""


AUDIT_CHECKS = [
    "constraint_errors", "constraint_warnings", "counter_mismatches", "double_sold_seats",
    "off_map_bookings", "wallet_mismatches", "ledger_mismatches",
]


def audit_counts(violations: DataFrame, seats: DataFrame, wallets: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per integrity check with its violation count (0 when clean)."""
    v = violations.agg(
        F.count_if(F.col("severity") == "error").alias("constraint_errors"),
        F.count_if(F.col("severity") == "warning").alias("constraint_warnings"),
    )
    s = seats.agg(
        F.count_if(~F.col("counter_ok")).alias("counter_mismatches"),
        F.coalesce(F.sum("double_sold"), F.lit(0)).alias("double_sold_seats"),
        F.coalesce(F.sum("off_map"), F.lit(0)).alias("off_map_bookings"),
    )
    w = wallets.agg(F.count_if(~F.col("balance_ok")).alias("wallet_mismatches"))
    g = ledger.agg(F.count_if(F.col("matches") == F.lit(False)).alias("ledger_mismatches"))
    wide = v.crossJoin(s).crossJoin(w).crossJoin(g)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("violations")) for c in AUDIT_CHECKS
    ]))
    return wide.select(stacked.alias("c")).select("c.check_name", "c.violations")


def _constraint_sql() -> str:
    """DuckDB SQL listing the same violations, spelled out from the declarations."""
    parts = []
    for table, pk in schemas.PRIMARY_KEYS.items():
        key = f"CAST({pk} AS VARCHAR)"
        for c in schemas.NOT_NULL[table]:
            parts.append(f"SELECT '{table}', {key}, '{c}', 'not_null', 'error' FROM {table} WHERE {c} IS NULL")
        for c, n in schemas.MAX_LENGTHS[table].items():
            parts.append(f"SELECT '{table}', {key}, '{c}', 'too_long', 'error' FROM {table} WHERE length({c}) > {n}")
        for c in [pk] + schemas.UNIQUE_COLUMNS.get(table, []):
            parts.append(
                f"SELECT '{table}', CAST({c} AS VARCHAR), '{c}', 'duplicate', 'error' FROM {table} "
                f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
            )
        for (t, c), (target, tc) in schemas.FOREIGN_KEYS.items():
            if t == table:
                parts.append(
                    f"SELECT '{table}', {key}, '{c}', 'missing_reference', 'error' FROM {table} "
                    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {tc} FROM {target} WHERE {tc} IS NOT NULL)"
                )
        for (t, c), values in schemas.DOMAINS.items():
            if t == table:
                listed = ", ".join(f"'{v}'" for v in values)
                parts.append(
                    f"SELECT '{table}', {key}, '{c}', 'off_domain', 'warning' FROM {table} "
                    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({listed})"
                )
    body = "\nUNION\n".join(parts)
    return f"SELECT * FROM (\n{body}\n) v(table_name, key, column_name, rule, severity)"


CHECK_CONSTRAINTS_SQL = _constraint_sql()
