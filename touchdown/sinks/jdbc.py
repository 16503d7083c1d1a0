"""Writing arrival rows to a database over JDBC.

Two modes: the plain append of the eight inserted columns (the database
assigns id and created_at, and a replay duplicates rows), and an idempotent
mode that overwrites a staging table and then inserts only the rows whose
id is not in the target yet, in one statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchdown.schemas import INSERTED_COLUMNS
from touchdown.settings import with_retries


def append_rows(rows: DataFrame, url: str, table: str = "flight_data", properties: dict | None = None,
                batch_size: int = 10, retries: int = 5, backoff_seconds: float = 1.0) -> None:
    """Append the eight inserted arrival columns, ``batch_size`` rows per statement batch, retrying failures."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    out = rows.select(*INSERTED_COLUMNS)
    with_retries(lambda: out.write.mode("append").jdbc(url, table, properties=props), retries, backoff_seconds)


def _execute(spark, url: str, statement: str, properties: dict) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.createStatement().executeUpdate(statement)
    finally:
        conn.close()


def upsert_rows(rows: DataFrame, url: str, table: str = "flight_data", staging_table: str = "flight_data_staging",
                properties: dict | None = None, retries: int = 5, backoff_seconds: float = 1.0) -> None:
    """Insert arrival rows whose id is not in ``table`` yet; a retry or rerun adds nothing.

    The rows overwrite a staging table (which Spark creates), then one
    ``INSERT ... SELECT ... WHERE NOT EXISTS`` moves the new ones across.
    """
    props = dict(properties or {})
    cols = ["id", *INSERTED_COLUMNS, "created_at"]
    rows.select(*cols).write.mode("overwrite").jdbc(url, staging_table, properties=props)
    names = ", ".join(cols)
    select = ", ".join(f"s.{c}" for c in cols)
    statement = (
        f"INSERT INTO {table} ({names}) SELECT {select} FROM {staging_table} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.id = s.id)"
    )
    with_retries(lambda: _execute(rows.sparkSession, url, statement, props), retries, backoff_seconds)
