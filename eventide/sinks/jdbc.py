"""Keyed upserts into a SQL table over JDBC, one merge per micro-batch.

Each batch is written to a staging table of its own with Spark's JDBC writer
(in parallel, in ``batchsize`` chunks), then a single MERGE statement folds
it into the target by primary key and the staging table is dropped;
replaying a batch merges the same rows again, which leaves the table
unchanged. The driver only sends the statements.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def merge_statement(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """Standard SQL MERGE of ``staging`` into ``target`` on ``keys``."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    values = [c for c in columns if c not in keys]
    update = ", ".join(f"{c} = s.{c}" for c in values)
    insert_cols = ", ".join(columns)
    insert_vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED THEN UPDATE SET {update} "
            f"WHEN NOT MATCHED THEN INSERT ({insert_cols}) VALUES ({insert_vals})")


def mysql_upsert_statement(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """The same merge in MySQL's words; ``keys`` must be the target's primary key."""
    named = ", ".join(columns)
    update = ", ".join(f"{c} = VALUES({c})" for c in columns if c not in keys)
    return f"INSERT INTO {target} ({named}) SELECT {named} FROM {staging} ON DUPLICATE KEY UPDATE {update}"


def jdbc_upsert(url: str, target: str, keys: list[str], properties: dict[str, str],
                batch_size: int = 1000):
    """A ``foreachBatch`` function upserting each micro-batch into ``target`` by ``keys``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # A staging table of its own per batch: created here, dropped after the merge.
        staging = f"{target}_staging_{int(batch_id)}_{uuid.uuid4().hex[:8]}"
        batch.write.option("batchsize", batch_size).jdbc(url, staging, properties=properties)
        jvm = batch.sparkSession.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(url, props)
        try:
            stmt = conn.createStatement()
            merge = mysql_upsert_statement if url.startswith("jdbc:mysql:") else merge_statement
            try:
                stmt.executeUpdate(merge(target, staging, keys, batch.columns))
            finally:
                stmt.executeUpdate(f"DROP TABLE {staging}")
                stmt.close()
        finally:
            conn.close()

    return write
