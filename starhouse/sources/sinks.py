"""Writers to systems outside the warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows per INSERT batch when copying to a relational database.
JDBC_BATCH_SIZE = 5000


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = JDBC_BATCH_SIZE) -> int:
    """Replace a relational table with df, inserting in batches; returns the stored row count.

    Connection settings (user, password, driver) come in ``properties`` and
    are never kept in code. Every executor writes its partitions in parallel,
    so the database must be reachable from all of them. The stored count is
    read back and compared with the written one; a difference fails the job.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    expected = df.count()
    df.write.jdbc(url, table, mode="overwrite", properties=props)
    stored = df.sparkSession.read.jdbc(url, table, properties=props).count()
    if stored != expected:
        raise RuntimeError(f"{table} holds {stored} rows after writing {expected}")
    return stored
