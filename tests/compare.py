"""Row-set comparison of a Spark result with a DuckDB result, with float tolerance."""

from __future__ import annotations

import math
import os
from collections import Counter

RAW_TABLES = ("fastq_records", "genome_records", "accession_taxa", "tax_nodes", "tax_names", "genome_catalog",
              "db_builds", "clade_reports", "abundance_rows", "run_notes")


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def same_rows(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: spark {got_cols} vs sql {cols}"
    got = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    exp = Counter(tuple(_norm(v) for v in r) for r in expected)
    if got == exp:
        return True, f"{sum(got.values())} rows"
    extra = list((got - exp).elements())[:3]
    missing = list((exp - got).elements())[:3]
    return False, f"{sum(got.values())} vs {sum(exp.values())} rows; only spark: {extra}; only sql: {missing}"
