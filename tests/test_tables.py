"""Jobs over the shipped tables, compared with reference SQL run in DuckDB."""

import duckdb
import pytest

from tidemark.plans import table_jobs, verify_jobs

TABLES = ["signal_changes", "signal_rows", "receipts", "audit_records", "telemetry"]


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("set timezone='UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from '{data_dir}/{t}.parquet'")
    return con


def _norm(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (table_jobs.key_integrity, table_jobs.KEY_INTEGRITY_SQL),
        (table_jobs.duplicate_keys, table_jobs.DUPLICATE_KEYS_SQL),
        (verify_jobs.preimage_leaks, verify_jobs.PREIMAGE_LEAKS_SQL),
        (verify_jobs.telemetry_audit_mismatch, verify_jobs.TELEMETRY_AUDIT_MISMATCH_SQL),
        (verify_jobs.audit_set_diff, verify_jobs.AUDIT_SET_DIFF_SQL),
    ],
)
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = _norm(job(spark, data_dir).collect())
    want = _norm(_duck(data_dir).execute(sql).fetchall())
    assert got == want
