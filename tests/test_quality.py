"""Checks, failures, gating, orphans and quarantine against reference statements."""

import pytest
from pyspark.sql import functions as F

from marketmart.plans import quality
from marketmart.sources.tables import read_raw
from tests.helpers import assert_matches_sql, duck_rows

CASES = [
    ("source_checks", quality.source_checks, quality.SOURCE_CHECKS_SQL),
    ("not_null_failures", quality.not_null_failures, quality.NOT_NULL_FAILURES_SQL),
    ("unique_failures", quality.unique_failures, quality.UNIQUE_FAILURES_SQL),
    ("gated_build", quality.gated_build, quality.GATED_BUILD_SQL),
    ("orphan_references", quality.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    ("quarantine_bad_rows", quality.quarantine_bad_rows, quality.QUARANTINE_BAD_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, base), base, sql)


def test_source_checks_shape(spark, sf001):
    rows = quality.source_checks(spark, sf001).collect()
    assert len(rows) == 29
    assert sum(r.check_name == "unique" for r in rows) == 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedup_keeps_most_advanced_row(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {r.order_id: r for r in quality.dedup_raw_orders(spark, base).collect()}
    cols, rows = duck_rows(base, """
        SELECT order_id, customer_id, lower(trim(order_status, ' ')) AS order_status,
               order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
               order_delivered_customer_date, order_estimated_delivery_date,
               greatest(order_purchase_timestamp, order_approved_at,
                        order_delivered_carrier_date, order_delivered_customer_date) AS progress
        FROM raw_orders WHERE order_id IS NOT NULL""")
    by_order = {}
    for r in rows:
        by_order.setdefault(r[0], []).append(r)
    assert set(got) == set(by_order)
    for oid, cands in by_order.items():
        assert got[oid].n_rows == len(cands)
        ranked = [c for c in cands if c[-1] is not None]
        best = max(c[-1] for c in ranked) if ranked else None
        winners = {c[:-1] for c in cands if c[-1] == best}
        if len(winners) == 1:
            assert tuple(got[oid])[:-1] == next(iter(winners))
        else:
            assert tuple(got[oid])[:-1] in winners


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_column_profile_matches_reference_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    df = quality.raw_column_profile(spark, base)
    assert df.count() == 50  # 5+5+7+5+7+8+9+4 columns
    assert_matches_sql(df, base, quality.RAW_COLUMN_PROFILE_SQL)


def test_quarantine_with_only_clean_or_only_bad_lines(spark, data_root, tmp_path):
    raw = read_raw(spark, f"{data_root}/sf0.001")
    clean = (quality.quarantine_bad_rows(spark, f"{data_root}/sf0.001").where(~F.col("quarantined"))
             .select(raw["raw_order_items"].columns).limit(5))
    for bad, lines in ((False, clean), (True, clean.withColumn("order_id", F.lit("missing")))):
        folder = str(tmp_path / str(bad))
        for name, table in (raw | {"raw_order_items": lines}).items():
            table.write.parquet(f"{folder}/{name}.parquet")
        assert {r.quarantined for r in quality.quarantine_bad_rows(spark, folder).collect()} == {bad}
