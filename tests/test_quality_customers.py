"""Flat-table quality checks and customer analyses against their reference SQL, plus
properties of the customer jobs whose results are not fixed to one answer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from petstar import jobs
from petstar.plans import quality as Q
from petstar.plans import reference_sql as R
from petstar.schemas import FLAT_SCHEMA
from tests.compare import assert_same, duck

CASES = {
    "flat_exact_duplicates": R.FLAT_EXACT_DUPLICATES_SQL,
    "flat_deduplicated": R.FLAT_DEDUPLICATED_SQL,
    "flat_null_profile": R.FLAT_NULL_PROFILE_SQL,
    "sale_date_quarantine": R.SALE_DATE_QUARANTINE_SQL,
    "price_mismatch_rows": R.PRICE_MISMATCH_ROWS_SQL,
    "email_variant_collisions": R.EMAIL_VARIANT_COLLISIONS_SQL,
    "customer_purchase_summary": R.CUSTOMER_PURCHASE_SUMMARY_SQL,
    "customer_retention_cohorts": R.CUSTOMER_RETENTION_COHORTS_SQL,
    "customer_attribute_changes": R.CUSTOMER_ATTRIBUTE_CHANGES_SQL,
    "sales_outside_product_life": R.SALES_OUTSIDE_PRODUCT_LIFE_SQL,
    "customer_history_scd2": R.CUSTOMER_HISTORY_SCD2_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_dir, name, scale):
    source = os.path.join(data_dir, scale)
    assert_same(getattr(jobs, name)(spark, source), duck(source), CASES[name])


def test_rfm_scores_follow_ranks(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    rfm = jobs.rfm_customer_scores(spark, source)
    summary = duck(source).execute(
        f"SELECT customer_email, count(DISTINCT {R.us_date('sale_date')}), sum(sale_total_price) FROM pet_sales_flat "
        f"WHERE customer_email IS NOT NULL GROUP BY 1 HAVING max({R.us_date('sale_date')}) IS NOT NULL"
    ).fetchall()
    rows = {r.email: r for r in rfm.collect()}
    assert set(rows) == {e for e, _, _ in summary}
    for email, freq, money in summary:
        assert rows[email].frequency == freq
        assert (rows[email].monetary is None and money is None) or float(rows[email].monetary) == pytest.approx(float(money))
    for metric, score, better_high in [("recency_days", "r_score", False), ("frequency", "f_score", True), ("monetary", "m_score", True)]:
        ordered = sorted((r for r in rows.values() if r[metric] is not None), key=lambda r: r[metric])
        assert all(1 <= r[score] <= 5 for r in rows.values())
        for a, b in zip(ordered, ordered[1:]):
            if a[metric] < b[metric]:
                assert (a[score] <= b[score]) if better_high else (a[score] >= b[score])


def test_customer_upsert_keeps_keys(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    merged = jobs.customer_dim_upsert(spark, source)
    prior = spark.read.parquet(os.path.join(source, "customer_dim_prior.parquet"))
    assert merged.filter(F.col("action") != "inserted").count() == prior.count()
    assert merged.select("customer_id").distinct().count() == merged.count()
    kept_ids = {r.customer_id for r in merged.filter(F.col("action") != "inserted").select("customer_id").collect()}
    assert kept_ids == {r.customer_id for r in prior.select("customer_id").collect()}
    prior_emails = {r.email for r in prior.select("email").collect()}
    inserted = merged.filter(F.col("action") == "inserted").collect()
    assert all(r.email not in prior_emails for r in inserted)
    assert len({r.email for r in inserted}) == len(inserted)


def test_customer_history_versions(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    history = jobs.customer_history_scd2(spark, source).collect()
    by_email: dict[str, list] = {}
    for r in history:
        by_email.setdefault(r.email, []).append(r)
    for versions in by_email.values():
        versions.sort(key=lambda r: r.version)
        assert [v.version for v in versions] == list(range(1, len(versions) + 1))
        assert sum(1 for v in versions if v.is_current) == 1 and versions[-1].is_current
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from
            assert (a.first_name, a.last_name, a.age, a.country, a.postal_code, a.pet_name, a.pet_type, a.pet_breed) != (
                b.first_name, b.last_name, b.age, b.country, b.postal_code, b.pet_name, b.pet_type, b.pet_breed)


def test_literal_customer_dimension_keeps_every_row(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    literal = jobs.dim_customer_literal(spark, source)
    expected = duck(source).execute("SELECT count(*) FROM pet_sales_flat WHERE customer_email IS NOT NULL").fetchone()[0]
    assert literal.count() == expected
    assert literal.select("customer_id").distinct().count() == expected


def test_sales_outside_product_life_flags_made_up_rows(spark, data_dir):
    from petstar.plans import quality as Q
    from petstar.sources.tables import read_flat

    base = read_flat(spark, os.path.join(data_dir, "sf0.001")).limit(1)
    # Dates made up for the test: one sale before release, one after expiry, one inside, one unparsable.
    cases = [("1/5/2020", "2/1/2020", "1/1/2030", "before_release"), ("3/3/2031", "1/1/2020", "1/1/2030", "after_expiry"),
             ("6/6/2024", "1/1/2020", "1/1/2030", None), ("2024-06-06", "1/1/2020", "1/1/2030", None)]
    rows = None
    for i, (sale, release, expiry, _) in enumerate(cases):
        one = base.withColumn("id", F.lit(i)).withColumn("sale_date", F.lit(sale)).withColumn(
            "product_release_date", F.lit(release)).withColumn("product_expiry_date", F.lit(expiry))
        rows = one if rows is None else rows.unionByName(one)
    got = {r.id: r.problem for r in Q.sales_outside_product_life(rows).collect()}
    assert got == {0: "before_release", 1: "after_expiry"}


def test_customer_upsert_matches_reference_without_ties(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    assert_same(jobs.customer_dim_upsert(spark, source), duck(source), R.CUSTOMER_DIM_UPSERT_SQL)


def test_rows_without_a_copy_stay_in_the_task_that_read_them(spark, monkeypatch):
    """Sales with only their id and quantity filled; those of the last ten ids come three times."""
    ids = spark.range(0, 1000, 1, 4).withColumn("copy", F.explode(F.sequence(F.lit(1), F.when(F.col("id") >= 990, 3).otherwise(1))))
    given = {"id": F.col("id"), "sale_quantity": F.col("id") % 7}
    flat = ids.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FLAT_SCHEMA])
    placed = Q.flat_deduplicated(flat).select("id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.id for r in placed) == list(range(1000))
    assert all(r.task == r.id // 250 for r in placed if r.id < 990)
    monkeypatch.setattr(Q, "broadcast_limit", lambda _: 0)
    assert sorted(r.id for r in Q.flat_deduplicated(flat).collect()) == list(range(1000))
    assert sorted((r.id, r.copies) for r in Q.flat_exact_duplicates(flat).collect()) == [(i, 3) for i in range(990, 1000)]
