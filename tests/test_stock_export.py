"""Stock cover and restated months against reference SQL; the pseudonymised export against Python's own keyed hash."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest

from petstar import jobs
from petstar.plans import export
from petstar.plans import reference_sql as R
from petstar.sources.tables import read_flat
from tests.compare import assert_same, duck

CASES = {"product_stock_cover": R.PRODUCT_STOCK_COVER_SQL, "monthly_revenue_restatement": R.MONTHLY_REVENUE_RESTATEMENT_SQL}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_dir, name, scale):
    source = os.path.join(data_dir, scale)
    assert_same(getattr(jobs, name)(spark, source), duck(source), CASES[name])


def test_export_hides_persons_and_the_secret(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    secret = b"made up for this test"
    flat = read_flat(spark, source)
    rows = jobs.sales_pseudonymised_export(spark, source, secret)

    def ref(email: str | None) -> str | None:
        return None if email is None else hmac.new(secret, email.encode(), hashlib.sha256).hexdigest()

    kept = [*export.CUSTOMER_COLUMNS, *export.SALE_COLUMNS]
    expected = sorted(repr((ref(r.customer_email), ref(r.seller_email), *[r[c] for c in kept])) for r in flat.collect())
    assert sorted(repr((r.customer_ref, r.seller_ref, *[r[c] for c in kept])) for r in rows.collect()) == expected
    assert len(rows.columns) == len(kept) + 2

    planned = export.pseudonymised_sales(flat, secret)
    planned.count()
    text = planned._jdf.queryExecution().toString().lower()
    keys = [bytes(b ^ mask for b in secret.ljust(64, b"\0")) for mask in (0, 0x36, 0x5C)]
    assert not any(form in text for key in [secret, *keys] for form in (key.decode("latin-1").lower(), key.hex(), str(list(key))[1:20]))
    for bad in (b"", b"x" * 65):
        with pytest.raises(ValueError):
            export.pseudonymised_sales(flat, bad)
