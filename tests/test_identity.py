"""Master records against a plain version with a union-find over all sales."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from petstar import jobs, lake
from petstar.plans import identity
from petstar.sources.tables import read_flat


def norm(text: str | None) -> str | None:
    return None if text is None else text.strip().lower()


def parse(text: str | None) -> dt.date | None:
    if text is None or not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", text):
        return None
    month, day, year = map(int, text.split("/"))
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def plain_persons(sales) -> dict[str, str]:
    """Smallest linked e-mail for every normalised e-mail."""
    parent: dict[object, object] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for s in sales:
        email, name = norm(s.customer_email), tuple(map(norm, (s.customer_first_name, s.customer_last_name, s.customer_postal_code)))
        a, b = find(email), find(name if None not in name else email)
        parent[a] = b
    groups: dict[object, list[str]] = {}
    for node in list(parent):
        if isinstance(node, str):
            groups.setdefault(find(node), []).append(node)
    return {email: min(emails, key=str.encode) for emails in groups.values() for email in emails}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_master_records_match_the_plain_version(spark, data_dir, scale):
    source = os.path.join(data_dir, scale)
    sales = [r for r in read_flat(spark, source).collect() if r.customer_email is not None]
    person = plain_persons(sales)
    history: dict[str, list] = {}
    for s in sales:
        history.setdefault(person[norm(s.customer_email)], []).append(s)
    found = {r.cluster_email: r for r in jobs.customer_master_records(spark, source).collect()}
    assert found.keys() == history.keys()
    for email, own in history.items():
        r, days, spent = found[email], [parse(s.sale_date) for s in own], [s.sale_total_price for s in own if s.sale_total_price is not None]
        dated = [d for d in days if d]
        assert (r.written_emails, r.sale_rows, r.total_spent) == (len({s.customer_email for s in own}), len(own), sum(spent) if spent else None)
        assert (r.first_sale, r.last_sale) == ((min(dated), max(dated)) if dated else (None, None))
        shown = {(s.customer_first_name, s.customer_last_name, s.customer_age, s.customer_country, s.customer_postal_code) for s, d in zip(own, days) if d == r.last_sale or r.last_sale is None}
        assert (r.first_name, r.last_name, r.age, r.country, r.postal_code) in shown

    customers = lake.star_of(spark, source)["dim_customer"]
    mapped = {r.customer_id: r.cluster_email for r in identity.customer_map(customers, identity.person_emails(read_flat(spark, source))).collect()}
    assert mapped == {r.customer_id: person[norm(r.email)] for r in customers.collect()}
