"""Anonymised copies: nothing personal stays, and the reports do not change."""

from __future__ import annotations

from datetime import date

import pytest

from carrierkpi import jobs
from carrierkpi.plans import anonymise
from carrierkpi.sources.tables import load_sources


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replacements_are_one_to_one_and_need_the_secret():
    a, b = (anonymise.user_replacement(s) for s in ("made-up secret", "another one"))
    uids = [*range(-500, 500), 2**63 - 1, -(2**63), 2**32, 2**53 + 1]
    new = [a(u) for u in uids]
    assert len(set(new)) == len(uids) and all(-(2**63) <= n < 2**63 for n in new)
    assert not set(new) & set(uids) and not set(new) & {b(u) for u in uids}
    number = anonymise.number_replacement("made-up secret")
    assert number("595") == "595" and number("") == "" and number("5951")[:3] == "595" and number("5951") != number("5952")


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_reports_read_the_same_on_the_copies(spark, sf0001, odd, tmp_path, where):
    root, folder = {"sf0.001": sf0001, "odd": odd}[where], str(tmp_path / "copy")
    src, secret = load_sources(spark, root), "made-up secret"
    got = anonymise.anonymised_snapshot(spark, src, jobs._access_log(spark, root), secret, folder).collect()
    given = {r.id: r for r in src.accounts.collect()}
    mails = {r.uid: r.mail for r in src.users.collect()}
    assert sorted(r.id for r in got) == sorted(given)
    for r in got:
        old = given[r.id]
        assert r.partner == old.partner
        assert (r.uid is None) == (old.uid is None) and (r.uid is None or r.uid != old.uid)
        assert r.msisdn == old.msisdn if len(old.msisdn or "") <= 3 else r.msisdn[:3] == old.msisdn[:3] and r.msisdn != old.msisdn
        mail = mails.get(old.uid)
        assert r.mail == (None if mail is None else "placeholder@example.org" if "placeholder" in mail.lower() else "user@example.org")
    for as_of in (date(2024, 6, 15), date(2023, 2, 1)):
        spark.conf.set("carrierkpi.as_of", as_of.isoformat())
        try:
            for job in (jobs.wide_report, jobs.long_report, jobs.monthly_active_users):
                assert _sorted(job(spark, folder)) == _sorted(job(spark, root))
        finally:
            spark.conf.unset("carrierkpi.as_of")
