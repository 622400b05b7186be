"""Checks of a pull against stored people, edits and earlier pulls, each beside a plain loop."""

from collections import defaultdict
from datetime import datetime
from statistics import median

import pytest
from rosterflow.plans import sync_reports as sr
from rosterflow.schemas import CONTACT_FIELDS, EXPORT_DATE_COLUMNS, EXPORT_FLAG_COLUMNS, MEMBER_FIELDS
from rosterflow.sources.tables import Tables

SAMPLES = ["sf0.01", "odd"]


def squeezed(text):
    return " ".join(text.lower().split()) or None if text else None


def digits(text):
    return "".join(c for c in text or "" if c in "0123456789") or None


@pytest.mark.parametrize("sample", SAMPLES)
def test_arrivals_equal_a_plain_comparison(spark, data_root, sample):
    root = f"{data_root}/{sample}"
    records = {(r.source_file, r.row_number): r for r in sr.normalized_pull(spark, root).collect()}
    new = [(r.source_file, r.row_number) for r in sr.pull_changes(spark, root).collect() if r.change_type == "new"]
    people = [(m.id, m.is_non_member is True, m.birth_date, (m.individual_email or "").strip().lower() or None,
               {squeezed(m.full_name), squeezed(m.original_full_name)} - {None}, digits(m.individual_phone))
              for m in Tables(spark, root)["members"].collect()]
    want = {}
    for key in new:
        r = records[key]
        email, name, phone = (r.individual_email or "").strip().lower(), squeezed(r.full_name), digits(r.individual_phone)
        found = {}
        for i, friend, born, mail, names, number in people:
            on = [k for k, same in (("birth_date", born and born == r.birth_date), ("email", mail and mail == email),
                                    ("name", name in names), ("phone", number and number == phone)) if same]
            if len(on) > 1:
                found[(*key, i)] = (r.full_name, friend, on)
        want |= found or {(*key, None): (r.full_name, None, [])}
    got = {(r.source_file, r.row_number, r.member_id): (r.full_name, r.is_friend, r.agrees_on)
           for r in sr.arrivals_to_review(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("sample", SAMPLES)
def test_contact_edits_equal_a_plain_comparison(spark, data_root, sample):
    root = f"{data_root}/{sample}"
    t, plan = Tables(spark, root), sr.plan_for(spark, root)
    members = {m.id: m for m in t["members"].collect() if m.is_non_member is not True}
    records = defaultdict(list)
    for r in plan.classified.where("member_id IS NOT NULL").collect():
        records[r.member_id].append(((r.change_type == "unchanged", r.match_pass, r.source_file, r.row_number), r))
    last = {}
    for c in sorted(t["contact_changes"].collect(), key=lambda c: (c.changed_at, c.id)):
        if c.synced_to_lcr is not True and c.field_name in CONTACT_FIELDS and c.member_id in members:
            last[c.member_id, c.field_name] = c
    pulled_at = t["export_rows"].selectExpr("max(pulled_at)").first()[0]
    want = {}
    for (m, f), c in last.items():
        before, edited = members[m][f] or None, c.new_value or None
        exported = min(records[m])[1][f] or None if m in records else None
        state = ("absent" if m not in records else "confirmed" if exported == edited else
                 "open" if exported == before or c.changed_at > pulled_at else "overwritten")
        want[m, f] = (c.id, before, edited, exported, state)
    got = {(r.member_id, r.field_name): tuple(r)[2:] for r in sr.contact_edit_comparison(spark, root).collect()}
    assert got == want and len({w[-1] for w in want.values()}) >= 3


@pytest.mark.parametrize("sample", SAMPLES)
def test_shares_equal_a_plain_count(spark, data_root, sample):
    root = f"{data_root}/{sample}"
    rows = sr.blanked_fields(spark, root).collect()
    share = {(r.pulled_at, r.field_name): r.filled_share for r in rows}
    pulls = {p for p, _ in share}
    assert len(rows) == len(share) == len(pulls) * len(MEMBER_FIELDS)
    for r in rows:
        usual = median(share[p, r.field_name] for p in pulls if p != r.pulled_at)
        assert r.usual_share == pytest.approx(usual, abs=1e-12) and r.filled_share == r.filled / r.records
        assert r.blanked == (r.filled_share < usual / 2)


@pytest.mark.parametrize("sample", SAMPLES)
def test_recovered_values_equal_a_plain_search(spark, data_root, sample):
    root = f"{data_root}/{sample}"
    rows = {(r.source_file, r.row_number): r for r in Tables(spark, root)["export_rows"].collect()}
    parsed = defaultdict(dict)
    for df in (sr.export_dates(spark, root), sr.export_flags(spark, root)):
        for r in df.collect():
            parsed[r.source_file, r.row_number] |= r.asDict()
    newest = max(r.pulled_at for r in rows.values())
    by_name = defaultdict(list)
    for key, r in rows.items():
        if r.pulled_at < newest and r.full_name:
            by_name[r.full_name].append((-r.pulled_at.timestamp(), *key))
    want = {}
    for key, r in rows.items():
        if r.pulled_at == newest and r.full_name:
            for c in (*EXPORT_DATE_COLUMNS, *EXPORT_FLAG_COLUMNS):
                if (r[c] or "").strip() and parsed[key][c] is None:
                    good = [k for k in sorted(by_name[r.full_name]) if parsed[k[1:]][c] is not None]
                    value = parsed[good[0][1:]][c] if good else None
                    want[(*key, c)] = (r.full_name, r[c], None if value is None else str(value).lower(), rows[good[0][1:]].pulled_at if good else None)
    got = {(r.source_file, r.row_number, r.column_name): tuple(r)[3:] for r in sr.values_to_recover(spark, root).collect()}
    assert got == want and any(w[2] for w in want.values())
