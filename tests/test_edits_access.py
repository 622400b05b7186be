"""Batch edits and per-viewer visibility on small made-up rows."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from rosterflow.operators import access, edits, maps
from tests.builders import EARLIER, households, members

T0 = datetime(2026, 9, 13, tzinfo=timezone.utc)


def test_contact_edits_log_only_real_changes(spark):
    m = members(spark, [{"id": "m1", "full_name": "A", "individual_phone": "1"},
                        {"id": "f1", "full_name": "F", "is_non_member": True, "city": "X"}])
    t = [EARLIER + timedelta(hours=i) for i in range(4)]
    e = spark.createDataFrame([
        ("e1", "m1", "individual_phone", "2", "p", t[0]),
        ("e2", "m1", "individual_phone", "2", "p", t[1]),
        ("e3", "m1", "individual_phone", "", "p", t[2]),
        ("e4", "m1", "city", "Ely", "p", t[0]),
        ("e5", "f1", "city", "Y", "p", t[0]),
        ("e6", "m1", "birth_date", "x", "p", t[0]),
        ("e7", "zz", "city", "Q", "p", t[0]),
    ], "edit_id string, member_id string, field_name string, new_value string, changed_by string, changed_at timestamp")
    nxt, log = edits.apply_contact_edits(m, e)
    assert {(r.edit_id, r.old_value, r.new_value) for r in log.collect()} == {
        ("e1", "1", "2"), ("e3", "2", None), ("e4", None, "Ely")}
    rows = {r.id: r for r in nxt.collect()}
    assert (rows["m1"].individual_phone, rows["m1"].city, rows["f1"].city) == (None, "Ely", "Y")
    assert nxt.count() == 2


def test_status_edits_reject_friends_and_flag_value(spark):
    m = members(spark, [{"id": "m1", "full_name": "A", "lcr_status": None},
                        {"id": "f1", "full_name": "F", "is_non_member": True}])
    h = households(spark, [{"id": "h1", "household_name": "O'Neil"}, {"id": "h2", "household_name": "Lee", "activity_status": ""}])
    e = spark.createDataFrame([
        ("members", "m1", "unknown", T0), ("members", "f1", "active", T0),
        ("households", "h1", "Check for Moved Out", T0), ("households", "h2", "Unknown", T0),
        ("members", "m1", "bogus", T0 - timedelta(days=1)), ("members", "nobody", "active", T0),
    ], "table_name string, id string, new_status string, at timestamp")
    nm, nh, d = edits.apply_status_edits(m, h, e)
    assert {(r.table_name, r.id): (r.outcome, r.status) for r in d.collect()} == {
        ("members", "m1"): ("applied", "unknown"), ("members", "f1"): ("rejected", "active"),
        ("households", "h1"): ("rejected", "Active"), ("households", "h2"): ("applied", "Unknown"),
        ("members", "nobody"): ("rejected", None)}
    assert {r.id: r.lcr_status for r in nm.collect()} == {"m1": "unknown", "f1": "active"}
    assert {r.id: r.activity_status for r in nh.collect()} == {"h1": "Active", "h2": "Unknown"}


def test_merge_duplicates_repoints_children(spark):
    m = members(spark, [{"id": "k", "full_name": "A", "original_full_name": "Doe, Al", "household_id": "h"},
                        {"id": "d", "full_name": "A2", "original_full_name": "Doe, Al Jr", "household_id": "h"}])
    pairs = spark.createDataFrame([("k", "d")], "keep_id string, drop_id string")
    visits = spark.createDataFrame([("v1", "d"), ("v2", "k"), ("v3", "d")], "id string, member_id string")
    tasks = spark.createDataFrame([("t1", "d")], "id string, member_id string")
    nm, report, children = edits.merge_duplicates(m, pairs, {"visits": (visits, "member_id"), "tasks": (tasks, "member_id")})
    assert [(r.keep_id, r.drop_id, r.new_original_full_name, r.repointed) for r in report.collect()] == [
        ("k", "d", "Doe, Al Jr", 3)]
    assert [(r.id, r.original_full_name) for r in nm.collect()] == [("k", "Doe, Al Jr")]
    assert {r.member_id for r in children["visits"].collect()} == {"k"}


def test_note_edits_store_empty_paragraph_as_empty(spark):
    notes = spark.createDataFrame([("m1", "<p>hi</p>"), ("m2", None)], "id string, notes string")
    e = spark.createDataFrame([("e1", "m1", "<p>hi</p>", T0), ("e2", "m1", "<p> </p>", T0 + timedelta(1)),
                               ("e3", "m2", "<p><br></p>", T0), ("e4", "m2", "", T0 + timedelta(1))],
                              "edit_id string, id string, html string, at timestamp")
    nxt, kept = edits.apply_note_edits(notes, e)
    assert sorted(r.edit_id for r in kept.collect()) == ["e2", "e3"]
    assert {r.id: r.notes for r in nxt.collect()} == {"m1": "", "m2": ""}


def test_friends_added_and_promoted(spark):
    m = members(spark, [{"id": "f1", "full_name": "Lone, Friend", "is_non_member": True, "address": "1 Elm"},
                        {"id": "f2", "full_name": "No Address", "is_non_member": True}])
    h = households(spark, [{"id": "h1", "household_name": "Elm"}])
    promo, nh, nm = edits.promote_friends(m, h, T0)
    p = promo.collect()
    assert [(r.friend_id, r.household_name, r.activity_status) for r in p] == [("f1", "Lone, Friend", "Unknown")]
    assert {r.id: r.household_id for r in nm.collect()}["f1"] == p[0].household_id and nh.count() == 2
    req = spark.createDataFrame([("r1", "Kid, A", "h1", "9 Oak", None, None, None), ("r2", "Kid, B", "hX", None, None, None, None)],
                                "request_id string, full_name string, household_id string, address string, city string, state string, zip string")
    nm2, d = edits.add_friends(m, h, req, T0)
    assert {r.request_id: r.outcome for r in d.collect()} == {"r1": "added", "r2": "rejected"}
    added = nm2.where("full_name = 'Kid, A'").first()
    assert (added.is_non_member, added.household_id, added.address) == (True, "h1", None)


def test_visibility_matches_brute_force(spark):
    roles = ["bishop", "rs_president", "bishopric", "org_president", "ward_council", None, "leadership"]
    prof = spark.createDataFrame([(f"p{i}", r, "Org") for i, r in enumerate(roles)], "id string, role string, org string")
    sens = [None, "bishop_only", "leadership", "bishopric", "ward_council", "other"]
    visits = [(f"v{i}{j}{k}", lvl, s, priv) for i, lvl in enumerate([None, 0, 1, 2, 3, 4, 5, 9])
              for j, s in enumerate(sens) for k, priv in enumerate([None, False, True])]
    vdf = spark.createDataFrame(visits, "id string, permission_level int, sensitivity string, private_to_bishop boolean")
    tdf = spark.createDataFrame([(f"t{i}", lvl) for i, lvl in enumerate([None, 1, 3, 5, 7])], "id string, permission_level int")
    got = {(r.viewer_id, r.table_name, r.row_id) for r in access.filter_by_sensitivity(vdf, tdf, prof).collect()}
    levels = {"bishop": 1, "rs_president": 2, "bishopric": 3, "org_president": 4, "ward_council": 5}
    smap = {"bishop_only": 1, "leadership": 2, "bishopric": 3, "ward_council": 5}
    want = set()
    for i, role in enumerate(roles):
        lv = levels.get(role)
        if lv is None:
            continue
        for vid, lvl, s, priv in visits:
            limit = 1 if priv else min(1 if lvl is None else lvl, smap.get(s, 1))
            if lv <= limit:
                want.add((f"p{i}", "visits", vid))
        for j, lvl in enumerate([None, 1, 3, 5, 7]):
            if lv <= (1 if lvl is None else lvl):
                want.add((f"p{i}", "tasks", f"t{j}"))
    assert got == want


def test_visit_recency_bands(spark):
    hh = households(spark, [{"id": f"h{d}", "household_name": f"H{d}"} for d in (30, 31, 90, 91, -2)]
                    + [{"id": "none", "household_name": "N"}])
    as_of = date(2026, 9, 13)
    v = spark.createDataFrame([(f"h{d}", as_of - timedelta(days=d)) for d in (30, 31, 90, 91, -2)]
                              + [(None, as_of)], "household_id string, visit_date date")
    got = {r.household_id: (r.days_since, r.band) for r in maps.visit_recency(hh, v, as_of).collect()}
    assert got == {"h30": (30, "le_30"), "h31": (31, "le_90"), "h90": (90, "le_90"), "h91": (91, "gt_90"),
                   "h-2": (-2, "le_30"), "none": (None, "none")}


def test_write_policies(spark):
    people = spark.createDataFrame([("b", "bishop"), ("p", "rs_president"), ("l", "leadership"), ("n", None)], "id string, role string")
    accounts = spark.createDataFrame([(i,) for i in "bplnx"], "id string")
    expected = [
        ("b", "bishop_notes", "INSERT", None, None), ("p", "bishop_notes", "INSERT", None, "role not permitted"),
        ("p", "leadership_notes", "INSERT", None, None), ("n", "leadership_notes", "INSERT", None, "role not permitted"),
        ("l", "callings", "INSERT", None, None), ("n", "calling_assignments", "DELETE", None, None),
        ("x", "callings", "INSERT", None, "role not permitted"), ("x", "tasks", "INSERT", None, None),
        ("b", "tasks", "DELETE", None, "no policy"), ("b", "settings", "UPDATE", None, "no policy"),
        ("n", "profiles", "UPDATE", "n", None), ("b", "profiles", "UPDATE", "n", "not own row"),
        ("b", "profiles", "UPDATE", None, "not own row"), ("stranger", "tasks", "INSERT", None, "no account"),
        (None, "tasks", "INSERT", None, "no account"),
    ]
    writes = spark.createDataFrame([(str(i), *e[:4]) for i, e in enumerate(expected)],
                                   "change_id string, actor_id string, table_name string, command string, row_id string")
    got = {int(r.change_id): (r.decision, r.reason) for r in access.authorize_changes(writes, people, accounts).collect()}
    assert got == {i: ("denied" if e[4] else "allowed", e[4]) for i, e in enumerate(expected)}
