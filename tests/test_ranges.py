"""Distinct users of any range of days from daily summaries, against exact counts."""

from __future__ import annotations

from ledgerflow import jobs


def test_active_users_of_any_range(spark, data_root):
    source = f"{data_root}/sf0.1"
    days = {}
    rows = jobs.named_activity(spark, source).where("EVENT_NAME <> 'login'").select("EVENT_DATE", "USER_ID").distinct()
    for row in rows.collect():
        days.setdefault(row.EVENT_DATE, set()).add(row.USER_ID)
    found = jobs.active_users_any_range(spark, source).collect()
    assert len(found) == 465
    for row in found:
        exact = len(set().union(*[users for day, users in days.items() if row.first_day <= day <= row.last_day]))
        assert abs(row.active_users - exact) <= max(1, 0.02 * exact)
    later = jobs.active_users_any_range(spark, source, "2024-03-30", "2024-04-02").collect()
    assert {r.active_users for r in later if str(r.first_day) > "2024-03-30"} == {0}
