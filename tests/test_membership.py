"""Membership reports against day-by-day counts over the tables they summarise."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from spanwright.operators.versions import with_previous
from spanwright.plans import analytics, jobs, membership
from spanwright.plans import eligibility as EL
from spanwright.plans import entities as E

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def location(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def spans(spark, location):
    return jobs.build_plan_span(spark, location).select(
        "member_identifier", "benefit_plan_identifier", "member_benefit_plan_start_date",
        "member_benefit_plan_end_date").collect()


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_gaps_lie_between_continuous_periods(spark, location):
    periods = defaultdict(list)
    for r in analytics.continuous_enrollment_periods(spark, location).collect():
        if r.period_end != r.period_start:
            periods[r.member_identifier].append((r.period_start, r.period_end))
    expected = set()
    for member, held in periods.items():
        held.sort()
        expected |= {(member, end, start - DAY, (start - end).days)
                     for (_, end), (start, _) in zip(held, held[1:]) if (start - end).days > 45}
    assert expected and rows(membership.member_span_gaps(spark, location)) == expected


def test_monthly_membership_counts_members_once(spark, location, spans):
    months = [dt.date(2025, m, 1) for m in range(8, 13)] + [dt.date(2026, m, 1) for m in range(1, 10)]
    held = {m: defaultdict(set) for m in months}
    for member, plan, start, end in spans:
        for m in months:
            if start <= m and (end is None or end > m):
                held[m][plan].add(member)
    expected = set()
    for before, now in zip(months, months[1:]):
        for plan in held[before].keys() | held[now].keys():
            a, b = held[before][plan], held[now][plan]
            if a or b:
                expected.add((now, plan, len(b), len(b - a), len(a - b)))
    assert rows(membership.monthly_plan_membership(spark, location)) == expected


def test_changes_and_panels_follow_coverage(spark, location):
    model = jobs.model_at(spark, location)
    now = {r.member_identifier: r.benefit_plan_identifier
           for r in jobs.coverage_on_date(spark, location).collect()}
    before = dict(map(tuple, membership.coverage(model, membership.PREVIOUS_DATE).collect()))
    kinds = {(False, True): "ADDED", (True, False): "ENDED", (True, True): "PLAN_CHANGED"}
    assert rows(membership.enrollment_changes(spark, location)) == {
        (m, kinds[m in before, m in now], before.get(m), now.get(m))
        for m in before.keys() | now.keys() if before.get(m) != now.get(m)}
    supplier = {r.member_identifier: r.supplier_identifier
                for r in EL.primary_pcp(model.provider).collect()}
    members, plans = Counter(supplier.get(m) for m in now), defaultdict(set)
    for m, plan in now.items():
        plans[supplier.get(m)].add(plan)
    assert rows(membership.pcp_panel_size(spark, location)) == {
        (s, n, len(plans[s])) for s, n in members.items()}


def test_double_coverage_counts_days_once(spark, location, spans):
    first, last = membership.YEAR_START, membership.YEAR_END
    year = [first + DAY * i for i in range((last - first).days + 1)]
    covered = defaultdict(set)
    for member, _, start, end in spans:
        covered[member] |= {d for d in year if start <= d and (end is None or d < end)}
    expected = set()
    for p in jobs.build_other_insurance(spark, location).collect():
        days = sorted(d for d in covered[p.member_identifier]
                      if (p.effective_date or first) <= d <= (p.termination_date or last))
        if days:
            expected.add((p.member_identifier, p.cob_policy_identifier, p.carrier_name,
                          len(days), days[0], days[-1]))
    assert rows(membership.other_insurance_overlap(spark, location).select(
        "member_identifier", "cob_policy_identifier", "carrier_name", "overlap_days",
        "first_day", "last_day")) == expected


def test_capitation_days_equal_a_count_day_by_day(spark, location, spans):
    first, last = membership.YEAR_START, membership.YEAR_END
    year = [first + DAY * i for i in range((last - first).days + 1)]
    covered = defaultdict(set)
    for member, _, start, end in spans:
        covered[member] |= {d for d in year if start <= d and (end is None or d < end)}
    assigned = defaultdict(list)
    for p in jobs.build_provider(spark, location).collect():
        if (p.provider_relationship or "").upper() == "PCP":
            assigned[p.member_identifier].append(p)
    days, members = Counter(), defaultdict(set)
    for member, held in covered.items():
        for d in held:
            found = [p for p in assigned[member]
                     if p.effective_date <= d and (p.expiration_date is None or d < p.expiration_date)]
            best = min(found, default=None, key=lambda p: (
                -p.effective_date.toordinal(), -p.source_member_version_key, p.supplier_identifier or "",
                p.supplier_network_identifier or ""))
            key = (d.replace(day=1), best and best.supplier_network_identifier, best and best.supplier_identifier)
            days[key] += 1
            members[key].add(member)
    assert rows(membership.capitation_member_days(spark, location)) == {
        (*key, len(members[key]), n) for key, n in days.items()}


def test_detail_history_lists_each_change_once(spark, location):
    versions = defaultdict(dict)
    for r in E.clean_versions(jobs.model_at(spark, location).sources.member_version).collect():
        versions[r.member_identifier][r.source_member_version_key] = r
    expected = set()
    for member, held in versions.items():
        ordered = sorted(held.values(), key=lambda r: (
            r.version_eff_date is not None, r.version_eff_date or 0, r.source_member_version_key))
        for old, new in zip(ordered, ordered[1:]):
            expected |= {(member, new.source_member_version_key, new.version_eff_date and new.version_eff_date.date(),
                          name, old[name] and str(old[name]), new[name] and str(new[name]))
                         for name in membership.TRACKED_DETAILS if old[name] != new[name]}
    assert expected and rows(membership.member_detail_history(spark, location)) == expected


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_previous_row_is_found_across_parts(spark, parts):
    """One entity holds most rows, so its rows lie in several parts."""
    data = [("big", i, i * i) for i in range(200)] + [("a", None, 1), ("a", 1, 2), ("z", 5, None)]
    got = with_previous(spark.createDataFrame(data, "e string, n int, v int"), "e", ["n"], ["v"], parts).collect()
    before = {(r.e, r.n): r.previous and (r.previous.v,) for r in got}
    assert len(got) == len(data)
    assert before == {("big", i): ((i - 1) ** 2,) if i else None for i in range(200)} | {
        ("a", None): None, ("a", 1): (1,), ("z", 5): None}
