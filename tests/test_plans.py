"""Plan properties the jobs rely on at scale, read from Spark's own plans."""

from __future__ import annotations


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_member_pick_limits_groups_before_the_shuffle(spark, small_dir):
    from spanwright.plans import jobs

    text = formatted(jobs.build_member(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text
    partial = text.index("Partial")
    assert "Exchange" in text[partial:]


def test_member_scan_pushes_bounds_and_prunes_columns(spark, small_dir):
    from spanwright.plans import jobs

    text = formatted(jobs.build_member(spark, small_dir))
    scan = text[text.index("member_version.parquet"):]
    scan = scan[:scan.index("ReadSchema")] + scan[scan.index("ReadSchema"):].split("\n")[0]
    assert "PushedFilters" in scan and "version_exp_date" in scan
    read_schema = scan[scan.index("ReadSchema"):]
    assert "member_middle_name" not in read_schema
    assert "marital_status_code" not in read_schema


def test_only_fixed_lists_are_broadcast_and_without_hints(spark, small_dir):
    from spanwright.plans import jobs

    df = jobs.build_member(spark, small_dir)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("strategy=broadcast") == 0
    df.count()
    physical = plan_text(df)
    # The broadcast side is the join's last child, so its subtree ends the plan text.
    assert physical.count("BroadcastExchange") == 1
    broadcast_side = physical[physical.index("BroadcastExchange"):]
    assert "county_xwalk.parquet" in broadcast_side
    assert "member_version.parquet" not in broadcast_side


def test_provider_dated_population_joins_reduced_sides(spark, small_dir):
    from spanwright.plans import jobs

    text = formatted(jobs.population_capitation(spark, small_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_member_details_are_gathered_without_a_chain_of_joins(spark, small_dir):
    from spanwright.plans import jobs
    from spanwright.plans import publish as PB

    model = jobs.model_at(spark, small_dir, materialize=(
        "hcp", "member", "address", "identifier", "ethnicity", "contact", "provider", "compliance", "other_insurance"))
    plan = PB.member_profile(model)._jdf.queryExecution().optimizedPlan().toString()
    # Only the wellness scope looks up the county and the enrolment.
    assert plan.count("Join LeftOuter") == 2
