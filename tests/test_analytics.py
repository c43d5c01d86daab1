"""Sketches within their error bounds, components against a brute-force union-find,
periods against their reference SQL, and the risk model against held-out members."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from compare import diff, duck_connection, duck_rows, spark_rows
from spanwright.operators.components import connected_components, contracted, representatives, shared_value_pairs
from spanwright.operators.periods import merge_periods
from spanwright.plans import analytics as AN
from spanwright.plans import jobs


def test_approx_members_within_five_percent(spark, small_dir):
    approx = {r.benefit_plan_identifier: r.members
              for r in AN.approx_members_by_plan(spark, small_dir).collect()}
    exact = {r[0]: r[1] for r in jobs.population_all_spans(spark, small_dir)
             .groupBy("benefit_plan_identifier").agg(F.count_distinct("member_identifier"))
             .collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_one_percent_rank(spark, small_dir):
    spans = jobs.model_at(spark, small_dir).plan_span.filter("member_benefit_plan_end_date is not null")
    lengths = {}
    for r in spans.selectExpr("benefit_plan_identifier",
                              "datediff(member_benefit_plan_end_date, member_benefit_plan_start_date) d"
                              ).collect():
        lengths.setdefault(r[0], []).append(r[1])
    for row in AN.approx_span_length_quantiles(spark, small_dir).collect():
        values = sorted(lengths[row.benefit_plan_identifier])
        n = len(values)
        for q, got in ((0.5, row.p50_days), (0.9, row.p90_days)):
            ranks = [i for i, v in enumerate(values, start=1) if v == got]
            assert ranks, (row, q)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1


def brute_force_groups(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_number = {}
    for member, number in links:
        find(member)
        by_number.setdefault(number, []).append(member)
    for members in by_number.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for m in parent:
        groups.setdefault(find(m), set()).add(m)
    return {m: (min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}


def test_duplicate_groups_match_union_find(spark, odd_dir):
    from spanwright.sources.tables import Sources

    links = AN.identification_links(Sources(spark, odd_dir).member_other_id)
    expected = brute_force_groups([tuple(r) for r in links.collect()])
    got = {r.member_identifier: (r.group_id, r.group_size)
           for r in AN.duplicate_member_groups(spark, odd_dir).collect()}
    assert got == expected and got


def test_components_of_a_chain(spark):
    # A path m01 - m02 - ... - m40 through shared numbers, listed from its far end.
    nodes = [f"m{i:02d}" for i in range(1, 41)]
    edges = spark.createDataFrame([(nodes[i], f"n{i}") for i in range(40)]
                                  + [(nodes[i + 1], f"n{i}") for i in range(39)]
                                  + [("x1", "solo")], "e string, v string")
    got = {r.e: r.component for r in connected_components(edges, "e", "v").collect()}
    assert {got[n] for n in nodes} == {"m01"} and got["x1"] == "x1"


def test_components_with_a_large_value_copies_and_nulls(spark):
    # One number held by many members, a long chain in no order, repeated links and missing ones.
    order = [f"c{i * 37 % 101:03d}" for i in range(101)]
    rows = ([(f"h{i:04d}", "many") for i in range(2000)] + [("h0007", "more"), ("z1", "more")] * 3
            + [(order[i + d], f"n{i}") for i in range(100) for d in (0, 1)]
            + [("x1", None), ("x2", None), ("x3", "solo"), (None, "many")])
    edges = spark.createDataFrame(rows, "e string, v string")
    got = {r.e: r.component for r in connected_components(edges, "e", "v").collect()}
    expected = {e: "h0000" if e[0] in "hz" else "c000" if e[0] == "c" else e for e, _ in rows if e}
    assert got == expected | {None: None}


def test_numbers_that_one_member_holds_are_not_carried_on(spark):
    # 3,000 members with numbers of their own, two of whom share one.
    links = spark.range(3000).selectExpr("concat('m', id) e", "concat('n', id) v").unionByName(
        spark.createDataFrame([("m1", "n2")], "e string, v string"))
    assert [tuple(r) for r in shared_value_pairs(links).collect()] == [("m2", "m1")]


def test_contraction_soon_shrinks_a_long_chain(spark):
    # A chain of 2,000 members in ascending order, the worst one for the first round.
    pairs, left = spark.range(1, 2000).selectExpr("id a", "id - 1 b"), []
    for number in range(4):
        pairs = contracted(pairs, representatives(pairs, number)).localCheckpoint()
        left.append(pairs.count())
    assert left[3] < 1000


def test_periods_chain_touching_and_open_spans(spark):
    import datetime as dt
    d = dt.date
    spans = spark.createDataFrame([
        ("a", d(2020, 1, 1), d(2020, 3, 1)), ("a", d(2020, 3, 1), d(2020, 6, 1)),
        ("a", d(2020, 2, 1), d(2020, 2, 15)), ("a", d(2021, 1, 1), None),
        ("a", d(2022, 1, 1), d(2022, 2, 1))], "m string, s date, e date")
    rows = sorted(tuple(r) for r in merge_periods(spans, "m", "s", "e").collect())
    assert rows == [("a", d(2020, 1, 1), d(2020, 6, 1), 3), ("a", d(2021, 1, 1), None, 2)]


def test_risk_model_beats_chance_on_held_out_members(spark, small_dir):
    model = jobs.model_at(spark, small_dir)
    assert AN.held_out_auc(model, AN.DEFAULT_DATE) > 0.6
    scores = AN.disenrollment_risk_model(spark, small_dir)
    assert scores.filter("risk_score < 0 or risk_score > 1").count() == 0
    assert scores.count() > 0


def test_risk_scores_equal_the_fitted_model(spark, small_dir):
    model = jobs.model_at(spark, small_dir)
    examples = AN.past_examples(model, AN.DEFAULT_DATE)
    # Plans that training never saw are scored too.
    fitted = AN.risk_pipeline().fit(examples.filter("plan != 'MCAL002'"))
    both = fitted.transform(examples).select(
        vector_to_array("probability")[1].alias("model"), AN.risk_score(fitted).alias("score"))
    assert both.filter("score is null or abs(model - score) > 1e-9").isEmpty()


def brute_force_periods(spans):
    out = []
    by_member = {}
    for m, s, e in spans:
        by_member.setdefault(m, []).append((s, e))
    for m, items in by_member.items():
        items.sort(key=lambda t: (t[0], t[1] is None, t[1]))
        current = None
        for s, e in items:
            if current and (current[2] is None or s <= current[2]):
                current[3] += 1
                current[2] = None if (current[2] is None or e is None) else max(current[2], e)
            else:
                if current:
                    out.append(tuple(current))
                current = [m, s, e, 1]
        out.append(tuple(current))
    return sorted(out, key=lambda t: (t[0], t[1]))


def test_periods_split_a_hot_member_across_chunks(spark):
    import datetime as dt
    import random

    rng = random.Random(7)
    base = dt.date(2000, 1, 1)
    spans = []
    # One member holds most intervals; others hold a few.  Made-up rows for the test.
    for member, count in (("hot", 400), ("a", 5), ("b", 3)):
        for _ in range(count):
            start = base + dt.timedelta(days=rng.randrange(0, 3000))
            length = rng.choice([0, 1, 5, 20, 60, None]) if rng.random() < 0.97 else None
            end = None if length is None else start + dt.timedelta(days=length)
            spans.append((member, start, end))
    df = spark.createDataFrame(spans, "m string, s date, e date")
    expected = brute_force_periods(spans)
    for chunks in (1, 3, 16):
        got = sorted((tuple(r) for r in merge_periods(df, "m", "s", "e", chunks=chunks).collect()),
                     key=lambda t: (t[0], t[1]))
        assert got == expected, chunks


def test_risk_model_round_trip(spark, small_dir, tmp_path):
    model = jobs.model_at(spark, small_dir)
    fitted = AN.fit_risk_model(model, AN.DEFAULT_DATE)
    path = str(tmp_path / "risk-model")
    AN.save_risk_model(fitted, path)
    loaded = AN.load_risk_model(path)
    first = AN.score_open_spans(model, fitted, AN.DEFAULT_DATE)
    again = AN.score_open_spans(model, loaded, AN.DEFAULT_DATE)
    assert diff(spark_rows(first), spark_rows(again)) is None
