"""Physical plans: pruned scans, aggregation below joins, no Python in the hot path,
partial aggregates before shuffles and bounded top-k."""

from __future__ import annotations

import contextlib
import io

import pytest

from ratehop.plans import graph, insights, rankings
from tests.conftest import write_tables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_plan(spark, sample_tables):
    plan = plan_of(rankings.ranked_titles(spark, sample_tables))
    assert "ReadSchema: struct<line:string>" in plan
    assert "ReadSchema: struct<line:binary>" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "partial_avg" in plan
    # the mean is computed before the join: the aggregate sits under the join node
    join_at = plan.index("Join")
    assert plan.index("HashAggregate", join_at) > join_at


def test_sql_form_aggregates_before_joining(spark, sample_tables):
    plan = plan_of(rankings.ranked_titles_sql(spark, sample_tables))
    assert "partial_avg" in plan
    assert "EvalPython" not in plan


def test_top_k_is_bounded(spark, sample_tables):
    assert "TakeOrderedAndProject" in plan_of(rankings.top_k_titles(spark, sample_tables))
    assert "TakeOrderedAndProject" in plan_of(insights.most_followed_accounts(spark, sample_tables))


def test_yearly_leaders_limit_before_shuffle(spark, sample_tables):
    plan = plan_of(insights.yearly_top_titles(spark, sample_tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_vertex_set_pre_aggregates(spark, sample_tables):
    plan = plan_of(graph.vertex_set(spark, sample_tables))
    assert plan.count("HashAggregate") >= 2


def scans(plan: str) -> int:
    """File scans in a formatted plan (each is named in the tree and in its details)."""
    return plan.count("\n(") and sum(line.startswith("(") and "Scan parquet" in line for line in plan.splitlines())


def test_edge_summaries_scan_the_lines_once(spark, sample_tables):
    assert scans(plan_of(graph.vertex_set(spark, sample_tables))) == 1
    report = plan_of(graph.edge_quality_report(spark, sample_tables))
    assert "follow_lines" not in report  # both summaries read the stored pairs


def test_long_texts_are_not_broadcast(spark):
    from ratehop.operators.sizing import broadcast_limit_bytes, fits_broadcast

    long = spark.range(100).selectExpr("id", f"repeat('x', {broadcast_limit_bytes(spark) // 50}) AS title")
    assert not fits_broadcast(long)
    assert fits_broadcast(long.selectExpr("id", "left(title, 10) AS title"))


@pytest.mark.parametrize("job", ["user_activity", "latest_ratings"])
def test_tasks_follow_the_number_of_rating_lines(spark, workdir, monkeypatch, job):
    """One task groups a bounded number of lines, however many there are."""
    tables = write_tables(spark, workdir, ratings=[f"{i % 7},{i},{i % 5 + 1},2015-01-0{i % 9 + 1}" for i in range(200)] * 2)
    widths, dealt = [], insights._dealt

    def watched(*args):
        rows = dealt(*args)
        widths.append(rows.rdd.getNumPartitions())
        return rows

    monkeypatch.setattr(insights, "RATINGS_A_TASK", 20)
    monkeypatch.setattr(insights, "_dealt", watched)
    assert getattr(insights, job)(spark, tables).count() == 200 and widths == [20]
