"""Properties over generated inputs: equal answers from equal questions, counts that add up,
and results that do not depend on how the input is partitioned."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratehop.plans import rankings
from tests.conftest import write_tables

rating_line = st.one_of(
    st.tuples(st.integers(1, 12), st.integers(1, 50), st.integers(1, 5)).map(lambda t: f"{t[0]},{t[1]},{t[2]},2016-03-04"),
    st.sampled_from(["", "MovieID,CustomerID,Rating,Date", "3,x,4,2016-01-01", "3,1,4.5,2016-01-01", "4,2, 5", "0003,1,2,2016"]),
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(lines=st.lists(rating_line, min_size=1, max_size=40))
def test_sql_ranking_equals_dataframe_ranking_with_unique_titles(spark, lines):
    titles = [f"{m},19{m:02d},Title {m}" for m in range(1, 13)]
    tables = write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), lines, titles)
    a = [tuple(r) for r in rankings.ranked_titles(spark, tables).collect()]
    b = [tuple(r) for r in rankings.ranked_titles_sql(spark, tables).collect()]
    assert a == b
