"""SQL statements built from a model give the star's own tables."""

from __future__ import annotations

from conftest import bag, data_dir
from starloom.plans import jobs


def test_statements_equal_the_star(spark):
    folder = data_dir("sf0.001")
    star = jobs.star(spark, folder)
    fact, report = jobs.table_ctas(spark, folder), jobs.sql_over_tables(spark, folder)
    assert bag(fact.collect()) == bag(star.fact.select(*fact.columns).collect())
    assert bag(report.collect()) == bag(star.report.select(*report.columns).collect())
    assert jobs.join_left_subquery(spark, folder).first().differing == 0


def test_mixed_csv_columns_keep_their_text(spark, tmp_path):
    from starloom.sources.csv_files import read_csv_by_header

    for layout, text in (("a", "id,n\n100100098,1\n"), ("b", "n,id\n2,007.50\n")):
        (tmp_path / layout).mkdir()
        (tmp_path / layout / "x.csv").write_text(text)
    rows = {r.n: r.id for r in read_csv_by_header(spark, str(tmp_path)).collect()}
    assert rows == {1: "100100098", 2: "007.50"}
