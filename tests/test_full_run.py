"""The first run on an empty store against the separate jobs, and a second run on its result."""

from __future__ import annotations

import pytest

from pollwise.operators import boards as B
from pollwise.operators import repositories as RP
from pollwise.plans.repos.full import fresh_store_run
from pollwise.sources.stores import StoredSlices, StoredTable
from pollwise.sources.tables import SCHEMAS, read_table
from tests.support import spark_rows, tables_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_first_run_equals_the_separate_jobs_and_a_second_changes_nothing(spark, tmp_path, scale):
    tables, store = tables_dir(scale), str(tmp_path)
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("repositories", "daily_ranks")}
    cards = B.cards(B.parse_pages(read_table(spark, tables, "board_pages")))
    ranked = B.merge_stats(empty["repositories"], B.card_stats(cards))
    payloads, texts = read_table(spark, tables, "repo_payloads"), RP.completion_texts(read_table(spark, tables, "summary_replies"))
    detailed = RP.apply_details(ranked, RP.detail_updates(RP.parse_details(payloads)))
    want = spark_rows(RP.apply_summaries(RP.mark_deleted(detailed, RP.deletion_marks(payloads)), texts).select(*RP.REPOSITORY_COLUMNS))
    ranks = spark_rows(B.replace_slices(empty["daily_ranks"], cards)[0].select(*SCHEMAS["daily_ranks"].names))
    for _ in range(2):
        assert spark_rows(fresh_store_run(spark, tables, store)) == want
        assert spark_rows(StoredSlices(spark, store, "daily_ranks", B.SLICE).read()) == ranks


def test_created_tables_have_types_and_defaults(spark, tmp_path):
    repositories = StoredTable(spark, str(tmp_path), "repositories")
    ranks = StoredSlices(spark, str(tmp_path), "daily_ranks", B.SLICE)
    assert repositories.read().schema.simpleString() == SCHEMAS["repositories"].simpleString() and repositories.read().count() == 0
    spark.sql(f"INSERT INTO {repositories.table} (name) VALUES ('a/b')")
    assert [(r.name, r.in_trending_time, r.star_num) for r in repositories.read().collect()] == [("a/b", 0, None)]
    spark.sql(f"INSERT INTO {ranks.table} (date, sort_index) VALUES (DATE '2026-01-01', 1)")
    assert [(r.spoken_language, r.language, r.sort_index) for r in spark.table(ranks.table).collect()] == [("any", "any", 1)]
    repositories.replace(repositories.read())
    assert StoredTable(spark, str(tmp_path), "repositories").read().count() == 1
