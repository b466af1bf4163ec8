"""Plan shapes the design relies on: JVM-side expressions, pruned scans, partial aggregation."""

from __future__ import annotations

from pollwise.operators import ledger as L
from pollwise.operators import library as LIB
from pollwise.plans import ledger, responses
from pollwise.sources.tables import read_table
from tests.support import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_rows_stay_in_the_jvm(spark):
    tables = tables_dir("sf0.001")
    snapshot = LIB.library_snapshot(read_table(spark, tables, "library_payloads"))
    plan = _plan(L.new_ledger_rows(snapshot, L.ledger_totals(read_table(spark, tables, "play_ledger"))))
    assert not any(node in plan for node in PYTHON_NODES)


def test_classification_stays_in_the_jvm(spark):
    plan = _plan(responses.classify_responses(spark, tables_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_ledger_totals_prune_and_combine_before_the_shuffle(spark):
    plan = _plan(ledger.ledger_totals(spark, tables_dir("sf0.001")))
    assert "partial_sum" in plan and "Exchange" in plan
    assert plan.index("partial_sum") > plan.index("Exchange")  # partial aggregate sits below the exchange
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "game_name" not in read_schema and "create_time" not in read_schema
