"""Plan shape: built-in expressions only, no windows (which hold a whole key group in
one task), no Expand in the matrix, filters and column pruning reach the Parquet scan."""

from finpulse.jobs import cohorts, ledger
from finpulse.plans.cards import card_overview
from finpulse.plans.ledger import current_versions
from finpulse.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def data():
    from conftest import data_root

    return str(data_root() / "sf0.01")


def test_activity_matrix_has_no_window_or_expand(spark):
    text = plan_text(cohorts.activity_matrix(spark, data()))
    assert "Expand" not in text
    assert "Window" not in text


def test_version_choice_reads_the_ledger_twice_at_most(spark):
    text = plan_text(ledger.ledger_eligible_versions(spark, data()))
    assert text.count("ledger.parquet") <= 2
    assert "Window" not in text


def test_overview_reads_the_ledger_once_and_doubles_rows_at_most(spark):
    # The report returns its stored copy, so this is the plan of what it stores.
    df = card_overview(current_versions(Tables(spark, data()).ledger))
    text = plan_text(df)
    # One version choice: the rows and the per-id maxima, no second pass for user counts.
    assert text.count("ledger.parquet") <= 2
    assert "Subquery" not in text
    # The only Expand is the two-set (id, customer) one, not one projection per DISTINCT.
    expands = [n for n in _nodes(df) if n.nodeName() == "Expand"]
    assert len(expands) == 1 and expands[0].projections().size() == 2


def _nodes(df):
    """Every node of the executed plan (descending into adaptive plans)."""
    out, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        out.append(node)
        children = node.children()
        todo.extend(children.apply(i) for i in range(children.size()))
    return out
