"""Physical plans: no Python in the hot path, limits before shuffles, pruning at the scan."""

from docmart.plans import loads, marts
from docmart.plans.loads import fresh_warehouse, load_collection, loaded_table
from docmart.sources.schemas import SESSIONS_TABLE


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_loads_and_marts_run_no_python(spark, sf001):
    for name in ("users", "products", "user_sessions", "event_logs", "support_tickets"):
        plan = _plan(loads.table_rows(spark, sf001, name))
        assert "Python" not in plan and "ArrowEval" not in plan, name
    plan = _plan(marts.user_activity_daily(loaded_table(spark, sf001, "user_sessions")))
    assert "Python" not in plan


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    plan = _plan(loads.table_rows(spark, sf001, "support_tickets"))
    partial = plan.find("WindowGroupLimit")
    assert partial >= 0 and "Partial" in plan and "Final" in plan
    assert plan.rfind("Partial") > plan.find("Exchange")


def test_ticket_texts_never_cross_the_dedup_shuffle(spark, sf001):
    plan = _plan(loads.table_rows(spark, sf001, "support_tickets"))
    below = plan[plan.find("Exchange"):]
    project = next(line for line in below.split("\n") if "Project [" in line)
    assert "AS messages_count" in project
    assert project.count("messages#") == project.count("size(messages#")


def test_the_mart_scan_reads_only_the_columns_it_needs(spark, sf001):
    table = loaded_table(spark, sf001, "user_sessions")
    plan = _plan(marts.user_activity_daily(table))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "pages_visited," not in scan.split("ReadSchema")[-1] and "actions:" not in scan.split("ReadSchema")[-1]
    assert "device_type" not in scan.split("ReadSchema")[-1]


def test_month_reads_touch_only_their_folders(spark, sf001):
    wh = fresh_warehouse(spark)
    load_collection(wh, sf001, "user_sessions")
    df = wh.read_months(SESSIONS_TABLE, ["2024-02"])
    files = df.inputFiles()
    assert files and all("part_month=2024-02" in f for f in files)
    assert {r.part_month for r in df.select("part_month").distinct().collect()} == {"2024-02"}
