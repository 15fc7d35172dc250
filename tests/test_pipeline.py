"""The daily job's reports: a rerun only restamps facts, and a resumed run equals a clean one."""

from docmart.plans import loads

FACTS = {"user_sessions", "event_logs", "support_tickets"}


def test_loaded_at_is_applied_to_every_fact_row(spark, sf001):
    at = loads.SECOND_LOADED_AT
    df = loads.load_event_logs(spark, sf001, loaded_at=at)
    assert {r.source_loaded_at for r in df.select("source_loaded_at").distinct().collect()} == {
        at.replace(tzinfo=None)}
