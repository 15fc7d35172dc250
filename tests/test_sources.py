"""Sources: JSON lines read like Parquet, malformed records fail, results ignore partitioning."""

import pytest

from docmart.plans import activity, marts
from docmart.sources.collections import scan_collection


def test_json_lines_collection_reads_like_parquet(spark, sf001, tmp_path):
    folder = str(tmp_path)
    parquet = scan_collection(spark, sf001, "user_sessions")
    parquet.write.json(f"{folder}/user_sessions.json")
    json_rows = scan_collection(spark, folder, "user_sessions", fmt="json")
    assert sorted(map(tuple, json_rows.collect()), key=repr) == sorted(map(tuple, parquet.collect()), key=repr)


def test_a_malformed_json_record_fails_the_read(spark, tmp_path):
    path = tmp_path / "users.json"
    # Made-up records for this test; the second is deliberately broken.
    path.mkdir()
    (path / "part-0.json").write_text(
        '{"user_id": "user_001", "name": "A", "email": "a@example.com", "created_at": "2024-01-01T00:00:00Z", "_ord": 1}\n'
        '{"user_id": "user_002", "name": \n')
    with pytest.raises(Exception):
        scan_collection(spark, str(tmp_path), "users", fmt="json").collect()


@pytest.mark.parametrize("query", [marts.build_user_activity_daily, activity.sessionize_event_logs,
                                   activity.events_outside_sessions])
def test_results_do_not_depend_on_shuffle_partitions(spark, sf001, query):
    results = []
    for n in ("3", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        results.append(sorted(map(tuple, query(spark, sf001).collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert results[0] == results[1]


def test_reader_options_reach_the_format(spark, tmp_path):
    (tmp_path / "users.json").write_text('{"user_id": "u1", /* made up for this test */ "name": "Ann"}\n')
    read = scan_collection(spark, str(tmp_path), "users", "json", allowComments="true")
    assert [r.user_id for r in read.collect()] == ["u1"]
