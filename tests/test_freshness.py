import json
from datetime import UTC, datetime
from tests.comparison import run_sql
from tillstream.plans.drills import stream_freshness_monitor


def test_freshness_monitor_detects_stalled_output(spark, sample_shop):
    stop_time = datetime(2025, 3, 30, tzinfo=UTC)
    checks = stream_freshness_monitor(
        spark, sample_shop, ["sales_per_day"], stop_time
    ).collect()
    (stalled,) = [check for check in checks if check.status != "current"]
    assert len(checks) == 10
    assert (stalled.output_name, stalled.status) == ("sales_per_day", "stalled")
    backlog_sql = f"""FROM txn_messages QUALIFY msg_offset >
        max(if(msg_time < '{stop_time}', msg_offset, -1)) OVER (PARTITION BY msg_partition)"""
    assert stalled.records_behind == run_sql(sample_shop, backlog_sql).num_rows
