"""Test the state store and weekly window boundaries of repeat-billing alerts. All claims are synthetic."""

from datetime import datetime, timedelta

from claimtide import schemas
from claimtide.sources.lake import Lake
from claimtide.sources.topics import FolderTopic
from claimtide.streaming.batches import UNTIL_DRAINED
from claimtide.streaming.repeats import start_repeat_alerts
from tests.helpers import claim, make_df, message, rows


def test_detects_late_repeats_on_every_weekday_without_python_state(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    event_time_offsets = {
        "second": timedelta(days=1),
        "first": timedelta(),
        "too late": timedelta(days=2, microseconds=1),
    }
    with Lake.fresh_in_catalog(spark) as lake:
        table = lake.repeat_alerts
        checkpoint = lake.checkpoint("job")
        alert_counts = []
        for claim_id, time_offset in event_time_offsets.items():
            event_times = {
                f"m{day}": datetime(2026, 1, day, 12) + time_offset
                for day in range(1, 8)
            }
            messages = [
                message(claim(claim_id, at=ts.isoformat(), patient=patient))
                for patient, ts in event_times.items()
            ]
            topic.send(make_df(spark, messages, schemas.MESSAGE))
            query = start_repeat_alerts(
                topic.read_stream(spark), table, checkpoint, UNTIL_DRAINED
            )
            query.awaitTermination()
            alert_counts.append(table.read().count())
        assert alert_counts == [0, 7, 7]
        assert (
            rows(table.read(), "claim_id", "previous_claim_id")
            == [("second", "first")] * 7
        )
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.operatorName == "stateStoreSave"
        and "rocksdbSstFileSize" in state_operator.customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
