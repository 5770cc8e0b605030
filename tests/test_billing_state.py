"""Tests for how streaming billing deduplicates conflicting records of a claim. All claims are synthetic."""

from claimtide import schemas
from claimtide.sources.topics import FolderTopic
from claimtide.streaming.batches import UNTIL_DRAINED
from claimtide.streaming.billing import start_daily_billing
from tests.helpers import claim, make_df, message, rows


def test_bills_only_latest_claim_record_without_python_state(spark, lake, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    checkpoint = lake.checkpoint("job")
    snapshots = []
    original = claim(amount=10.0, at="2026-01-02")
    stale = claim(amount=5.0, at="2026-01-01")
    reassigned = claim(amount=20.0, at="2026-01-03", provider="p2")
    voided = claim(amount=0.0, at="2026-01-04")
    for batch in (
        [original, claim(at=None)],
        [reassigned, original, stale],
        [voided, reassigned],
    ):
        topic.send(make_df(spark, map(message, batch), schemas.MESSAGE))
        start_daily_billing(
            topic.read_stream(spark), lake, checkpoint, UNTIL_DRAINED
        ).awaitTermination()
        snapshots.append(
            rows(
                lake.streamed_daily.read(),
                "provider_id",
                "claims_count",
                "total_billed",
            )
        )
    assert snapshots == [[("p1", 1, 10)], [("p2", 1, 20)], []]
    assert rows(
        spark.read.load(f"{checkpoint}/claims", "state-metadata"), "operatorName"
    ) == [("stateStoreSave",)]
