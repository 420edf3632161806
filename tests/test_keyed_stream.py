"""The keyed sink of update-mode streams, fed with batches made up for the test."""

from collections import Counter

from helpers import rows
from ledgerline.streaming.keyed import KeyedChangelog


def test_readers_start_from_the_latest_snapshot(spark, tmp_dir):
    sink, expected = KeyedChangelog(f"{tmp_dir}/figures", ["k"], snapshot_every=3), {}

    def land(number: int) -> None:
        made = [(None if k == 3 else k, None if k == 1 else number) for k in range(number % 4 + 1)]
        sink.write_batch(spark.createDataFrame(made, "k int, v int"), number)
        expected.update(made)
        assert rows(sink.current(spark)) == Counter(expected.items())

    for number in range(8):
        land(number)
        if number == 5:
            land(number)  # replayed after its snapshot was saved
    # Batches that the snapshot covers aren't read again, whatever they hold by now.
    spark.createDataFrame([(0, -1), (9, -1)], "k int, v int").write.mode("overwrite").parquet(f"{tmp_dir}/figures/batch_id=2")
    assert rows(sink.current(spark)) == Counter(expected.items())
