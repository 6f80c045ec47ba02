"""Replay recorded messages into a new topic in segments to simulate their original arrival."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, size, unix_micros

from tillstream.folders import Folder
from tillstream.session import scratch_folder
from tillstream.sources.topics import FolderTopic


class Replay:
    """Stages records, partitioned by the integer segment ID `stretch`, until they are released.

    Payloads, partitions, offsets and timestamps are preserved. Records are copied once without a
    shuffle, and releasing a segment only moves its subfolder into `topic`.
    """

    def __init__(self, records: DataFrame, name: str, stretch: Column):
        self._spark = records.sparkSession
        folder = scratch_folder(self._spark)
        self._held = f"{folder}/held"
        self.topic = FolderTopic(self._spark, f"{folder}/{name}", name)
        Folder(self._spark, self.topic.path).create()
        segmented_df = records.withColumn("stretch", stretch.cast("long"))
        segmented_df.write.partitionBy("stretch").parquet(self._held)

    @classmethod
    def in_send_order(cls, source: FolderTopic) -> "Replay":
        """Split a topic by send time into segments of about one micro-batch or file each."""
        num_files, total_bytes = Folder(source.spark, source.path).usage()
        num_segments = max(
            min(math.ceil(total_bytes / source.batch_bytes), num_files), 1
        )
        records = source.read()
        send_time = unix_micros("msg_time")
        quantiles = [i / num_segments for i in range(1, num_segments + 1)]
        end_times = lit(
            records.agg(percentile_approx(send_time, quantiles)).first()[0] or [0]
        )
        return cls(
            records, source.name, size(F.filter(end_times, lambda end: end < send_time))
        )

    def release(self, stretch: int) -> None:
        """Move a staged segment into the topic, if it has any records."""
        segment_folder = Folder(self._spark, f"{self._held}/stretch={stretch}")
        if segment_folder.exists():
            segment_folder.move_to(f"{self.topic.path}/stretch{stretch}")

    def __iter__(self) -> Iterator[int]:
        """Release the remaining segments one at a time in ascending order, yielding each ID."""
        names = Folder(self._spark, self._held).names()
        for segment_id in sorted(int(name.removeprefix("stretch=")) for name in names):
            self.release(segment_id)
            yield segment_id
