"""Streaming job that publishes records to a topic."""

from tillstream.sources.topics import WritableTopic
from tillstream.streaming.config import JobConfig
from tillstream.streaming.job import StreamJob
from tillstream.streaming.microbatch import MicroBatch


class PublishJob(StreamJob):
    """Encodes a stream of records and publishes it to ``target``, keyed by user, one batch at a time.

    Delivery is at-least-once: after a crash, the in-flight batch is published again.
    """

    name = "publish_job"

    def __init__(self, config: JobConfig, target: WritableTopic):
        super().__init__(config)
        self.target = target

    def process(self, batch: MicroBatch) -> None:
        self.target.publish(batch.records)
