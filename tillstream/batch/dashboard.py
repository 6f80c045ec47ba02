"""Batch job that builds dashboard chart data from the four totals topics."""

from pyspark.sql import DataFrame

from tillstream.operators.changelog import build_snapshot, filter_valid_totals
from tillstream.operators.panels import panels
from tillstream.operators.totals import ROLLUPS
from tillstream.sources.topics import Broker, Source, TopicGroup


def totals_topics(broker: Broker) -> TopicGroup:
    """Return the four totals topics as a single source."""
    return TopicGroup([broker(rollup.topic) for rollup in ROLLUPS])


def build_panels(totals: Source, strategy: str = "greatest") -> DataFrame:
    """Build all four panels, reading their topics from the earliest to the latest offset."""
    return panels(build_snapshot(filter_valid_totals(totals.read()), strategy))
