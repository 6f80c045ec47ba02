"""Producer job that publishes checkouts as messages on the sales topic."""

from pyspark.sql import Column, DataFrame

from tillstream.operators.messages import decode_sales, encode_sales
from tillstream.operators.pricing import price_checkouts, find_unsent_checkouts
from tillstream.sources.topics import Source, Topic


def publish(
    checkouts: DataFrame, catalog: DataFrame, topic: Topic, only: Column | None = None
) -> None:
    """Price checkouts of catalog products and publish each as a message keyed by transaction ID.

    `only` is an optional filter applied to the priced sales before publishing.
    """
    sales = price_checkouts(checkouts, catalog)
    topic.publish(encode_sales(sales if only is None else sales.filter(only)))


def resume(
    checkouts: DataFrame, catalog: DataFrame, published: Source, topic: Topic
) -> None:
    """Resume an interrupted run by publishing only the checkouts missing from `published`.

    `published` is usually the same topic as `topic`.
    """
    published_sales = decode_sales(published.read(), ["transactionId"])
    publish(find_unsent_checkouts(checkouts, published_sales), catalog, topic)
