"""Depth-first ordering of reply trees, without collecting a conversation into a single task.

An Euler tour enters and exits each message once, and each step's predecessor depends only on the
message's parent, previous sibling and last reply. Ranking the steps by pointer jumping takes a
logarithmic number of joins on unique keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tillstream.llm.staging import stage
from tillstream.operators.ordering import with_previous_non_null


def compute_thread_order(messages: DataFrame) -> DataFrame:
    """Return (message, position, depth) for each row of (conv_id, message, parent).

    `message` must be a unique number greater than its parent's. Position and depth are zero-based.
    Positions follow a preorder traversal, with siblings and a conversation's root messages ordered
    by `message`.
    """
    steps = stage(_build_euler_tour(messages))
    while not (unresolved := steps.filter("before IS NOT NULL")).isEmpty():
        updated = (
            unresolved.alias("own")
            .join(steps.alias("earlier"), col("own.before") == col("earlier.step"))
            .selectExpr(
                "own.step",
                "earlier.before",
                "own.entered + earlier.entered AS entered",
                "own.depth + earlier.depth AS depth",
            )
        )
        steps = stage(updated.union(steps.filter("before IS NULL")))
    return steps.filter("step % 2 = 0").selectExpr(
        "step div 2 AS message", "entered - 1 AS position", "depth - 1 AS depth"
    )


def _build_euler_tour(messages: DataFrame) -> DataFrame:
    """Build the tour as a linked list in which step 2m enters message m and 2m + 1 exits it."""
    sibling_key = struct("conv_id", "parent")
    ordered = with_previous_non_null(
        messages,
        ["conv_id", "parent", "message"],
        "previous",
        struct(sibling_key.alias("family"), "message"),
    )
    last_replies = messages.groupBy(col("parent").alias("message")).agg(
        F.max("message").alias("last_reply")
    )
    prev_sibling = when(col("previous.family") == sibling_key, col("previous.message"))
    entry_step = 2 * col("message")
    steps = array(
        _euler_tour_step(
            entry_step, coalesce(2 * prev_sibling + 1, 2 * col("parent")), 1, 1
        ),
        _euler_tour_step(
            entry_step + 1, coalesce(2 * col("last_reply") + 1, entry_step), 0, -1
        ),
    )
    return ordered.join(last_replies, "message", "left").select(inline(steps))


def _euler_tour_step(
    step: Column, predecessor: Column, entry_count: int, depth_delta: int
) -> Column:
    return struct(
        step.alias("step"),
        predecessor.alias("before"),
        lit(entry_count).cast("long").alias("entered"),
        lit(depth_delta).cast("long").alias("depth"),
    )
