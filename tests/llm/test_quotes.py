"""All chat turns in this file are synthetic test data."""

import random

from tests.comparison import assert_rows_equal
from tests.llm.corpus import random_text, with_conflicting_columns
from tillstream.llm.quotes import link_quotations
from tillstream.llm.threads import compute_thread_order

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def test_links_and_strips_quotes_and_orders_by_thread(spark):
    question = "Does the shop open on Sunday? Yes. I need a charger."
    long_text = "\n".join(random_text(seed, 10) + "." for seed in range(2000))
    texts = [
        question,
        "On Monday, Kim wrote:\n> does the SHOP open\n> on Sunday?\n\nYes.",
        long_text,
        "Kim wrote:\r\n> I need a charger.\r\nWhich one?\r\n> Nobody said this.\r\nWe have two.",
        "Thanks!\n\n> Kim wrote:\n> > Does the shop open on Sunday?\n>\n> Yes.",
        "> Said only later.\nToo early.",
        "Said only later.\n>" + long_text.replace("\n", "\n>"),
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows.append((2, 1, "user", "> I need a charger.\nWrong thread."))
    messages = with_conflicting_columns(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), "position", "message"
    )
    assert_rows_equal(
        link_quotations(messages).drop("role"),
        [
            (1, 0, 0, question, 0, None, 0, []),
            (1, 1, 1, "Yes.", 1, 0, 1, [0]),
            (1, 2, 4, "Thanks!", 2, 1, 2, [0, 1]),
            (1, 3, 3, "Which one?\n\nWe have two.", 1, 0, 2, [0]),
            (1, 4, 2, long_text, 0, None, 0, []),
            (1, 5, 6, "Said only later.", 1, 2, 1, [2]),
            (1, 6, 5, "Too early.", 0, None, 1, []),
            (2, 0, 1, "Wrong thread.", 0, None, 1, []),
        ],
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, 1, "b", "> Hello there\nHi"),
        (None, 1, "b", "> Hello there\nHi"),
        (None, 1, "a", None),
        (None, None, None, "Hello there"),
        (3, 0, "a", ">"),
    ]
    assert_rows_equal(
        link_quotations(spark.createDataFrame(rows, MESSAGE_SCHEMA)).drop(
            "quoted_turns", "parent_turn"
        ),
        [
            (None, 0, None, None, "Hello there", 0, 0),
            (None, 1, 1, "b", "Hi", 1, 1),
            (None, 2, 1, "a", "", 0, 0),
            (3, 0, 0, "a", "", 0, 0),
        ],
    )


def test_thread_order_matches_depth_first_traversal(spark):
    rng = random.Random(1)
    parents = {n: rng.choice([None, *range(max(n - 12, 0), n)]) for n in range(120)}

    def walk(parent, depth):
        for message in (n for n in parents if parents[n] == parent):
            yield message, depth
            yield from walk(message, depth + 1)

    rows = [(7, message, parent) for message, parent in parents.items()]
    ordered = compute_thread_order(
        spark.createDataFrame(rows, "conv_id long, message long, parent long")
    )
    assert_rows_equal(
        ordered,
        [(n, position, depth) for position, (n, depth) in enumerate(walk(None, 0))],
    )
