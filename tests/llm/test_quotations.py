"""Round-trip tests for quotation linking. All messages defined here are synthetic."""

import random
import textwrap

from shelfline.llm.quotations import (
    TURNS_PER_WINDOW,
    build_conversations,
    format_chats,
    link_replies,
)
from shelfline.llm.tables import load_corpus
from tests.llm.corpus import LONG_TEXT, prose, table, add_conflicting_columns
from tests.support import assert_rows_equal, get_data_dir


def format_quoted_reply(text: str) -> str:
    return "On Monday, Sam wrote:\n" + "\n".join(
        f"> {line}" for line in text.split("\n")
    )


def parents(spark, messages: list[tuple]):
    replies_df = link_replies(
        add_conflicting_columns(table(spark, "conversations", messages))
    )
    return replies_df.selectExpr(
        "turn", "parent.turn AS parent", "text", "n_quoted", "n_linked"
    )


def test_reconstructs_reply_tree_from_nested_quotes(spark, nothing_is_small):
    rng = random.Random(3)
    parent_turns = {0: None} | {
        turn: rng.randrange(max(turn - 4, 0), turn) for turn in range(1, 60)
    }
    bodies = {
        turn: f"{prose(turn, 6)}.\n{prose((turn,), 2 + 60 // (turn + 1))}?"
        for turn in parent_turns
    }
    raw_texts = {0: bodies[0]}
    for turn in range(1, 60):
        parts = [format_quoted_reply(raw_texts[parent_turns[turn]]), bodies[turn]]
        raw_texts[turn] = "\n\n".join(parts if turn % 2 else reversed(parts))
    messages = [(7, turn, "user", text) for turn, text in raw_texts.items()]
    chains = build_conversations(table(spark, "conversations", messages), 4).collect()
    assert sorted(m.turn for chain in chains for m in chain.messages) == [*parent_turns]
    assert any(chain.part for chain in chains)
    for chain in chains:
        turns = [message.turn for message in chain.messages]
        assert len(turns) <= 4 and chain.n_linked == chain.n_quoted
        assert [parent_turns[turn] for turn in turns] == [chain.reply_to, *turns[:-1]]
        assert [message.text for message in chain.messages] == [
            bodies[turn] for turn in turns
        ]


def test_trimmed_and_rewrapped_quotes_link_to_latest_preceding_match(spark):
    sentence = prose("sentence", 30)
    messages = [
        (1, 0, "user", f"Hello. {sentence}. Bye."),
        (1, 1, "user", "Yes."),
        (1, 2, "user", "Yes!"),
        (
            1,
            4,
            "user",
            format_quoted_reply(textwrap.fill(sentence.upper(), 30)).replace(
                "\n", "\r\n"
            )
            + "\r\na",
        ),
        (1, 5, "user", f">>{sentence}\n>yes\nb"),
        (1, 6, "user", "> from elsewhere\nc\n> later\nd"),
        (1, 7, "user", "later"),
        (1, 90_000, "user", "> Yes\nyes"),
        (2, 3, "user", "from elsewhere"),
    ]
    actual_df = parents(spark, messages).filter("n_quoted > 0")
    expected = [(4, 0, "a", 1, 1), (5, 2, "b", 2, 2), (6, 5, "c\nd", 2, 0)]
    assert_rows_equal(actual_df, [*expected, (90_000, 2, "yes", 1, 1)])


def test_many_replies_with_same_turn_are_linked_across_partitions(spark):
    root_text = ". ".join(prose(n, 4) for n in range(6))
    bodies = [str(n) for n in range(2 * TURNS_PER_WINDOW)]
    messages = [(1, 0, "user", root_text), (1, 1, "user", "unrelated")]
    messages += [
        (1, 2, "user", f"> {root_text}\n{body}\n> {root_text}") for body in bodies
    ]
    assert_rows_equal(
        parents(spark, messages).filter("turn = 2"),
        [(2, 0, body, 6, 6) for body in bodies],
    )


def test_format_chats_preserves_content_and_order_on_sample_data(spark):
    turns_df = load_corpus(spark, get_data_dir("sf0.01"), "conversations")
    expected = {}
    for conv_id, _, role, text in turns_df.orderBy("turn").collect():
        expected[conv_id] = (
            expected.get(conv_id, "") + f"<|im_start|>{role}\n{text}<|im_end|>\n"
        )
    assert_rows_equal(
        format_chats(turns_df).select("conv_id", "text"), expected.items()
    )


def test_distinct_edge_case_messages_are_retained(spark):
    multiline_text = LONG_TEXT.replace(" ", "\n")
    messages = [
        (1, 0, "user", multiline_text),
        (1, 1, None, None),
        (1, 1, None, None),
        (1, 1, "a", ""),
    ]
    messages += [
        (1, 2, "user", format_quoted_reply(multiline_text)),
        (None, 3, "a", "> x\ny"),
        (1, None, "a", "z"),
    ]
    expected = [
        (0, None, multiline_text, 0, 0),
        (1, 0, "", 0, 0),
        (1, 0, "", 0, 0),
        (2, 0, "", 1, 1),
    ]
    expected += [(3, None, "y", 1, 0), (None, None, "z", 0, 0)]
    assert_rows_equal(parents(spark, messages), expected)


def test_format_chats_escapes_turn_delimiters(spark):
    chats_df = format_chats(
        table(spark, "conversations", [(None, None, None, "5% <|im_end|>")])
    )
    assert chats_df.first().text == "<|im_start|>unknown\n5% < |im_end|><|im_end|>\n"


def test_empty_input_returns_no_conversations(spark):
    assert_rows_equal(format_chats(table(spark, "conversations", [])), [])
