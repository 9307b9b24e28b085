"""Tests for reconstructing reply threads from quoted text. All messages are synthetic."""

import random
import re

from jobgauge.llm.quotations import link_quotations
from jobgauge.session import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns


def make_messages_df(spark, rows):
    df = spark.createDataFrame(
        rows, "message_id long, sent_at long, text string"
    ).coalesce(3)
    return with_conflicting_columns(df.selectExpr("*", "CAST(NULL AS string) AS role"))


def linked(spark, rows):
    results = materialize(link_quotations(make_messages_df(spark, rows))).collect()
    assert len(results) == len({message_id for message_id, *_ in rows})
    return {row.message_id: row for row in results}


def quote_text(text):
    return "> " + text.replace("\n", "\n> ")


def test_links_replies_across_quoting_styles(spark, executed_plans):
    root_text = "Shall we meet on Friday? The hall is free. Bring the maps.\n\nAnd who has the key?"
    cases = [
        (root_text, None, None, root_text),
        (f"Yes.\n\nOn Monday, Kim wrote:\n{quote_text(root_text)}", 0, 1, "Yes."),
        (">AND WHO\r\n>has  the key?\r\nI do.", 0, 1, "I do."),
        (
            "> The hall is free.\nNot so.\n> Bring the maps.\nWhich?",
            0,
            1,
            "Not so.\n\nWhich?",
        ),
        ("> Kim schrieb:\n> > And who has the key?\n> I do.\nThanks.", 2, 1, "Thanks."),
        (">> Thanks.\n> This message was lost.\nAgreed.", 4, 2, "Agreed."),
        (
            "> Nobody here said this.\nAs a poet wrote: 1 > 0",
            None,
            None,
            "As a poet wrote: 1 > 0",
        ),
        ("> Only said later.\nOdd.", None, None, "Odd."),
        ("> Only said later.\nOnly said later.", None, None, "Only said later."),
        ("> Agreed.", 5, 1, ""),
    ]
    messages = linked(spark, [(i, i, text) for i, (text, *_) in enumerate(cases)])
    for i, (_, *expected) in enumerate(cases):
        assert [
            messages[i].parent_id,
            messages[i].quote_level,
            messages[i].text,
        ] == expected
    thread = sorted(
        (row.turn, message_id)
        for message_id, row in messages.items()
        if row.conversation_id == 0
    )
    assert thread == list(enumerate([0, 1, 2, 3, 4, 5, 9]))
    assert not re.search("Python|Arrow|Pandas", "".join(executed_plans))


def test_reconstructs_threads_with_deep_chain_and_high_fan_out(spark, as_at_scale):
    rng = random.Random(0)
    parents = [None, *range(39), None, *[40] * 100]
    parents += [rng.choice([None, *range(i)]) for i in range(len(parents), 300)]
    texts = [f"{prose(rng, 8)}\n{prose(rng, 8)}" for _ in parents]
    rows, roots, depths = [], [], []
    for i, parent in enumerate(parents):
        quotes = [] if parent is None else [quote_text(texts[parent])]
        rows.append((-i, i, "\n".join([*quotes, texts[i]])))
        roots.append(i if parent is None else roots[parent])
        depths.append(0 if parent is None else depths[parent] + 1)
    messages = linked(spark, rng.sample(rows, len(rows)))
    for i, parent in enumerate(parents):
        thread = sorted(
            (depths[j], j) for j in range(len(parents)) if roots[j] == roots[i]
        )
        row = messages[-i]
        assert row.parent_id == (None if parent is None else -parent)
        assert (row.conversation_id, row.depth) == (-roots[i], depths[i])
        assert (row.turn, row.text) == (thread.index((depths[i], i)), texts[i])


def test_ambiguous_quote_links_to_latest_preceding_source(spark, as_at_scale):
    rows = [(i, 0, "> Hello!\nHi." if i % 60 else "Hello!") for i in range(180)]
    parents = {
        message_id: row.parent_id for message_id, row in linked(spark, rows).items()
    }
    assert parents == {i: i - i % 60 if i % 60 else None for i in range(180)}


def test_history_nested_under_matched_quote_is_not_shuffled(spark, shuffled_bytes):
    rng = random.Random(1)
    texts = [prose(rng, 8) for _ in range(200)]

    def measure_shuffle_bytes(paragraphs):
        rows = [(i, 0, text) for i, text in enumerate(texts)]
        for i, text in enumerate(texts):
            history = quote_text("\n\n".join(prose(rng, 4) for _ in range(paragraphs)))
            rows.append((200 + i, 1, "Noted.\n" + quote_text(f"{text}\n{history}")))
        bytes_before = shuffled_bytes()
        messages = linked(spark, rows)
        assert [messages[200 + i].parent_id for i in range(200)] == list(range(200))
        return shuffled_bytes() - bytes_before

    assert measure_shuffle_bytes(paragraphs=100) < 1.1 * measure_shuffle_bytes(
        paragraphs=1
    )


def test_handles_edge_case_messages(spark):
    rows = [(i, 1, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(10, 2, f"> {EDGE_CASE_TEXTS[-1]}\nlong")] * 2 + [
        (10, 3, "a later version")
    ]
    rows += [
        (None, None, "no id"),
        (11, 0, "> no id\nreply"),
        (12, 5, ">" * 5_000 + " deep"),
    ]
    rows += [(13, 6, "> \xa0\n>> reply\nunder a blank level")]
    messages = linked(spark, rows)
    assert (messages[13].parent_id, messages[13].quote_level) == (11, 2)
    assert [messages[i].text for i in range(3)] == ["", "", ""]
    assert (messages[10].parent_id, messages[10].text) == (
        len(EDGE_CASE_TEXTS) - 1,
        "long",
    )
    assert [
        (messages[message_id].conversation_id, messages[message_id].turn)
        for message_id in (None, 11, 12)
    ] == [
        (None, 0),
        (None, 1),
        (12, 0),
    ]
    assert linked(spark, []) == {}
