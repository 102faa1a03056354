from tickwatch.llm.quoted_replies import build_conversations


def test_replies_are_linked_through_their_quotes(spark):
    # made-up mail
    rows = [
        ("a1", 1, "Shall we meet on Monday?"),
        ("a2", 2, "Yes.\n> Shall we meet on Monday?"),
        ("a3", 3, "Good, at ten.\n> Yes.\n>> Shall we meet  on monday?"),
        ("b1", 1, "Is the report done?"),
        ("b2", 4, "Yes.\n> Is the report done?"),
        ("b3", 5, "Thanks!\n> Yes.\n> > Is the report done?"),
        ("c1", 6, "A long first line that is quoted alone.\nAnd a second one."),
        ("c2", 7, "I agree.\n> A long first line that is quoted alone."),
        ("d1", 8, "> a quote of something unknown\nHello"),
        ("e1", 9, None), ("e2", 9, ""), (None, 9, "lost"), ("a1", 1, "Shall we meet on Monday?"),
    ]
    messages = spark.createDataFrame(rows, "message_id string, sent long, text string")
    found = {r.message_id: r for r in build_conversations(messages).collect()}
    links = {m: (r.conversation, r.parent, r.depth) for m, r in found.items()}
    assert links == {"a1": ("a1", None, 0), "a2": ("a1", "a1", 1), "a3": ("a1", "a2", 2),
                     "b1": ("b1", None, 0), "b2": ("b1", "b1", 1), "b3": ("b1", "b2", 2),
                     "c1": ("c1", None, 0), "c2": ("c1", "c1", 1), "d1": ("d1", None, 0),
                     "e1": ("e1", None, 0), "e2": ("e2", None, 0)}
    assert found["a3"].text == "Good, at ten." and found["d1"].text == "Hello" and found["e1"].text == ""
    assert build_conversations(messages.limit(0)).count() == 0


def test_a_long_chain_is_followed_to_its_start(spark):
    rows = [("m0", 0, "start 0")] + [(f"m{i}", i, f"reply {i}\n> {'start' if i == 1 else 'reply'} {i - 1}")
                                     for i in range(1, 40)]
    found = build_conversations(spark.createDataFrame(rows, "message_id string, sent long, text string")).collect()
    assert {(r.conversation, r.depth - r.sent) for r in found} == {("m0", 0)}


def test_conversations_with_the_same_texts_stay_apart(spark):
    # made-up mail; enough copies to fill several tasks with the same passage
    texts = ["Hello there", "Hi!\n> Hello there", "How are you?\n> Hi!\n> > Hello there"]
    rows = [(f"{c}-{i}", 10 * c + i, text) for c in range(500) for i, text in enumerate(texts)]
    found = build_conversations(spark.createDataFrame(rows, "message_id string, sent long, text string")).collect()
    assert len(found) == 1500
    for row in found:
        conversation, place = row.message_id.split("-")
        assert (row.conversation, row.depth) == (f"{conversation}-0", int(place))
