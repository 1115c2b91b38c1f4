from panelcast.llm.quotations import passages, reply_order

# An invented thread of mails; turn 4 answers turn 0 and not the turn before it.
THREAD = [
    (1, 0, "a", "Shall we meet on Monday?\n\nI bring the cake."),
    (1, 1, "b", "> Shall we meet\n> on   MONDAY?\n\nYes, at noon."),
    (1, 2, "c", "On Tue, b wrote:\n>> Shall we meet on Monday?\n> Yes, at noon.\n\nToo early for me."),
    (1, 3, "a", "A new topic."),
    (1, 4, "d", "> I bring the cake.\nGood!"),
    (2, 1, "e", "> Shall we meet on Monday?\nNobody asked here."),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_levels():
    text, found = passages("> > deep\n>> deep \n> one\nown\n\nmore")
    assert text == "own\n\nmore" and [level for level, _ in found] == [2, 1, 0, 0]
    assert passages(None) == ("", []) and passages("")[1] == []


def test_replies_follow_what_they_answer(spark):
    rows = reply_order(spark.createDataFrame(THREAD, SCHEMA).repartition(3)).collect()
    assert [(r.conv_id, r.turn, r.reply_to, r.thread, r.depth) for r in rows] == [
        (1, 0, None, 0, 0), (1, 1, 0, 0, 1), (1, 2, 1, 0, 2), (1, 4, 0, 0, 1), (1, 3, None, 3, 0), (2, 1, None, 1, 0)]
    assert [r.text for r in rows][1:4] == ["Yes, at noon.", "Too early for me.", "Good!"]


def test_the_latest_writer_of_a_passage_is_quoted(spark):
    said = {0: "Tea?", 1: "Yes", 2: "Milk?", 3: "On this point she wrote:", 5: "Yes", 6: "> Yes\nFine.", 7: "On Tue, b wrote:\n\n> Yes\nGood."}
    rows = reply_order(spark.createDataFrame([(1, turn, "a", text) for turn, text in said.items()], SCHEMA)).collect()
    assert {r.turn: r.reply_to for r in rows if r.reply_to is not None} == {6: 5, 7: 5}
    assert {r.turn: r.text for r in rows} == said | {6: "Fine.", 7: "Good."}


def test_long_chain(spark):
    chain = [(1, i, "a", (f"> Message {i - 1}\n" if i else "") + f"Message {i}") for i in range(21)]
    rows = reply_order(spark.createDataFrame(chain, SCHEMA)).collect()
    assert [(r.turn, r.thread, r.depth) for r in rows] == [(i, 0, i) for i in range(21)]


def test_odd_messages(spark):
    odd = [(None, 1, "a", "> x"), (1, None, None, "x"), (1, 2, "a", None), (1, 2, "a", None), (1, 3, "b", "> x\n" * 20_000), (1, 0, "a", "x"), (1, 0, "a", "x")]
    rows = reply_order(spark.createDataFrame([(*r, "extra") for r in odd], SCHEMA + ", hash string")).collect()
    assert len(rows) == len(odd) and [r.reply_to for r in rows if r.turn == 3] == [None]
    assert reply_order(spark.createDataFrame([], SCHEMA)).count() == 0
