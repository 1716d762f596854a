"""Quote links in made-up mail threads."""

from __future__ import annotations

from spendlake.llm.quotes import link_quotes


def test_repeated_answers_and_quotes_wrapped_anew(spark):
    rows = [
        (1, 0, "Shall we\nmeet on Monday at the usual place? I would like that."), (1, 1, "Thanks"), (1, 2, "> Thanks\nWelcome."),
        (1, 3, "Thanks"), (1, 4, "> thanks\nAgain."), (1, 5, "> Shall we meet on\n> Monday at the usual\n> place?\nNo."),
    ]
    got = link_quotes(spark.createDataFrame([(*r, "a") for r in rows], "conv_id long, turn int, text string, role string")).collect()
    assert {r.turn: r.reply_to for r in got} == {0: None, 1: None, 2: 1, 3: None, 4: 3, 5: 0}


def test_replies_follow_what_they_quote(spark):
    rows = [
        (1, 0, "a", "Shall we meet?\nMonday suits me."),
        (1, 1, "b", "> shall  we meet?\nYes."),
        (1, 2, "c", "> Monday suits me.\nNot me."),
        (1, 3, "a", "> > Shall we meet?\n> Yes.\nGood.\n\n"),
        (1, 4, "b", ">> Yes.\n> Good.\n> never written\nSee you."),
        (2, 0, "a", "> Shall we meet?\nElsewhere."),
        (2, 1, "b", None), (2, 2, "b", ""), (None, 0, "b", "> x"), (3, None, "b", "y"), (2, 2, "b", ""),
    ]
    schema = "conv_id long, turn int, role string, text string, path string"
    got = link_quotes(spark.createDataFrame([(*r, "p") for r in rows], schema)).collect()
    assert len(got) == len(rows)
    by = {(r.conv_id, r.turn): r for r in got}
    assert [by[1, t].path for t in range(5)] == [[0], [0, 1], [0, 2], [0, 1, 3], [0, 1, 3, 4]]
    assert [by[1, t].reply_to for t in range(5)] == [None, 0, 0, 1, 3]
    assert by[1, 4].text == "See you." and (by[1, 4].n_quoted, by[1, 4].n_linked) == (3, 2)
    assert by[2, 0].text == "Elsewhere." and by[2, 0].reply_to is None and by[2, 1].text is None
    assert link_quotes(spark.createDataFrame([], schema)).count() == 0
