"""Roles recovered from small transcripts; all chat turns are made up for the tests."""

from itertools import product

from relata.llm.transcripts import fit_roles, format_chats, observed

LABELLED = [
    ("System: be brief\nUser: what is rain?\nAssistant: water\nthat falls\nUser: thanks", ["system", "user", "assistant", None, "user"]),
    ("Q: why?\n\nA: because", ["user", "assistant"]),
    ("Q: how?\n\nby hand\nor foot\n\nQ: when?", ["user", "assistant", None, "user"]),
    ("**Human:** hi\n**AI:** hello, what can I do?", ["user", "assistant"]),
    ("wrong count", ["user", "user"]), (None, None),
] * 5


def test_turns_and_canonical_text(spark):
    model = fit_roles(spark.createDataFrame(LABELLED, "text string, roles array<string>"))
    rows = [
        (1, "[Human]: is it late?\n\nno\nnot yet\n\nUser: good", "x"), (2, None, "x"), (3, " \n", "x"), (None, "AI: hello", "x"), (None, "AI: hello", "x"),
        (4, "Question: a ratio of 1:2?\nBot: yes: it is", "x"),
    ]
    found = format_chats(spark.createDataFrame(rows, "id long, text string, turns string"), model).collect()
    turns = [[tuple(t) for t in r["turns"]] for r in found]
    assert turns[0] == [("user", "is it late?"), ("assistant", "no\nnot yet"), ("user", "good")]
    assert turns[1] == turns[2] == [] and found[1]["chat"] == ""
    assert turns[3] == turns[4] == [("assistant", "hello")]
    assert [t for _, t in turns[5]] == ["a ratio of 1:2?", "yes: it is"]
    assert found[3]["chat"] == "<|assistant|>\nhello<|end|>"
    empty = spark.createDataFrame([], "id long, text string, roles array<string>")
    assert format_chats(empty, fit_roles(empty)).count() == 0


def test_lines_that_look_marked_stay_whole_inside_a_turn(spark):
    known = [("User: take one\nthis\nthat\n\nAssistant: fine\nthis\nit is", ["user", None, None, "assistant", None, None])] * 200
    model = fit_roles(spark.createDataFrame(known, "text string, roles array<string>"))
    text = "User: which city?\nA) Paris\n(a) Rome\n\nAssistant: I think\nAnswer: 42"
    assert model.turns(text) == [("user", "which city?\nA) Paris\n(a) Rome"), ("assistant", "I think\nAnswer: 42")]


def test_layouts_that_the_model_was_not_fitted_to(spark):
    """Turns on consecutive lines, apart by blank lines, and by speakers with unknown names."""
    more = [("User: go on\nAssistant: fine\nUser: more\nAssistant: done", ["user", "assistant"] * 2)] * 5
    model = fit_roles(spark.createDataFrame(LABELLED + more, "text string, roles array<string>"))
    chat = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    for user, other in (("User: ", "Assistant: "), ("[me] ", "[bot] "), ("Customer> ", "Agent> "), ("Alice: ", "Bob: "), ("**Ann Lee:** ", "**Tom:** ")):
        for gap in ("\n", "\n\n", "\r\n"):
            assert model.turns(f"{user}hi{gap}{other}hello{gap}{user}bye") == chat, (user, gap)


def test_the_path_is_the_likeliest_of_all(spark):
    model = fit_roles(spark.createDataFrame(LABELLED, "text string, roles array<string>"))
    for text in ("User: a\nb\nBot: c?\n\nd", "x\ny?\n\nAlice: z\nQ: w", "A: one\nA: two\nA: three"):
        seen = [s for *_, s in observed(text)]

        def likelihood(path):
            ways = model.first[path[0]] + sum(model.following[a, b] for a, b in zip(path, path[1:]))
            return ways + sum(table[state, s[i]] for state, s in zip(path, seen) for i, table in enumerate(model.features))

        best = max(product(range(6), repeat=len(seen)), key=likelihood)
        assert abs(likelihood(model.states(seen)) - likelihood(best)) < 1e-9
