"""Roles and canonical turns of chat transcripts. All turns are made up for the tests."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from panelcast.llm import transcripts

SCHEMA = "conv_id long, turn long, role string, text string"


def labelled(spark, n=40):
    roles = ["system", "user", "assistant", "user", "assistant"]
    return spark.createDataFrame([(c, t, roles[t], "What is it?" if roles[t] == "user" else "It is a long answer. " * 9) for c in range(n) for t in range(5)], SCHEMA)


def test_markers_split_a_transcript(spark):
    model = transcripts.fit_turn_model(labelled(spark))
    (turns,) = model.turns([("Intro\nUser: hello\nthere\nAssistant: hi\n### Human\nbye", None)], True)
    assert turns[1:] == [(1, "hello\nthere"), (2, "hi"), (1, "bye")] and turns[0][1] == "Intro"
    assert [text for _, text in model.turns([("The user: not a marker here", None)], True)[0]] == ["The user: not a marker here"]
    assert [text for _, text in model.turns([("", None)], True)[0]] == [""]


def test_lines_that_look_like_markers_stay_in_labelled_rows(spark):
    model = transcripts.fit_turn_model(labelled(spark))
    rows = [("My car:\nModel: Golf\nClient: ACME", "user"), ("Client: ACME drives it.\nAnswer: yes", "assistant"), ("User: thanks", "user")]
    assert model.turns(rows, True) == [[(1, rows[0][0])], [(2, rows[1][0])], [(1, "thanks")]]


def test_path_equals_a_search_over_all_paths(spark):
    model, n = transcripts.fit_turn_model(labelled(spark)), len(transcripts.ROLES)
    pick = random.Random(6)
    for _ in range(30):
        size = pick.randint(1, 5)
        named = np.array([pick.choice([-1, -1, 0, 1, 2]) for _ in range(size)])
        features = np.array([pick.randrange(transcripts.FEATURES) for _ in range(size)])
        begins = np.array([1.0] + [pick.choice([1.0, 0.02, 0.9]) for _ in range(size - 1)])

        def weight(roles, begin):
            total = model.first[roles[0]]
            for t, (role, new) in enumerate(zip(roles, begin)):
                if not new:
                    if t == 0 or role != roles[t - 1] or begins[t] == 1:
                        return -np.inf
                    total += np.log(np.exp(model.features[:, features[t]]).mean()) + np.log(1 - begins[t])
                    continue
                trust = 0 if named[t] < 0 else np.log(transcripts.MARKER_TRUST if named[t] == role else (1 - transcripts.MARKER_TRUST) / (n - 1))
                total += model.features[role, features[t]] + trust + np.log(begins[t]) + (model.moves[roles[t - 1], role] if t else 0)
            return total

        best = max(weight(r, b) for r in product(range(n), repeat=size) for b in product([True, False], repeat=size))
        assert np.isclose(weight(*model.path(named, features, begins, True)), best)


def test_missing_labels_are_filled_in(spark):
    model = transcripts.fit_turn_model(labelled(spark))
    rows = [(900, 0, None, "What is it?"), (900, 1, "Bot", "It is a long answer. " * 9), (900, 2, "??", "Is it?"), (900, 3, None, "It is a long answer. " * 9)]
    found = transcripts.format_turns(spark.createDataFrame(rows, SCHEMA), model).orderBy("turn").collect()
    assert [r["role"] for r in found] == ["user", "assistant", "user", "assistant"]
    assert found[0]["rendered"] == "<|user|>\nWhat is it?\n<|end|>\n"


def test_long_conversations_and_odd_rows(spark):
    model = transcripts.fit_turn_model(labelled(spark))
    turns = spark.range(5000).selectExpr("7L AS conv_id", "id AS turn", "CASE WHEN id % 50 = 0 THEN 'user' END AS role", "CASE WHEN id % 2 = 0 THEN 'Is it?' ELSE 'It is.' END AS text")
    found = transcripts.format_turns(turns, model)
    assert found.count() == 5000
    assert found.where("role <> CASE WHEN turn % 2 = 0 THEN 'user' ELSE 'assistant' END").count() == 0
    odd = spark.createDataFrame([(None, None, None, None), (1, None, "x", ""), (1, 0, None, None), (1, 0, None, None), (None, 3, "user", "hi")], SCHEMA)
    assert transcripts.format_turns(odd, model).count() == 5
    empty = odd.limit(0)
    assert transcripts.format_turns(empty, transcripts.fit_turn_model(empty)).count() == 0


def test_rows_without_distinct_turn_numbers_are_decoded_in_blocks(spark):
    model = transcripts.fit_turn_model(labelled(spark))
    rows = spark.range(9000).selectExpr(
        "id % 3 AS conv_id", "CASE id % 3 WHEN 1 THEN 5L WHEN 2 THEN id END AS turn", "'user' AS role", "CASE WHEN id % 2 = 0 THEN 'Is it?' ELSE concat('It is ', id) END AS text"
    )
    numbered = transcripts._numbered(transcripts._rows(rows))
    assert sorted(map(tuple, numbered.select("conv_id", "number").collect())) == [(c, n) for c in range(3) for n in range(3000)]
    in_order = numbered.where("conv_id = 1").orderBy("number").collect()
    assert [r["text"] for r in in_order] == sorted(r["text"] for r in in_order)
    found = transcripts.format_turns(rows, model)
    assert found.select("conv_id", "turn").exceptAll(rows.select("conv_id", "turn")).count() == 0 and found.count() == 9000
