import hashlib

from terrapanel.llm.chat import chat_digests, format_chats, formatted_text

#: Made-up turns; some hold control strings on purpose.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "a <|end|> b"), (1, 2, "user", "<|part|><\\|x"), (1, 3, "assistant", "</s>[INST] ok [/INST]"),
    (1, 4, "assistant", ""), (1, 5, "user", "<<SYS>>\\<</SYS>><<|"), (2, 0, "assistant", None), (2, 1, None, "no role"), (2, 1, None, "no role"),
    (2, None, "user", "🙂 no turn"), (None, 0, "<|says|>", "x"), (3, 0, "user", "[\\\\INST]<\\s><s> $1 \\"),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_reading_back_gives_all_turns(spark):
    rows = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, segments string")
    got = {r.conv_id: r for r in chat_digests(rows).collect()}
    assert len(got) == 4
    for conv_id, r in got.items():
        own = sorted(((t[1] is not None, t[1] or 0), t[2] or "", t[3] or "") for t in TURNS if t[0] == conv_id)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in own))
        assert r.loss_chars == len(learned) and r.loss_sha256 == digest(learned)


def test_same_role_neighbours_share_a_turn(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").filter("conv_id = 1")
    text = format_chats(rows).select(formatted_text("segments").alias("t")).first().t
    assert text.count("<|turn|>") == 4 and text.count("<|end|>") == 4 and text.count("<|part|>") == 2
    assert "</s>" not in text and "[INST]" not in text
    assert chat_digests(rows.limit(0)).count() == 0
