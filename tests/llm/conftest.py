import pytest

#: Odd texts, made up for the tests.
ODD = [
    None, "", " ", "  a  b ", "<|endoftext|> hello<|ENDOFTEXT|>x <|startoftext|>", "a\n <|endoftext|> b",
    "İstanbul ΣΑΣ ς 汉字 🙂 x y\x85z\x1cq é it's IT'S ''s 12½ ²3", "x" * 5000, "\n\n", "don't  \t we'll", "a\n  b \n c\t ",
    "a \nb\n c", "same text", "same text", "tab\tand\x1funit \x1f sep", "word " * 3000, "l'été — “quoted” text… 3€", "a   b", "Ⱥb aȾ ȺȾ",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with odd texts, a repeated row and columns that clash with those of the operators."""
    rows = [(i, text, i % 2, "x") for i, text in enumerate(ODD)] + [(3, ODD[3], 1, "x"), (None, "no id", 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, length string").repartition(3)
