import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: copies, near copies, shared lines, a repeated row, and odd texts."""
    words = [f"word{i * 7919 % 1009}" for i in range(400)]
    long = " ".join(words)
    shared = "this line stands in many of the made-up documents of this test"
    texts = [long, long, long.replace("word7 ", "other "), " ".join(words[:150]), None, "", "a b", "A  B", "\n\n", "x" * 3000,
             "été 中文 \U0001F600 naïve"] + [f"{shared}\nown line {i} {' '.join(words[i:i + 30])}" for i in range(7)]
    rows = [(i, t, "en" if i % 2 else None, ["s1", "s2", None][i % 3], 1, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string, size long, id string")
