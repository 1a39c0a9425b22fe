import pytest

#: Made-up texts: copies, near copies, a licence line, blanks, a null and a long one.
WORDS = [f"word{i}" for i in range(400)]


@pytest.fixture(scope="session")
def docs(spark):
    base = " ".join(WORDS[:100])
    rows = [
        (1, base, "b"), (2, base, None), (3, base + " more", "a"), (4, " ".join(WORDS[100:200]) + "\nReleased under the MIT License.", "a"),
        (5, "", "a"), (6, None, "a"), (7, " \n\t ", None), (8, " ".join(WORDS[200:] * 40), "c"), (9, "two words", "c"), (10, "MIT license, mit LICENSE", "b"),
        (11, " ".join(WORDS[150:200] + WORDS[40:70]), "b"),
    ]
    # The extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, shard int, row string")


@pytest.fixture(scope="session")
def none(docs):
    return docs.where("false")
