import pytest

# Made-up texts for the tests: null, empty, blank, repeated, non-ASCII, control characters and one very long text.
ODD_TEXTS = [
    None, "", " \n\t\n", "one", "One  two\nthree", "One  two\nthree", "ça va, größer als 漢字 😀", "a\x00b\x1c c d  e",
    "and " * 300, "\n".join(f"line {k} has its own ten words to be told apart by" for k in range(3_000)), "<|im_end|> <|endoftext|> it's",
]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, label string, score double, count bigint, file string"


def rows_of(texts, first=1):
    return [(first + k, t, "en" if k % 2 else None, None, None, "x", 7.0, 1, "f") for k, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd(spark):
    """Odd documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(rows_of(ODD_TEXTS), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def corpus(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
