from __future__ import annotations

import pytest

# Made-up rows with everything that real tables get wrong: nulls, empty and very
# long texts, repeated texts, and extra columns named like results.
LONG = " ".join(f"word{i % 977} and{i % 13}" for i in range(30_000))
ROWS = [
    (1, None, None, None, "x"),
    (2, "", "en", "b", None),
    (3, " \t\n ", "en", "b", "x"),
    (4, "The same few words.\nThe same few words.\n", "en", "a", "y"),
    (5, "The same few words.\nThe same few words.\n", "de", None, "y"),
    (6, LONG, "en", "a", "z"),
    (7, "Grüße, 東京 🙂 <|endoftext|> " * 40, "xx", "é", "z"),
    (8, "one two three one two three one", "en", "a", "z"),
]
SCHEMA = "doc_id bigint, text string, lang string, source string, kept string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
