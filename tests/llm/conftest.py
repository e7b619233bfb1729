"""Dataset fixtures for the corpus queries."""

import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EMBEDDING_SCHEMA,
    PAGE_SCHEMA,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import make_df


def _write(folder, **tables):
    for name, df in tables.items():
        df.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def corpus(small_shop):
    return small_shop


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory):
    footer = "Every page of this Made-Up site ends with the same line. É"
    body = generate_words(60, "body")
    long_body = generate_words(30_000, "long")
    texts = [None, "", " \t\n", None, "one", "ONE ", "one two three"]
    texts += ["É é", "é é", "\n\n", "a\xa0b"]
    texts += [
        " ".join(body),
        " ".join(body).upper(),
        " ".join([*body, "tail"]),
        " ".join(body),
    ]
    texts += [" ".join(long_body), "\n".join(long_body[5:])]
    texts += [
        f"page {n}\n {footer}\r\n\x0b{footer.replace('same', 'SAME')}" for n in range(6)
    ]
    texts += [footer, footer.lower()]
    vectors = [
        [0.5, -0.25],
        None,
        [0.5, None],
        [float("nan"), 1.0],
        [float("-inf"), 0.0],
        [],
    ]
    vectors += [
        [0.0, 0.0],
        [-0.001, 0.001],
        [1.0],
        [0.25, 0.5, 0.75],
        *[[0.5, -0.25]] * 8,
    ]
    payloads = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "é" * 50,
        "y" * 200_000,
    ]
    payloads += ["y" * 200_000, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"]
    urls = [None, "", "http://a.example/x y\r\nWARC-Type: forged"]
    folder = tmp_path_factory.mktemp("awkward_corpus")
    return _write(
        folder,
        documents=documents(spark, [(n - 3, text) for n, text in enumerate(texts)]),
        embeddings=make_df(
            spark, [(25 * n - 50, v) for n, v in enumerate(vectors)], EMBEDDING_SCHEMA
        ),
        pages=with_clashing_columns(
            make_df(
                spark,
                [(9 - n, urls[n % 3], html) for n, html in enumerate(payloads)],
                PAGE_SCHEMA,
            )
        ),
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "embeddings": EMBEDDING_SCHEMA,
        "pages": PAGE_SCHEMA,
    }
    tables = {name: make_df(spark, [], schema) for name, schema in schemas.items()}
    return _write(tmp_path_factory.mktemp("empty_corpus"), **tables)
