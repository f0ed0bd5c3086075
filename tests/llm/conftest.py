import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus(data_dir):
    """A DuckDB connection with views over the sample ``documents`` and ``pages`` tables."""
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


@pytest.fixture(scope="session")
def sample_texts(corpus):
    return dict(
        corpus.execute("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )
