"""Small test corpora and helpers. All texts and languages here are synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

# Column names that the operators also use, included to expose name collisions.
CONFLICTING_COLUMNS = (
    "blob_id bucket count decoded digest end fingerprint is_example kept label n_copies n_rows "
    "new path row score shard size spans start taken target text_hash token_ids vector"
).split()

SYLLABLES = {
    "north": "ska bjor vik tra ulf grim hel dag".split(),
    "south": "ma li so pe ana ro cio que".split(),
    "east": "жи во ра ско пре на ту ль".split(),
}


def generate_text(seed, n_words=60, language="north"):
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def make_document(doc_id, text, lang="north", source="web"):
    """Build a row for the `documents` table."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_edge_case_documents():
    """Build clean rows plus nulls, empty and long texts, and duplicate texts, rows and ids."""
    clean_rows = [
        make_document(
            n,
            generate_text(n, 20 + 3 * n, language),
            language,
            ["web", "books", "Web"][n % 3],
        )
        for n, language in enumerate(["north", "south"] * 20)
    ]
    return clean_rows + [
        make_document(100, None),
        make_document(101, ""),
        make_document(102, " \t\r\n"),
        make_document(103, "12 + 34 = 46"),
        make_document(104, generate_text(104, 80_000)),
        make_document(105, clean_rows[0]["text"]),
        make_document(106, clean_rows[0]["text"].upper()),
        make_document(107, clean_rows[0]["text"] + " "),
        make_document(108, generate_text(108), lang=None, source=None),
        make_document(109, "Ska É é é \U0001f600 \x00 vik's"),
        make_document(-110, "ska"),
        *[clean_rows[2]] * 3,
        clean_rows[3] | {"source": "books"},
        make_document(4, generate_text(111)),
        make_document(None, generate_text(112)),
        make_document(None, generate_text(113)),
        make_document(None, clean_rows[6]["text"]),
        make_document(None, None, None, None),
    ]


def with_conflicting_columns(rows, schema):
    """Build an Arrow table from the rows, with an extra column for each conflicting name."""
    table = pa.Table.from_pylist(list(rows), schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return table


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA, n_partitions=3):
    """Create a DataFrame from the rows, adding the conflicting columns."""
    return spark.createDataFrame(with_conflicting_columns(rows, schema)).repartition(
        n_partitions
    )


def write_corpus(data_dir, documents=(), labels=(), embeddings=()):
    """Write the tables as Parquet, adding the conflicting columns, and return the directory."""
    pq.write_table(
        with_conflicting_columns(documents, DOCUMENTS_SCHEMA),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        with_conflicting_columns(labels, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    pq.write_table(
        with_conflicting_columns(embeddings, EMBEDDINGS_SCHEMA),
        data_dir / "embeddings.parquet",
    )
    return str(data_dir)


def run_corpus_sql(data_dir, query):
    """Run a SQL query over the corpus tables in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def count_by(rows, *columns):
    """Count rows grouped by the given columns."""
    return Counter(tuple(row[column] for column in columns) for row in rows)
