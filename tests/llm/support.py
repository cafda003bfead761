"""Test helpers and small corpora. All texts, addresses and numbers are synthetic."""

import random
import re
import string
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key row key rank count size label kind score kept rule spans copies term length offset ids training "
    "n_words n_tokens digest point segment lang_pred toxic_terms hits code is_first"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows, schema="doc_id bigint, text string"):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        )
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_random_text(seed, num_words, alphabet="aeiouklmnprst"):
    """Generate text from random words, so that repeated word 4-grams are extremely unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_edge_case_documents():
    """Return null, empty, blank and very long texts, null and duplicate IDs, duplicate rows and multibyte characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, "Word"),
        (5, generate_random_text(5, 60)),
        (5, generate_random_text(5, 60)),
        (5, generate_random_text(6, 70)),
        (None, generate_random_text(7, 80)),
        (None, None),
        (6, generate_random_text(8, 220_000)),
        (
            7,
            "İstanbul ÉCOLE naïve\u00a0x 日本語。 😀 a\0b \u2003 C'est\r\nl'été\n\nl'été\n \n \n",
        ),
        (-8, "one two three " * 30),
    ]


def lowercase_ascii(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(data, *columns):
    """Return the rows of a DataFrame or Arrow table as a multiset of tuples."""
    data = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(
        zip(*(data[column].to_pylist() for column in columns or data.column_names))
    )


def query_duckdb(data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
