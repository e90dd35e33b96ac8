"""Helpers for small synthetic text tables, and edge cases that every operator must handle."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table(spark, rows, ddl="doc_id long, text string"):
    """Create a DataFrame from tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df, *names):
    """Add a string column for each of ``names``, plus one with a dot in its name."""
    return df.selectExpr(
        "*", *(f"'given' AS `{name}`" for name in (*names, "odd.name"))
    )


def stored(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as tuples, without Spark."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def query_duckdb(data_dir, table_name, query):
    """Run a DuckDB query against one Parquet table and return the rows."""
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return connection.sql(query).fetchall()


def words(count, seed, syllables="ka ri to mu ne sa lo pi vu de"):
    """Generate synthetic words of two to four syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(count)
    ]


def make_prose(count, seed, **options):
    return " ".join(words(count, seed, **options))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "  two\x0bspaced\x0cwords \n",
    "no break   wide　 \u0085 x\x1c y",
    "ÉCOLE Straße İi 漢字 😀 é \x00 ﬁ",
    "it's  they'll 3.5, a.b ,, <|endoftext|> x  <|endoftext|>\n\n<s></s> ▁under▁▁score",
    "=" * 300 + " " * 40 + "a" * 300,
]
