"""Data profiling for string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.functions.literals import create_literal_df
from rosterlink.functions.text import utf16_length


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per string column, computed in a single scan.

    Values are pre-aggregated, so each metric is evaluated only once per distinct value.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    unpivoted_df = df.unpivot([], string_cols, "column_name", "value")
    value_counts_df = unpivoted_df.groupBy("column_name", "value").count()
    # Zero-count placeholders ensure each column gets an output row even if the input is empty.
    placeholder_df = create_literal_df(
        df.sparkSession,
        [(name, None, 0) for name in string_cols],
        "column_name string, value string, count bigint",
    )
    value, trimmed = F.col("value"), F.trim("value")

    def count_where(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    return (
        value_counts_df.unionByName(placeholder_df)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(count_where(value.isNull())).alias("null_count"),
            F.sum(count_where(trimmed == "")).alias("blank_count"),
            F.sum(count_where((trimmed != "") & (trimmed != value))).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(count_where(value.isNotNull())).alias("top_value_count"),
            F.max(utf16_length(value)).alias("max_length"),
        )
    )
