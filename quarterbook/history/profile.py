"""Data profiling of a manually maintained history before migration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, when

from quarterbook.conventions import HISTORY_NA_VALUES
from quarterbook.functions.sketches import distinct_sketch, estimate_distinct_count
from quarterbook.sources.schemas import HISTORY_COLUMNS

NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def profile_history(history: DataFrame) -> DataFrame:
    """Return one row per text column, with blank and NA token counts and value statistics.

    All counts are exact except `distinct_values`, which is approximate. The input is scanned once,
    and each task shuffles a single row per column.
    """
    text, value = col("text"), col("value")
    is_na_token = text.isin(*HISTORY_NA_VALUES)
    cells = history.fillna("").unpivot([], list(HISTORY_COLUMNS), "column_name", "text")
    # Ensure every column appears even for an empty history. Null text does not affect the counts.
    placeholders = history.sparkSession.tvf.explode(lit(list(HISTORY_COLUMNS))).toDF(
        "column_name"
    )
    return (
        cells.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("value", when((text != "") & ~is_na_token, text))
        .groupBy("column_name")
        .agg(
            count_if(text == "").alias("blanks"),
            count_if(is_na_token).alias("na_tokens"),
            count(value).alias("present"),
            count_if(value.rlike(NUMBER_PATTERN)).alias("numbers"),
            F.max(length(value)).alias("max_length"),
            estimate_distinct_count(distinct_sketch(value)).alias("distinct_values"),
        )
    )
