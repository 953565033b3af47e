"""Build small DataFrames, such as a run summary, from Python values."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Like `createDataFrame`, but embed the rows in the plan to avoid starting a Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row)) for row in rows], default=str
    )
    values = F.from_json(F.lit(rows_json), ArrayType(row_type))
    return spark.range(1, numPartitions=1).select(F.inline(values))
