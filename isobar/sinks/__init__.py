"""Writers for result tables and report text."""

import uuid

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.session import shared_dir


def write_parquet(df: DataFrame, path: str, partition_by=None) -> None:
    """Replace a Parquet dataset.  With ``partition_by`` only the partitions
    present in ``df`` are replaced (dynamic partition overwrite), and rows
    are first rebalanced on the partition columns: each output partition is
    written by a few tasks instead of every task writing a small file into
    every partition, while adaptive execution still splits a large
    partition into advisory-sized pieces."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    else:
        writer = df.write.mode("overwrite")
    writer.parquet(path)


def _csv_ready(df: DataFrame) -> DataFrame:
    """Columns the CSV writer cannot hold (vectors, arrays, structs) become
    JSON text."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, VectorUDT):
            out.append(F.to_json(vector_to_array(F.col(field.name))).alias(field.name))
        elif isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
            out.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a CSV dataset with a header line; nested columns are written
    as JSON text."""
    _csv_ready(df).write.mode("overwrite").option("header", True).csv(path)


def write_ml_csv(df: DataFrame, path: str) -> None:
    """Export model inputs, predictions or what-if results as CSV, feature
    vectors as JSON arrays."""
    write_csv(df, path)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column text frame, one line per row, failing if the path
    already exists."""
    lines.write.mode("errorifexists").text(path)


def write_monthly_text(monthly: DataFrame, path: str) -> None:
    """Write ``district,year,month<TAB>hours,mean`` lines without a header;
    fails if the path exists.  Row order is kept."""
    key = F.concat_ws(",", "district", F.col("year").cast("string"), F.col("month").cast("string"))
    value = F.concat_ws(
        ",",
        F.col("total_precipitation_hours").cast("string"),
        F.col("mean_temperature").cast("string"),
    )
    write_text_lines(monthly.select(F.concat_ws("\t", key, value).alias("value")), path)


def write_report_text(report: DataFrame, path: str, sentence_col: str = "sentence", leading_tab: bool = False) -> None:
    """Write one sentence per line, no header and no key; fails if the path
    exists.  The peak report starts each line with a tab."""
    sentence = F.col(sentence_col)
    line = F.concat(F.lit("\t"), sentence) if leading_tab else sentence
    write_text_lines(report.select(line.alias("value")), path)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage: an executor lost later costs only a read.
    """
    path = f"{shared_dir(frame.sparkSession)}/isobar/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
