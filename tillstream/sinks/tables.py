"""Table output for batch jobs."""

from pyspark.sql import DataFrame

from tillstream.storage import Folder


def save_table(df: DataFrame, output: Folder, name: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` and return a DataFrame that reads it back.

    An existing table is replaced only after the write completes, so a failed write leaves it unchanged.
    """
    with output.draft() as staging:
        df.write.parquet(staging.path)
        output.replace(name, staging)
    return output.spark.read.schema(df.schema).parquet((output / name).path)
