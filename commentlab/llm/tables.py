"""Reader for the Parquet tables of a training corpus."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/NAME.parquet``. The available tables and their columns are:

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    - ``benchmark``: ``item_id``, ``text``
    - ``labels``: ``doc_id``, ``quality``, ``toxic``
    - ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
