"""Reader for the tables in a corpus directory, each stored as ``<name>.parquet``.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality (0 or 1), for a subset of the documents
- ``benchmark``: item_id, text
- ``embeddings``: vec_id, embedding
- ``pages``: page_id, url, html
"""

from pyspark.sql import DataFrame, SparkSession

from chartlake.session import add_package_to_workers

# Spark's 64 MB default suits narrow rows. Sending text to Python keeps several copies in memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table. Also sets up the workers, since every corpus job calls this first."""
    add_package_to_workers(spark)
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_SIZE))
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")
