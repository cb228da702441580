"""Prepare, chunk, embed, index and search document collections with Spark.

Each module defines the DataFrame transformations for one pipeline stage, followed by the jobs built
from them. A job takes ``(spark, data_dir)``, where ``data_dir`` contains the input tables, and returns
a DataFrame. Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

__version__ = "0.1.0"
