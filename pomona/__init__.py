"""pomona: image-collection feature extraction and analysis on Apache Spark.

The package turns a bucket of image files into keyed feature vectors, reduces
them with distributed PCA or uncentred truncated SVD, and analyses the timing
reports and projection files such runs leave behind.

Layout
------
- ``functions``: Column expressions (path parsing, run names, vector checks).
- ``sources``: readers and writers for file folders, reports and projections.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: whole jobs over a folder of tables, composed from the above.
- ``streaming``: Structured Streaming jobs for files that keep arriving.
"""

__version__ = "0.1.0"
