"""tessera: composable PySpark jobs for text, snapshot reports, graphs, streams and MLlib models.

Every job is a plain function over DataFrames.  Paths, dates and parameters are
arguments; nothing is read from a fixed location.
"""

__version__ = "0.1.0"
