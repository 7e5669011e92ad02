"""Train and evaluate a binary classifier from a raw labelled table on Spark.

``functions``   column expressions
``sources``     reading tables, parsing uploaded sheets, writing a run's results
``operators``   DataFrame transformations, parameterised by column
``kernels``     NumPy routines that some operators run inside their tasks
``workflow``    end-to-end pipeline stages for any labelled table
``plans``       batch jobs on the passenger tables, composed from the operators
``streaming``   Structured Streaming equivalents of the batch jobs
"""

__version__ = "0.1.0"
