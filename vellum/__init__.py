"""vellum: Spark-native data work for generative-AI applications.

Plain functions from DataFrames to DataFrames, grouped by subject:

- ``vellum.sources``   reading tables and files, writing tables and versions
- ``vellum.functions`` column expressions (JSON payloads, text, hashing, scorers)
- ``vellum.operators`` table operators (gateway logs, traces, evaluation, retrieval,
  knowledge base, chat, load tests, inference, machine learning)
- ``vellum.plans``     ready-made jobs that read a folder of tables and run an operator
- ``vellum.streaming`` Structured Streaming versions of the monitoring operators
"""

__version__ = "0.1.0"

try:
    # Ship this package's functions and classes inside the closures sent to Python workers,
    # so executors run UDFs and models without the package installed on them.
    from pyspark import cloudpickle as _cloudpickle
    import sys as _sys

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
