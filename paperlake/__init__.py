"""paperlake: research-paper corpus analytics on Spark SQL and MLlib.

Operators take and return DataFrames. They ingest landed bibliographic
records, validate and deduplicate them, prepare and embed text, run lexical,
dense and hybrid search, label and classify papers, find topics, summarise
abstracts and evaluate every one of those steps.

Sub-packages:

- ``functions``: column expressions and small helpers shared by operators.
- ``sources``: readers of landed feeds, BibTeX dumps and JSON responses, and
  the stage storage (checkpointed tables, embedding sets, saved indexes).
- ``operators``: the DataFrame operators, one module per area.
- ``plans``: whole jobs wired to a folder of input tables.
- ``streaming``: the incremental feed upsert.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship the package's functions by value with every Python UDF, so
    # executors run them without having paperlake installed.
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:
    pass
