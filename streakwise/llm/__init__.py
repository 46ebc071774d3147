"""Preparing text corpora for language-model training, one operator per module.

Every operator takes a DataFrame of documents (``doc_id``, ``text``, ``lang``,
``source`` unless it says otherwise) and works on whole texts. Functions that
take ``(spark, tables_dir)`` apply an operator, with the parameters used in
production, to a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Tasks get the functions of this package by value: executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
