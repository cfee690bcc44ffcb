"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. Each module holds one operator
with a general interface and the ready-made query ``(spark, data_dir) -> DataFrame``
that applies it to a folder of ``<table>.parquet`` files.
"""
