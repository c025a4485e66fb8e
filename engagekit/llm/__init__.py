"""Preparing text corpora for language-model training: quality rules,
deduplication of lines, passages, documents and embeddings, licence lookup,
personal-data surrogates, source mixing, packing and sharding.

Every operator takes DataFrames and returns DataFrames. Intermediate tables
are stored under ``spark.checkpoint.dir``, so lost executors re-read files
instead of recomputing. Each module also has a function of (spark, folder of
tables) that runs the operator over a whole table. Nothing else in the
package imports this one.
"""
