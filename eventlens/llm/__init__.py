"""Operations for preparing language-model training data: scans, scores, deduplication, mixing and sharding.

Each module holds one operator with a general interface (column names and parameters are arguments) and the job
that runs it over the ``documents`` table. Nothing else in the library depends on this subpackage.
"""
