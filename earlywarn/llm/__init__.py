"""Text corpus preparation for language model training: filtering, deduplication, mixing and encoding.

Operators take DataFrames. Documents have an integer ``doc_id`` and a ``text``; null text is treated as empty.
Other columns are ignored, or passed through by operators that return whole rows; an output column overwrites
any input column of the same name. Reused intermediate results are materialized under ``spark.checkpoint.dir``,
so they survive executor loss. The rest of the library does not depend on this package.
"""
