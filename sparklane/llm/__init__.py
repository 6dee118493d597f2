"""Text corpus preparation for language model training.

Operators take and return DataFrames. Unless documented otherwise, documents have `doc_id` and `text` columns, null
text is treated as empty, other columns pass through, and an output column replaces an input column of the same name.
Texts are never truncated, and empty input produces empty output.

Nothing else in the library imports this package, so its extra dependencies are only required if you use it.
"""
