"""Prepare text corpora for training language models. Nothing else in the library depends on this package.

Documents are rows with a bigint ``doc_id`` and a ``text`` column. Unless an operator states otherwise:

* Null text is treated as empty, and text is never truncated.
* Every input row gets its own result. ``doc_id`` is only a label, so it may be null or duplicated.
* Empty input produces an empty result with the usual schema.
* Other columns never affect the result. Output columns overwrite input columns of the same name.
"""
