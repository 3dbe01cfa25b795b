"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from a DataFrame of documents to a
DataFrame, and a named job of signature ``(spark, base_dir, ...)`` that applies it to
the ``documents`` table below ``base_dir``. Nothing else in the library imports this
package.

A document is a row with an integer ``doc_id`` and a ``text``; further columns pass
through or are ignored as each operator states. A null text counts as empty.
"""
