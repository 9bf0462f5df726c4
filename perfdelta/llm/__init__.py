"""Text corpus preparation for language model training: filtering, deduplication, packing and output.

Every operator takes a DataFrame of *documents* with an integer ``doc_id`` and a ``text`` column. Reports
have their own output schema and ignore extra columns. Filters preserve all input columns, regardless
of name. Empty input produces an empty result.
"""
