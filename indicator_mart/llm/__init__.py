"""Operators that prepare a text corpus for training language models.

Documents have an integer ``doc_id`` and a ``text``; web pages have a ``page_id``, ``url`` and
``html``. All operators process the full text, treat null text as empty and return an empty result
for empty input. Extra columns never affect them, regardless of name: reporting functions return
only their own output columns, and filtering functions pass the input columns through unchanged.
"""
