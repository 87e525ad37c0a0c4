"""Operators for preparing text corpora as language-model training data.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``lang``, ``source``) or pages (``page_id``, ``url``);
``queries`` applies them to the stored tables with production parameters.
"""
