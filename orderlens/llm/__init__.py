"""Web text preprocessing for language-model training: extract, filter, deduplicate, mix and pack.

The operators take DataFrames with ``doc_id`` and ``text``, or ``page_id``, ``url`` and ``html``.
Nothing else in the library imports this package, so it can be left out of an installation.
"""
