"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Document operators require the columns ``doc_id`` (an integer) and ``text``. Nothing else in the
library imports this package.
"""
