"""Corpus preparation for LLM training: extraction, filtering, deduplication, mixing and sharding.

Document operators require the columns ``doc_id`` and ``text``. They preserve all other columns,
except that an output column replaces an input column of the same name.
"""
