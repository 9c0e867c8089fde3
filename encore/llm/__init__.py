"""Preparation of text corpora for training language models.

Each module holds one operation over a table of documents (doc_id, text, lang,
source, ...): toxicity, near duplicates, secrets, repeated passages, benchmark
leaks, web archives, quality rules, token counts, source mixing and language
identification. ``encore.llm.queries`` runs each over a folder of tables.
"""
