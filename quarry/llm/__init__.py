"""Operators for preparing language-model training corpora.

Each module holds one operator over documents, web pages, conversations or
embeddings; `quarry.llm.queries` applies them to a folder of tables.
"""
