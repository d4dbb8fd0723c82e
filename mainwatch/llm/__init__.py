"""Prepare a text corpus for training a language model.

Every operator takes a DataFrame of documents with a long ``doc_id`` and a ``text`` column. Ids may be duplicated or
null, and additional columns may have any name. ``queries`` runs each operator on a directory of tables.
"""
