"""Corpus preparation for language-model training: filtering, de-duplication, tokenisation.

Every operator takes a DataFrame and the names of the columns it reads, so extra columns
(whatever their names) pass by unread.  ``jobs`` applies the operators to whole tables.
"""
