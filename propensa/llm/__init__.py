"""Operators that turn a large text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Either may be null or duplicated, so the
two form a composite key. A column added by an operator overwrites any input column of the same
name; all other input columns pass through unchanged.
"""

from propensa.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
