"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id``, a ``text`` and, where relevant, a ``source``.
All operators follow these conventions; their docstrings cover operator-specific behavior.

* Texts are never truncated. A null text is treated as an empty string.
* Empty input produces an empty result with the usual schema.
* An operator that adds columns overwrites input columns of the same name and preserves all
  others. Its temporary columns never collide with input columns.
* Results are deterministic for the same rows and seed, regardless of partitioning.

Nothing else in the library imports this package.
"""

from powermarket.session import register_pickle_by_value

register_pickle_by_value(__name__)
