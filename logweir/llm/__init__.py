"""Text corpus preparation for language-model training: filtering, deduplication, scoring, tokenization and sharding.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* Null text is treated as empty, and an empty input produces an empty result. Text is never truncated.
* Documents are ordered by ``doc_id``, nulls last, with a hash of the text as the tiebreaker.
* Rows with the same id and text are treated as one document, and each receives that document's result.
* Other columns never affect a result. Reports drop them; operators that return documents pass them through,
  except that a result column overwrites an input column of the same name.
"""

from logweir.operators import bloom

__all__ = ["bloom"]
