"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. There are two kinds of operators:

- Row-wise operators (``secrets``, ``language``, ``quality``, ``toxicity`` and ``bpe``) append
  columns with configurable names to their input. Existing columns with those names are overwritten,
  and no text is shuffled.
- Cross-row operators (``exact_dedup``, ``simhash``, ``line_dedup``, ``embedding_dedup``,
  ``packing``, ``merkle``, ``chat_format``, ``conversation_repair``) read only the specified columns
  and return a DataFrame with their own schema.

Intermediate results are written under ``spark.checkpoint.dir``, so operators trigger jobs eagerly,
and losing an executor only requires recomputing the current step.
"""
