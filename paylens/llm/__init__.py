"""Preparation of text corpora for training language models.

One module for each operation: ``fingerprints``, ``quality``, ``chat``, ``markov``, ``privacy``,
``mixing``, ``passages``, ``simhash``, ``pieces``, ``language``, ``urls``, ``negatives`` and ``search``. ``jobs`` applies them to the
stored tables. Nothing outside this subpackage needs it.
"""
