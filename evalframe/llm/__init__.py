"""Operators that turn a raw corpus into training data.

Cleaning: ``toxicity``, ``jaccard_join``, ``simhash`` and ``secret_scan``. Tokenisation: ``bpe``, ``packing`` and
``token_files``. Data layout: ``sharding``. Web archives: ``arc`` and ``warc``. Embeddings: ``voronoi_search``,
``bit_codes``, ``whitening`` and ``hard_negatives``. ``queries`` runs each of them with its production settings.

Nothing else in the library depends on this package, and it is the only one that requires the ``llm`` extra.
"""
