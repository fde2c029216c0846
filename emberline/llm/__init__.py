"""Text corpus and embedding preprocessing for language model training.

``toxicity``       weakly supervised scoring: labelling functions, a label model and a linear classifier
``quality``        scoring with a sparse rule ensemble, compiled into column expressions
``personal_data``  PII detection and redaction: email addresses, IP addresses, card and phone numbers
``lines``          cross-document line deduplication, using bitmaps of the lines to keep
``jaccard``        near-duplicate document clustering by exact Jaccard similarity of word shingles
``mixing``         sampling rates that rebalance the domains of a corpus to target weights
``packing``        best-fit packing of tokens into fixed-capacity sequences
``sharding``       equal-sized shards, assigned through a versioned map of virtual slots
``forest``         approximate nearest neighbour search
``maxscore``       exact top-k search over integer vectors
``queries``        entry points that run each of these on a folder of stored tables

A corpus is a DataFrame with the columns ``doc_id`` (integer) and ``text``. Other columns are never read, regardless
of their names. A column added by an operator overwrites any input column with the same name.
"""
