"""Preparing text and vectors for language-model training, as Spark jobs.

Every module takes DataFrames and returns DataFrames, and has one job function
``(spark, folder)`` that applies it to a whole stored table:

* :mod:`~tripgraph.llm.neighbours`: approximate nearest neighbours by NN-descent
* :mod:`~tripgraph.llm.neardup`: near-duplicate documents by a chosen-path similarity join
* :mod:`~tripgraph.llm.chat`: speaker roles of plain transcripts by a hidden Markov model
* :mod:`~tripgraph.llm.pages`: main text of web pages by a maximum-scoring subsequence
* :mod:`~tripgraph.llm.pieces`: encoding and decoding with a SentencePiece vocabulary
* :mod:`~tripgraph.llm.personal`: personal data by patterns and bootstrapped contexts
* :mod:`~tripgraph.llm.mixing`: mixing sources to target weights
* :mod:`~tripgraph.llm.licenses`: license notices by winnowed fingerprints and alignment
* :mod:`~tripgraph.llm.warc`: writing and reading WARC archives
* :mod:`~tripgraph.llm.quality`: quality rules combined by weak supervision
* :mod:`~tripgraph.llm.filter_audit`: what filters remove in every order they could run in
* :mod:`~tripgraph.llm.centroids`: k-means with exact distances from subvector dictionaries
* :mod:`~tripgraph.llm.tokens`: token counts under a byte-pair vocabulary
"""
