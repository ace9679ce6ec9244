"""Operators that turn raw documents, pages and vectors into training data.

* ``language_id``      string-kernel language identification
* ``near_duplicates``  fingerprints, and groups of documents whose fingerprints nearly agree
* ``decontamination``  benchmark questions found in documents, also with other numbers or names
* ``quality``          importance resampling towards a target corpus
* ``secret_scan``      credentials, by fixed formats and a small convolutional network
* ``personal_data``    personal data, and the terms that give it away
* ``page_text``        the main text of web pages, by templates deduced per host
* ``vector_search``    nearest vectors through one-bit codes
* ``packing``          fixed-length training sequences of balanced cost
* ``token_files``      compact files of token ids
* ``toxicity``         toxicity scores from character n-grams
* ``alignment``        how the tokens of two tokenizers line up
* ``prefix_trie``      the beginnings that conversations share

``queries`` applies each one to the tables of a folder.
"""
