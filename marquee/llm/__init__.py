"""Operations for preparing language-model training text at corpus scale.

Each module holds one operation with its own general interface:

* ``line_dedup``       - delete later copies of repeated runs of lines
* ``near_dedup``       - group near-identical documents through MinHash signatures
* ``substring_dedup``  - delete every byte of a long string that occurs twice
* ``passage_dedup``    - delete repeated passages of words from later documents
* ``language_id``      - label documents and spans of mixed text with a language
* ``packing``          - pack token sequences into fixed-length training sequences
* ``warc``             - write pages to web archives, index them, read ranges back
* ``decontamination``  - find benchmark items in documents, small edits included
* ``top_k``            - exact nearest vectors by inner product
* ``ngram_model``      - train and apply an n-gram model with Katz backoff
* ``manifest``         - one digest that fixes a dataset, and proofs for single rows
* ``url_filter``       - allow or block URLs by rules and mined token combinations
* ``conversations``    - repair damaged conversations at the least cost

``queries`` applies each to the tables of a folder.
"""
