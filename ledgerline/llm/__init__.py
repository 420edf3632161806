"""Operators that turn a crawled text corpus into training data.

Each module holds one operator with a general DataFrame interface, followed by the job
that runs it over the tables of a folder:

- ``language``      which language a text is in, from bit-sliced n-gram filters
- ``toxicity``      abusive texts, from a weighted lexicon
- ``quality``       well-formed prose against junk, from learned subword vectors
- ``similarity``    groups of near-duplicate texts by word-shingle overlap
- ``passages``      long passages repeated across texts, by content-defined chunks
- ``fingerprints``  bottom-k sketches that estimate how alike two texts are
- ``webpages``      the article of a web page, without menus and repeated boilerplate
- ``bpe``           byte-pair encoding and decoding
- ``packing``       token sequences of a fixed length with little slack
- ``vectors``       exact nearest vectors by inner product
- ``neighbours``    approximate nearest vectors by cosine, from vantage-point trees
- ``clusters``      groups of vectors around centroids, with bounds that spare comparisons
- ``divergence``    how far the sources of a language differ in their terms

``frames``, ``words`` and ``components`` hold what several of them share.
"""
