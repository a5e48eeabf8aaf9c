"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator as a function from DataFrame to DataFrame, and the query that
applies it to a folder of tables:

- ``mixing``: interleave sources at target weights.
- ``host_quality``: rule failures by host, shrunk rates, verdicts on documents.
- ``token_rows``: packed token-id rows with segment lengths and position resets.
- ``near_duplicates``: MinHash groups of near copies.
- ``quality_score``: kernel features, ridge regression and isotonic calibration.
- ``warc``: metadata and plain-text conversion records of web responses.
- ``chat``: maximal logged conversations, rendered for training.
- ``line_dedup``: lines that repeat an earlier line up to one edited word.
- ``packing``: documents cut and packed into fixed windows.
- ``vector_duplicates``: groups of embeddings with a high cosine.
- ``personal_data``: spans of personal data, by patterns and a trained tagger.
- ``alignment``: how the tokens of two vocabularies line up.
- ``hard_negatives``: near rows of other labels for contrastive training.

``words``, ``shingles``, ``tokens``, ``windows`` and ``tables`` are shared helpers.
"""
