"""Operators that turn a text corpus into training data for language models. No other package depends on them.

=====================  ==============================================================================
``quality``            Quality filtering with rules and monotonic gradient-boosted trees
``licenses``           License notice detection by diagonal voting on k-gram matches
``exact_dedup``        Exact deduplication by composable polynomial fingerprints and chunk comparison
``simhash``            Near-duplicate detection by SimHash with pigeonhole blocking
``minmax_hash``        Near-duplicate detection by Jaccard similarity, using banded min-max hashing
``suffix_dedup``       Byte substring deduplication by column-wise Burrows-Wheeler construction
``substring_dedup``    Word sequence deduplication using fixed-block anchors
``periodic_runs``      Periodic run (tandem repeat) detection by internal pattern matching
``bpe``                Byte-level BPE with a regex-free pre-tokeniser
``packing``            Fixed-capacity sequence packing by minimum bin slack
``token_files``        Binary token ID files with Elias-Fano encoded document boundaries
``transcripts``        Segmentation of raw transcripts into chat turns with a hidden Markov model
``whitening``          Embedding whitening by pivoted Cholesky and one-sided Jacobi
=====================  ==============================================================================

Documents are rows with ``doc_id`` and ``text`` columns. Every operator reads them through
:func:`abasto.llm.corpus.deduplicate_by_doc_id`, so edge cases are handled consistently:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows with a null ``doc_id`` are dropped.
- Rows with the same ``doc_id`` are deduplicated, keeping the maximum ``text`` value.
- Other columns are ignored, regardless of their names. Empty input produces empty output.

``queries`` runs the operators on a directory of tables, and ``queries_sql`` has DuckDB SQL equivalents for some of
those queries.
"""
