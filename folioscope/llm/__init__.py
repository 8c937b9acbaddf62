"""Operators that prepare text corpora for language-model training.

``line_dedup``, ``packing``, ``language_id``, ``source_mix``,
``fingerprints``, ``license_scan``, ``quality_rules``, ``near_duplicates``,
``toxicity``, ``pii`` and ``importance`` each hold one operator and the report
over a ``documents`` table that applies it; ``hard_negatives`` and ``nearest``
work on embeddings.
"""
