"""Text corpus preparation for language model training. The rest of the library doesn't need it.

jobs: each operator applied to its stored table, with production parameters.
quality_rules, quality_model, licences, ngram_model: document classification and scoring.
simhash, decontamination: near-duplicate and benchmark contamination detection.
mixing, token_counts, token_shards: mixing sources, counting tokens and writing the training set.
warc, capture_index: web archives and their index.
text, steps: shared column expressions and DataFrame transformations.
kernels: vectorised helpers that run inside tasks.
"""
