"""Preparing text corpora for language-model training.

    quality_rules   threshold table over length, symbol, stop-word and line ratios
    line_templates  recurring line templates found by a fixed-depth parse tree
    simhash         near-duplicate groups from SimHash fingerprints and Golay-code keys
    chosen_path     near-duplicate groups by shared shingles, from a chosen-path set join
    positional_index  token postings searched for benchmark passages
    mixing          earliest-deadline-first interleaving of sources to target weights
    substrings      repeated word windows, prefiltered by count-min sketches
    warc            web archives: written, read back, joined into captures
    quality_model   quadratic discriminant over document statistics
    toxicity        subsequence string-kernel support vector machine
    katz            Katz backoff language model
    token_alignment overlaps between the tokens of two tokenizers
    prefix_trie     openings that conversations share, as a z-fast trie
    components      connected components of a link table
    texts           word splitting and row keys shared by the modules
    jobs            one ``(spark, data_dir)`` function per job
"""
