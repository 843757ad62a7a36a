"""Operators that prepare text corpora for language-model training: quality rules and
models, near-duplicate and repeated-passage removal, decontamination, tokenization and
preference formatting.  Each module documents its method, its output and how it treats
null, empty and very long texts."""
