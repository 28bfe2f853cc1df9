"""Operators that prepare text corpora for training: filters, near-duplicate
and repeated-passage removal, personal data, language, licences and mixing."""
