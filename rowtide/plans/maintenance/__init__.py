"""Raw log maintenance: compaction, retention and PII erasure."""
