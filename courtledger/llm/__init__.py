"""Operators that turn a crawl into training data: filtering, deduplication, tokenising, packing and sharding.

All operators handle edge cases the same way:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Texts are always processed in full.
- Unused columns pass through. An input column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""
