"""Text preprocessing for language-model training: extraction, filtering, deduplication and packing.

Operators read only their documented columns (e.g. ``doc_id`` and ``text``) and ignore all others,
regardless of name. Unless documented otherwise, they return one row per input row, preserve
duplicates, and return empty output for empty input. The rest of the library does not depend on this
package.
"""
