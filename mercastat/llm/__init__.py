"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and sharding.

The rest of the library does not depend on this package. Unless documented otherwise:

* Operators return one row per input row, with result columns added to the input columns. A result column replaces
  an input column of the same name; no other column names are reserved.
* Null text is treated as an empty string, and an empty input produces an empty output.
* Rows with the same ``doc_id`` and ``text`` are duplicates of one document and get the same result.
* Each text is loaded in full. A task needs memory for a few copies of the longest text, plus a bounded batch.
* Results are independent of row order and partitioning.
"""
