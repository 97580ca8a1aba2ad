"""Text corpus preparation for language model training: extraction, cleaning, selection, mixing and packing.

A document table has an integer ``doc_id`` and a ``text`` column; a page table has ``page_id``, ``url`` and ``html``.
Unless an operator documents otherwise:

- null text is treated as an empty string, and texts are never truncated;
- IDs may be null or duplicated, and null IDs sort last;
- empty input produces an empty result with the usual schema;
- extra columns are ignored or passed through, and are overwritten if they share a name with an output column.
"""
