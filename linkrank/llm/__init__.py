"""Text corpus preprocessing for language-model training.

==================  ===========================================================================
``main_text``       Main content extraction and boilerplate removal for web pages
``quality``         Quality classifier trained on trusted and unlabelled texts
``exact_dedup``     Exact duplicate detection
``near_dedup``      Near-duplicate detection
``repeats``         Removal of long repeated passages
``pii``             PII detection and masking
``bpe``             Byte-pair encoding and decoding
``token_counts``    Token counting without returning token ids
``packing``         Packing documents into training sequences
``top_k``           Exact top-k maximum inner-product search
==================  ===========================================================================

``queries`` runs each of these on a directory of tables. Nothing else in the library depends on
this package.
"""
