"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames and the query that
applies it to a folder of tables:

* ``html_text``      main text of web pages by wrapper induction
* ``line_dedup``     lines repeated across documents, also with one word changed
* ``chat_format``    conversations in mixed layouts to one training template
* ``language_id``    language of a text by a byte-level convolutional network
* ``token_counts``   tokens per document for a published vocabulary
* ``quality_rules``  line-first cleaning with built-in functions only
* ``near_duplicates`` groups of near-equal documents by a chosen-path join
* ``warc``           a data source that reads and writes web archives
* ``mixing``         repetition of documents to reach target source shares
* ``decontamination`` documents that hold benchmark items, also with other numbers or names
* ``packing``        documents in as few training sequences of fixed length as possible
* ``spelling``       words one edit apart, and the common form of rare ones
* ``centroid_tables`` clusters of embedding vectors in exact integer arithmetic

Nothing else in the package imports this subpackage.
"""
