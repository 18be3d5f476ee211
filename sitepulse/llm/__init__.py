"""Operators that turn raw web text into training data for language models.

Each module holds one operator as functions of DataFrames, and one function of (spark, table_root) that applies it to
a whole table: line-frequency quality rules (``line_quality``), language identification (``language``), near-duplicate
classes (``near_duplicates``), secret scanning (``secret_ledger``), sequence packing (``packing``), personal data
(``disclosure``), nearest neighbours (``partition_search``), subword encoding (``piece_codec``), page text
(``site_tree``), licences (``licence_scan``), whitened embeddings (``whitening``), text fingerprints (``spot_signatures``)
and collocations (``collocations``).
"""
