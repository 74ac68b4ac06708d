"""Readers for landed files and the stored keyed tables."""

from civicmood.sources.files import ensure_table, load_comments, load_lexicon_tsv, load_listings, read_table
from civicmood.sources.stores import align_comment_store, align_post_store, align_table

__all__ = ["ensure_table", "load_comments", "load_lexicon_tsv", "load_listings", "read_table",
           "align_comment_store", "align_post_store", "align_table"]
