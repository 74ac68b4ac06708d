"""Column-level building blocks: built-in Spark expressions only, no Python UDFs."""

from civicmood.functions.labels import bucket_of, label_of
from civicmood.functions.numeric import half_even_round, mean_of_thousandths, python_round
from civicmood.functions.text import (clean_text_expr, keyword_tokens, strip_ws, title_case,
                                      unicode_keyword_match)

__all__ = ["bucket_of", "label_of", "half_even_round", "mean_of_thousandths", "python_round",
           "clean_text_expr", "keyword_tokens", "strip_ws", "title_case", "unicode_keyword_match"]
