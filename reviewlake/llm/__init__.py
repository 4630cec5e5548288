"""Corpus operators: cleaning, deduplication, sampling and encoding of documents for language-model training."""

import sys

from reviewlake.functions.workers import ship_by_value

ship_by_value(sys.modules[__name__])
