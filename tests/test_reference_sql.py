"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from compare import diff
from hybridrank.plans.sql import ORACLES

FOLDERS = ["sf0.01", "odd"]


def test_stop_list_is_the_engines(spark):
    from hybridrank.functions.text import default_stop_words
    from hybridrank.plans.sql import ENGLISH_STOP_WORDS

    assert ENGLISH_STOP_WORDS == default_stop_words(spark)
    assert len(ENGLISH_STOP_WORDS) == 181
