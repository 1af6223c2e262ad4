import numpy as np
import pyarrow as pa

from hybridrank.llm.line_dedup import WORDS_PER_EDIT, Lines


def test_word_parities_tell_long_unlike_lines_apart():
    # Made-up lines of 200 words each, with no word in common.
    texts = [" ".join(f"{c}{i}" for i in range(200)) for c in "ab"]
    differ = sum(int(np.bitwise_count(part[0] ^ part[1])) for part in Lines(pa.array(texts)).odd())
    assert differ > 2 * (200 // WORDS_PER_EDIT)
