"""How common words are, for the choice of the lines to compare."""

from hybridrank.llm import line_dedup


def test_every_text_counts(spark):
    texts = [f"only{i} here\nand there" for i in range(40)]
    counts = line_dedup.word_frequency(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert counts.sum() - len(counts) == 4 * len(texts)
    assert counts.max() > 40
