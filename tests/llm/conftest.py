import pytest

TEXTS = ["", None, "a", "Hello  hello\n world, it's 12 o'clock!", "tab\tand wide  space  ", "naïve café ΑΣ İ", "中文 字符", "x<|endoftext|> y", "same words here again and again", "same words here again  and again", "word " * 30_000, "\x00 \x1c!"]


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: empty, null, very long and repeated texts, an extra column that operators use themselves."""
    rows = [(i, t, ["s1", "s2", None][i % 3], i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score long")
