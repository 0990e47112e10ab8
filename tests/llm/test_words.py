import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from stockloop.llm.cluster import iter_broadcast_blocks
from stockloop.llm.words import ALPHANUMERIC, LOWER_CASE, iter_text_chunks, split_words
from tests.building import table

TEXTS = st.lists(
    st.none() | st.text("aAZ9_ \t\n\x0b\x00\x1f.É\u00a0🙂", max_size=12), max_size=6
)
PATTERNS = {
    ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    LOWER_CASE: rb"[^\x20\x09-\x0D]+",
}


@given(TEXTS, st.sampled_from([*PATTERNS]))
def test_split_words_matches_reference_regex(texts, split_mode):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:], split_mode)
    actual = [
        [words.vocabulary[code] for code in words.codes[span]] for span in words.spans()
    ]
    assert actual == [
        re.findall(PATTERNS[split_mode], (text or "").encode().lower())
        for text in texts
    ]


@given(TEXTS)
def test_chunks_cover_every_text_exactly_once(texts):
    column = pa.array(texts, pa.string())
    assert [
        text for chunk in iter_text_chunks(column, 8) for text in texts[chunk]
    ] == texts


def test_broadcast_blocks_are_bounded_and_complete(spark):
    df = table(spark, "text string", [("x" * length,) for length in (2, 2, 9, 1, 3, 1)])
    blocks = [
        [len(row.text) for row in block]
        for block in iter_broadcast_blocks(df, "text", 4)
    ]
    assert blocks == [[2, 2], [9], [1, 3], [1]]
