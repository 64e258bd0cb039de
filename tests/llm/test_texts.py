import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from waybill.llm.shingles import shingle_sets
from waybill.llm.texts import NON_BLANK, iter_chunks, split_words

TEXTS = st.lists(st.text("aAb\x00é \n", max_size=40), max_size=6)


def spelled(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())


@given(TEXTS)
def test_words_have_equal_hashes_only_if_they_are_equal(texts):
    actual = split_words(pa.array(["skipped", *texts])[1:], NON_BLANK)
    assert [actual.spelled(*span) for span in pairwise(actual.offsets)] == list(
        map(spelled, texts)
    )
    all_words = [word for text in texts for word in spelled(text)]
    assert (
        len(set(all_words))
        == len(set(actual.hashes))
        == len(set(zip(all_words, actual.hashes)))
    )


def test_long_word_hash_depends_on_block_order():
    actual = split_words(pa.array(["a" * 8 + "b" * 8, "b" * 8 + "a" * 8]), NON_BLANK)
    assert actual.hashes[0] != actual.hashes[1]


@given(TEXTS, st.integers(1, 4))
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    shingles, offsets = shingle_sets(pa.array(texts, pa.string()), width)
    hashed = [shingles[start:stop].tolist() for start, stop in pairwise(offsets)]
    unhashed = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(spelled, texts)
    ]
    assert list(map(len, hashed)) == list(map(len, unhashed))
    overlaps = [len(a & b) for a, b in pairwise(unhashed)]
    assert [len({*a} & {*b}) for a, b in pairwise(hashed)] == overlaps


@given(TEXTS)
def test_chunks_cover_each_text_exactly_once(texts):
    column = pa.array(texts, pa.string())
    assert [text for chunk in iter_chunks(column, 30) for text in texts[chunk]] == texts
