"""Tests for vectorized word splitting, hashing and encoding against per-text baselines."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridform.llm import tokenizing
from gridform.llm.shingles import build_shingle_sets
from gridform.llm.tasks import iter_text_chunks
from gridform.llm.tokenizing import Vocabulary
from gridform.llm.words import Words, subword_hashes
from tests.llm.made_up import prose, words_of

TEXT_FRAGMENTS = [
    *"abAZ sé1.'\t\n\r\x00\x1c\x85  　€名",
    "  ",
    "'ll",
    "<|endoftext|>",
    "a" * 8,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)
thorough_settings = settings(deadline=None, max_examples=300, database=None)


def split_by_offsets(values, offsets) -> list[list]:
    return [list(values[start:stop]) for start, stop in zip(offsets, offsets[1:])]


@thorough_settings
@given(TEXTS)
def test_words_are_split_and_hashed_by_content(texts):
    words = Words.of(pa.array(["cut off", *texts])[1:])
    actual = words.strings().to_pylist()
    assert split_by_offsets(actual, words.offsets) == list(map(words_of, texts))
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@thorough_settings
@given(TEXTS)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed_sets = [
        set(row)
        for row in split_by_offsets(
            *build_shingle_sets(pa.array(texts, pa.string()), 3)
        )
    ]
    reference_sets = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words}
        for words in map(words_of, texts)
    ]
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected


def test_subwords_do_not_cross_word_boundaries():
    first, second, third = split_by_offsets(
        *subword_hashes(pa.array(["ab", "x", "cab"]), (2, 4))
    )
    assert list(map(len, (first, second, third))) == [4, 2, 6]
    assert len({*first} & {*third}) == 2 and not {*first} & {*second}


def test_chunking_does_not_split_texts():
    texts = ["a" * 5_000, None, "b", "c" * 9_000, "d"]
    chunks = [chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts), 4_000)]
    assert len(chunks) > 2 and sum(chunks, []) == [text or "" for text in texts]


def test_piecewise_encoding_matches_full_text_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_CACHE_BYTES", 3_000)
    vocabulary = Vocabulary.load(end_id=2)

    @thorough_settings
    @given(TEXTS)
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
        ]
        assert (
            split_by_offsets(*vocabulary.encode(pa.array(texts, pa.string())))
            == expected
        )

    assert_matches_tokenizer()


def test_other_tokenizer_config_falls_back_to_full_text_encoding(tokenizer, tmp_path):
    custom_tokenizer = type(tokenizer).from_str(tokenizer.to_str())
    custom_tokenizer.pre_tokenizer.add_prefix_space = True
    custom_tokenizer.save(str(tmp_path / "other.json"))
    text = prose(0, 20).replace(" ", ", ")
    ids, _ = Vocabulary.load(70_000, str(tmp_path / "other.json")).encode(
        pa.array([text])
    )
    assert ids.dtype == np.uint32 and list(ids) == custom_tokenizer.encode(text).ids + [
        70_000
    ]
