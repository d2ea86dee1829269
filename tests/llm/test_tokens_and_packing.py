"""Token counts and packing against the tokenizer library. All texts are made up."""

from __future__ import annotations

import json
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kauri.llm.packing import Capacity, WordIds, best_fit, pack_documents, spans, token_pieces
from kauri.llm.tokens import count_tokens, read_merges, token_counter

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(FOLDER, name))


def test_counts_equal_the_library():
    rng = random.Random(3)
    texts = ["", "a  b\n\n c", "don't I'LL", "x" * 3000, "<|endoftext|> and<|endoftext|>", "  　 12½²"]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0x250), rng.randrange(0x250, 0xD7FF), 32, 10])) for _ in range(50)) for _ in range(300)]
    count, theirs = token_counter(read_merges(os.path.join(FOLDER, "byte_bpe_50k.json"))), library("byte_bpe_50k.json")
    assert [count(t) for t in texts] == [len(theirs.encode(t, add_special_tokens=False)) for t in texts]


def test_count_tokens_odd_rows(odd_docs, no_docs):
    got = count_tokens(odd_docs).collect()
    assert len(got) == odd_docs.count() and {r.n_tokens for r in got if r.n_bytes == 0} == {0}
    assert count_tokens(no_docs).count() == 0


def test_word_ids_equal_the_library():
    rng = random.Random(4)
    letters = "aAiIıİğĞşŞçÇöÖüÜßéÉǅ" + ".,;:!?*#$%&'-1 \n\t" + "λΣς漢"
    texts = ["SAHİBİ, EVİ", "EVİ.", "İ!", "<|endoftext|>, x"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(5000)]
    latin = [chr(c) for c in range(0x250) if chr(c).isalpha()]  # with capitals such as "Ɓ", whose small form lies beyond
    texts += latin + ["".join(rng.choices(latin, k=rng.randrange(1, 9))) + rng.choice(["", ",", "...", "'s", " x"]) for _ in range(3000)]
    theirs = library("word_bpe_49k.json")
    ids_of = WordIds(theirs.to_str())
    for first in range(0, len(texts), 500):  # later texts meet words that earlier ones have left behind
        some = texts[first : first + 500]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in ids_of(some)] == [theirs.encode(t, add_special_tokens=False).ids for t in some]


def test_each_distinct_word_is_encoded_once():
    ids_of, seen = WordIds(library("word_bpe_49k.json").to_str()), []
    word_ids = ids_of._word_ids
    ids_of._word_ids = lambda words: seen.extend(words.to_pylist()) or word_ids(words)
    ids_of(["Never heard, never", "NEVER heard... " * 100, "heard!"])
    assert sorted(seen) == ["heard", "never"]


@pytest.mark.parametrize("change", [{"model": {"end_of_word_suffix": None}}, {"normalizer": {"type": "NFC"}}, {"normalizer": None}])
def test_other_vocabularies_equal_the_library(change):
    content = json.loads(library("word_bpe_49k.json").to_str())
    for part, new in change.items():
        content[part] = content[part] | new if part == "model" else new
    theirs = Tokenizer.from_str(json.dumps(content))
    texts = ["Plain Words, and MORE words.", "", "it's 12 o'clock\n\n<|endoftext|> x", "Straße, ÉTÉ!"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordIds(theirs.to_str())(texts)] == [theirs.encode(t, add_special_tokens=False).ids for t in texts]


def test_spans_cover_all_strings():
    strings = pa.array(["", "abc", None, "d" * 50, "e", "f", ""])
    assert [strings[span].to_pylist() for span in spans(strings, 10)] == [["", "abc", None, "d" * 50], ["e", "f", ""]]
    assert not list(spans(strings[:0], 10))


def test_packing_is_an_exact_round_trip(odd_docs, no_docs):
    theirs = library("word_bpe_49k.json")
    want = {r.doc_id: np.array([*theirs.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4") for r in odd_docs.collect()}
    packed = pack_documents(odd_docs).collect()
    for r in packed:
        part = want[r.doc_id][r.start : r.start + r.length]
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
    assert sum(r.length for r in packed) == sum(len(want[r.doc_id]) for r in odd_docs.collect())
    by_sequence: dict[int, list] = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert pack_documents(no_docs).count() == 0


def test_ids_can_be_kept(odd_docs):
    rows = token_pieces(odd_docs, os.path.join(FOLDER, "word_bpe_49k.json"), 2048, keep_ids=True).collect()
    assert all(len(r.ids) == r.length for r in rows)


def test_every_capacity_holds():
    lengths = np.sort(np.random.default_rng(1).integers(1, 101, 500))[::-1]
    capacity = Capacity(tokens=100, documents=4, attention=10_000)
    sequence, offset = best_fit(lengths, capacity)
    for s in set(sequence):
        inside = lengths[sequence == s]
        assert inside.sum() <= 100 and len(inside) <= 4
        assert sorted(offset[sequence == s]) == list(np.cumsum([0, *inside[:-1]]))
    with pytest.raises(ValueError):
        pack_documents(None, capacity=Capacity(documents=0))
