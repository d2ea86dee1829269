"""Pack tokenized documents into sequences by best fit under several capacities.

A sequence holds a limited number of tokens and documents and a limited attention cost, the sum of
the squares of its pieces' lengths. Pieces are placed from the longest to the shortest, each into the
open sequence that is left fullest, measured over all capacities at once.

The pieces are dealt evenly over blocks, and every block is packed on its own: a block leaves at most
a few sequences partly filled among thousands.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kauri.llm.storage import stored

#: Bytes of text whose words are looked up together, bytes of distinct words encoded together, and pieces packed together.
TEXTS_AT_ONCE, WORDS_AT_ONCE, BLOCK = 1 << 22, 1 << 17, 32_768

#: Marks that end many words and always form tokens of their own; below LATIN_END lower case does not depend on a letter's neighbours.
MARKS, LATIN_END = ".,;:!?*#$%&", "\u0250"


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each part counts in choosing a sequence."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.05, 0.2)


def spans(strings: pa.Array, size: int) -> Iterator[slice]:
    """Cut strings into runs that begin within the same ``size`` bytes; only the last string of a run may reach beyond them."""
    lengths = pc.binary_length(strings).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(strings)])


def encoded(text: str, tokenizer) -> np.ndarray:
    """The text's ids, with no token added at either end."""
    return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)


class WordIds:
    """Token ids of texts for a vocabulary that drops white space, encoded once for each distinct word.

    White space ends a word in such a vocabulary, so a text's ids are those of its parts between
    spaces and line feeds, one after the other. Words of plain letters go straight to the vocabulary's
    model; other parts are encoded together, with a special token before each.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.mark, self.mark_id = max(((t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items()), key=lambda x: x[1])
        self.speller = Tokenizer(self.tokenizer.model)
        self.speller.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        vocabulary, suffix = self.speller.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.letters = self._letters()
        if not suffix or any(c not in vocabulary or c + suffix not in vocabulary for c in "".join(self.letters.values())):
            self.letters = {}  # the ends of words would not show in their ids
        letters = "".join(map(chr, self.letters)) or r"^\x00-\x{10FFFF}"
        self.plain = f"^(?P<word>[{letters}]+)(?P<marks>[{MARKS}]*)$"

    def _letters(self) -> dict[int, str]:
        """How the model spells each Latin letter; empty if the vocabulary splits words of such letters or alters more than their case."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or splitter is None or any(token.content.isalpha() for token in self.tokenizer.get_added_tokens_decoder().values()):
            return {}
        latin = [c for c in map(chr, range(ord(LATIN_END))) if c.isalpha()]
        small = {c: low for c, low in zip(latin, pc.utf8_lower(pa.array(latin)).to_pylist(), strict=True) if low in latin and normalizer.normalize_str(c) == low}
        spelled = {ord(c): "".join(piece for piece, _ in splitter.pre_tokenize_str(low)) for c, low in small.items()}
        pieces = [piece for piece, _ in splitter.pre_tokenize_str(normalizer.normalize_str("".join(small)))]
        return spelled if pieces == ["".join(spelled.values())] else {}

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word of plain small letters."""
        ids = [np.empty(0, np.int32)]
        for span in spans(words, WORDS_AT_ONCE):
            text = pc.binary_join(pa.ListArray.from_arrays([0, span.stop - span.start], words[span]), " ")[0].as_py()
            ids.append(encoded(text.translate(self.letters), self.speller))
        ids = np.concatenate(ids)
        return pa.ListArray.from_arrays(np.append(0, np.flatnonzero(self.ends_word[ids]) + 1).astype(np.int32), ids)

    def _part_ids(self, parts: pa.Array) -> pa.ListArray:
        """The ids of each part, whatever it holds."""
        ids = []
        for span in spans(parts, WORDS_AT_ONCE):
            some = parts[span].to_pylist()
            together = encoded("".join(self.mark + part for part in some if self.mark not in part), self.tokenizer)
            each = iter(np.split(together, np.flatnonzero(together == self.mark_id))[1:])
            ids += [encoded(part, self.tokenizer) if self.mark in part else next(each)[1:] for part in some]
        return pa.array(ids, pa.list_(pa.int32()))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        parts = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        distinct = parts.values.dictionary_encode()
        # A word with marks after it takes the ids of both, so that each word is encoded once.
        plain = pc.extract_regex(distinct.dictionary, self.plain)
        words = pc.utf8_lower(pc.struct_field(plain, "word")).dictionary_encode()
        others = pc.coalesce(pc.struct_field(plain, "marks"), distinct.dictionary).dictionary_encode()
        known = pa.concat_arrays([self._word_ids(words.dictionary), self._part_ids(others.dictionary)])
        halves = np.column_stack([words.indices.fill_null(-1), others.indices.to_numpy() + len(words.dictionary)]).ravel()
        halves = known.take(pa.array(halves, mask=halves < 0))
        ids = pa.ListArray.from_arrays(halves.offsets.to_numpy()[::2], halves.values).take(distinct.indices)
        ends, ids = ids.offsets.to_numpy()[parts.offsets.to_numpy()].tolist(), ids.values.to_numpy()
        return [ids[start:end].astype("<u4").tobytes() for start, end in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The vocabulary, shared by all tasks that one Python worker runs, so that it is read once."""
    return WordIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_path: str, longest: int, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Every document's tokens and ``end_id``, cut into pieces of at most ``longest`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it), ``length``, ``ids_crc32`` and, with
    ``keep_ids``, ``ids``. A null text is an empty one and gives a piece that holds ``end_id`` alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(shared.value)
        for batch in batches:
            for span in spans(batch["text"], TEXTS_AT_ONCE):
                some = batch.slice(span.start, span.stop - span.start)
                rows = []
                for row, ids in enumerate(ids_of([text or "" for text in some["text"].to_pylist()])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * longest)):
                        part = ids[at : at + 4 * longest]
                        rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
                row, piece, start, length, crc, parts = zip(*rows, strict=True)
                out = {"doc_id": some["doc_id"].take(pa.array(row)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())}
                if keep_ids:
                    out["ids"] = pa.array([np.frombuffer(part, "<u4").astype(np.int32) for part in parts], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(out)

    kind = dict(docs.select("doc_id").dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its place there, for pieces sorted from the longest to the shortest.

    Among the sequences with room in every capacity, the one whose remaining room is smallest takes the
    piece; room is the weighted norm of the shares left. A new sequence opens when none has room.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], np.float64)
    scale = np.array(capacity.weights) / full**2
    needs = np.column_stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2])
    room, number = np.empty((len(lengths), 3)), np.empty(len(lengths), np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = made = 0
    shortest = needs[-1] if len(needs) else full
    for i, need in enumerate(needs):
        fits = np.flatnonzero((room[:opened, 0] >= need[0]) & (room[:opened, 1] >= 1) & (room[:opened, 2] >= need[2]))
        if len(fits):
            left = room[fits] - need
            at = fits[np.argmin((left * left) @ scale)]
        else:
            at, opened, made = opened, opened + 1, made + 1
            room[at], number[at] = full, made - 1
        sequence[i], offset[i] = number[at], capacity.tokens - room[at, 0]
        room[at] -= need
        if (room[at] < shortest).any():  # no later piece fits
            opened -= 1
            room[at], number[at] = room[opened], number[opened]
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: Capacity = Capacity(), end_id: int = 0) -> DataFrame:
    """Pack whole documents into sequences.

    Returns one row per piece: the columns of ``token_pieces``, ``sequence_id`` and ``offset``, the piece's
    place in its sequence. Pieces follow each other without gaps. Only documents longer than a sequence
    are cut. ``tokenizer_path`` names a ``tokenizer.json`` that drops white space; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.

    Null and empty texts take one token. Repeated rows are packed one by one. An empty table gives an
    empty result. A piece that alone exceeds the attention capacity is an error of the capacities.
    """
    if capacity.attention < capacity.tokens**2 or capacity.documents < 1:
        raise ValueError("a sequence must be able to hold one piece of its full length")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(token_pieces(docs, path, capacity.tokens, end_id), "packing-pieces")
    blocks = max(1, -(-pieces.count() // BLOCK))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        sequence, offset = best_fit(block["length"].to_numpy(), capacity)
        return block.assign(sequence_id=(block["block"].to_numpy(dtype=np.int64) << 32) + sequence, offset=offset).drop(columns="block")

    dealt = pieces.withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)))
    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long"
    return dealt.groupBy("block").applyInPandas(pack, schema)
