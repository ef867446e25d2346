"""Token ids of texts, and the pieces that packers place."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from joinloom.llm.memory import in_parts

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
PUNCTUATION = string.punctuation.replace("_", "")
# Words whose ids a task remembers, about 40 bytes each.
REMEMBERED_WORDS = 600_000
TEXTS_AT_ONCE = 1000
# New words encoded in one call, which needs over 100 bytes for each of their tokens.
WORDS_AT_ONCE = 10_000
ID_BYTES = 4


def read_vocabulary(path: str | None = None) -> str:
    """Contents of a tokenizer file; without a path the default file of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def _for_letters(tokenizer: Tokenizer) -> Tokenizer:
    """The same vocabulary, held in memory once, for runs of letters in their normal form with blanks between them."""
    letters = Tokenizer(tokenizer.model)
    letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
    letters.add_tokens([token for _, token in sorted(tokenizer.get_added_tokens_decoder().items())])
    return letters


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids, the same as encoding each whole text.

    It serves vocabularies that drop white space and mark word ends, so a text's
    ids are those of its words one after another. Each word is encoded once and
    remembered; words not seen before are encoded many at a time.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        if getattr(self.tokenizer.model, "end_of_word_suffix", None) != WORD_END:
            raise ValueError(f"the vocabulary does not mark word ends with {WORD_END}")
        self.letter_tokenizer = _for_letters(self.tokenizer)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab(False).items() if token.endswith(WORD_END)]] = True
        self.forget()

    def encode(self, texts: list[str | None] | pa.Array) -> list[bytes]:
        """Ids of each text; null has none."""
        column = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        split = pc.split_pattern(pc.replace_substring(column, "\n", " "), " ")
        numbered = split.flatten().dictionary_encode()
        place = self._places(numbered.dictionary.cast(pa.large_string()))

        # Each word of the texts becomes a run of ids in the table of remembered words.
        word = place[numbered.indices.to_numpy()]
        begins = self.ends[word]
        counts = self.ends[word + 1] - begins
        ends = np.concatenate([[0], np.cumsum(counts)])
        data = self.ids[np.repeat(begins - ends[:-1], counts) + np.arange(ends[-1])].tobytes()
        bounds = (ends[np.asarray(split.offsets) - split.offsets[0].as_py()] * ID_BYTES).tolist()
        return [data[start:end] for start, end in pairwise(bounds)]

    def forget(self) -> None:
        """Free the remembered words."""
        # Word k has the ids from ends[k] up to ends[k + 1]. Columns take a fifth of the room of a dictionary.
        self.words = pa.array([], pa.large_string())
        self.ids = np.empty(0, "<u4")
        self.ends = np.zeros(1, np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where distinct words stand among the remembered ones, new words included."""
        if len(self.words) > REMEMBERED_WORDS:
            self.forget()
        found = pc.index_in(words, value_set=self.words)
        new = words.filter(found.is_null())
        place = found.fill_null(-1).to_numpy().astype(np.int64)
        place[place < 0] = np.arange(len(self.words), len(self.words) + len(new))
        ids = [run for some in batched(new.to_pylist(), WORDS_AT_ONCE) for run in self._encode_words(some)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // ID_BYTES
        self.words = pa.concat_arrays([self.words, new])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), "<u4")])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        return place

    def _encode_words(self, words: Iterable[str]) -> list[bytes]:
        """Ids of each word: letters and the punctuation after them apart, anything else as it is."""
        encoded, marks, plain, parts = {}, {}, [], []
        for word in words:
            if word.isalpha():
                plain.append(word)
                continue
            core = word.rstrip(PUNCTUATION)
            if core.isalpha():
                parts.append((word, core, word[len(core) :]))
            else:
                encoded[word] = self._whole(word)
        cores = [*plain, *(core for _, core, _ in parts)]
        lowered = [core.lower() if core.isascii() else core for core in cores]
        letters = self._letters(set(lowered))
        found = map(letters.__getitem__, lowered)
        encoded.update(zip(plain, found))
        for (word, _, mark), ids in zip(parts, found, strict=True):
            if mark not in marks:
                marks[mark] = self._whole(mark)
            encoded[word] = ids + marks[mark]
        return [encoded[word] for word in words]

    def _letters(self, cores: set[str]) -> dict[str, bytes]:
        """Ids of runs of letters, those of ASCII in lower case."""
        found = {}
        normal = {core: core for core in cores if core.isascii()}
        others = list(cores.difference(normal))
        if others:
            for core, text in zip(others, self.tokenizer.normalizer.normalize_str(" ".join(others)).split(" "), strict=True):
                if text.isalpha():
                    normal[core] = text
                else:  # lower case can add marks that are not letters
                    found[core] = self._whole(core)
        if normal:
            ids = np.array(self.letter_tokenizer.encode_batch_fast([" ".join(normal.values())], add_special_tokens=False)[0].ids, "<u4")
            data, start = ids.tobytes(), 0
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * ID_BYTES).tolist()
            for core, end in zip(normal, ends, strict=True):
                found[core] = data[start:end]
                start = end
        return found

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def encoder_of(vocabulary: str) -> WordEncoder:
    """The worker's encoder for a vocabulary, kept between tasks."""
    return WordEncoder(vocabulary)


@dataclass(slots=True)
class Piece:
    """A run of a document's ids: its document, the ids before it and in total, and the ids as bytes."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids and the rest."""
        at = length * ID_BYTES
        return (
            Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:at]),
            Piece(self.doc_id, self.start + length, self.doc_tokens, self.ids[at:]),
        )


def _encoded(batches: Iterator[pa.RecordBatch], encoder: WordEncoder) -> Iterator[tuple[int | None, bytes]]:
    for part in in_parts(batches, TEXTS_AT_ONCE):
        rows = zip(part.column("id").to_pylist(), encoder.encode(part.column("text")), strict=True)
        del part
        yield from rows


def piece_blocks(
    batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, size: int, block_tokens: int
) -> Iterator[list[Piece]]:
    """Documents of Arrow batches (id, text) as pieces of at most ``size`` ids, a bounded number at a time.

    ``end_id`` follows the last id of every document, so an empty text still has one.
    """
    encoder = encoder_of(vocabulary)
    end = end_id.to_bytes(ID_BYTES, "little")
    block, held = [], 0
    try:
        for doc_id, ids in _encoded(batches, encoder):
            ids += end
            total = len(ids) // ID_BYTES
            for start in range(0, total, size):
                piece = Piece(doc_id, start, total, ids[start * ID_BYTES : (start + size) * ID_BYTES])
                block.append(piece)
                held += piece.length
                if held >= block_tokens:
                    yield block
                    block, held = [], 0
        if block:
            yield block
    finally:
        encoder.forget()  # an idle worker shares its machine with other jobs
