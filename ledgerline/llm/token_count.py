"""Exact token counts of whole texts with a tokenizer file.

A huge text is encoded in overlapping chunks. Two neighbouring chunks are
spliced at a boundary that both encodings have and that no context can move;
when the overlap shows none, it is widened. Ordinary texts are cut at the same
kind of boundary, and the token count of each distinct piece is remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Characters of a chunk, and of the first overlap tried between two chunks.
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
#: Distinct pieces, and characters in them, that a task remembers before it starts afresh.
REMEMBERED, REMEMBERED_CHARS = 1_000_000, 16_000_000

# One space between two characters that aren't white space. A tokenizer that
# splits words with their leading space starts a token there in any context.
_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")


class TokenCounter:
    """Counts the tokens of texts as the tokenizer's library gives them.

    No begin, end or other special tokens are added and nothing is truncated or
    padded. Special strings inside a text are handled as the library does by
    default.
    """

    def __init__(self, tokenizer_path: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars
        self.pieces: dict[str, int] = {}
        self.piece_chars = 0
        if tokenizer_path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path)
            self.encode = lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
            self.cuts, self.special = False, None
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.encode = lambda texts: [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        # Only here is the boundary above proven: bytes as symbols, words split by the usual
        # pattern, and no step before that which could change the text.
        self.cuts = (isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
                     and self.tokenizer.normalizer is None and not self.tokenizer.pre_tokenizer.add_prefix_space)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, added))) if added else None

    def __call__(self, text: str) -> int:
        if not text:
            return 0
        if not self.cuts or (self.special and self.special.search(text)):
            return self.encode([text])[0]
        if len(text) > self.chunk_chars:
            return self._spliced(text)
        return self._remembered(text)

    def _remembered(self, text: str) -> int:
        """The sum over the pieces between boundaries, each distinct one encoded once."""
        first, *rest = text.split(" ")
        counts = [*map(self.pieces.get, rest)]
        if None in counts or _ragged(first):
            if _ragged(first) or any(_ragged(p) for p in rest if p not in self.pieces):
                first, *rest = _BOUNDARY.split(text)
            if len(self.pieces) > REMEMBERED or self.piece_chars > REMEMBERED_CHARS:
                self.pieces.clear()
                self.piece_chars = 0
            new = [p for p in set(rest) if p not in self.pieces]
            self.piece_chars += sum(map(len, new))
            self.pieces.update(zip(new, self.encode([" " + p for p in new])))
            counts = map(self.pieces.__getitem__, rest)
        return sum(counts) + self.encode([first])[0]

    def _starts(self, text: str, start: int, stop: int) -> np.ndarray:
        """Where the tokens of ``text[start:stop]`` begin, as positions in ``text``.

        A leading space doesn't count, since tokenizers differ in whether offsets include it.
        """
        offsets = self.tokenizer.encode(text[start:stop], add_special_tokens=False).offsets
        return np.array([start + a + (text[start + a] == " ") for a, _ in offsets], np.int64)

    def _spliced(self, text: str) -> int:
        """The token count of a huge text from overlapping chunks."""
        total, counted, stop = 0, 0, self.chunk_chars
        left = self._starts(text, 0, stop)
        while stop < len(text):
            overlap, common = self.overlap_chars, None
            end = min(stop + self.chunk_chars, len(text))
            while common is None and stop - overlap > counted:
                right = self._starts(text, stop - overlap, end)
                common = self._common(text, left, right, stop - overlap, stop)
                overlap *= 4
            if common is None:  # the overlap has reached the last splice: encode both chunks as one
                left = self._starts(text, max(counted - 1, 0), end)
            else:
                total += int(((left >= counted) & (left < common)).sum())
                counted, left = common, right
            stop = end
        return total + int((left >= counted).sum())

    @staticmethod
    def _common(text: str, left: np.ndarray, right: np.ndarray, begin: int, stop: int) -> int | None:
        """The last proven boundary in the overlap at which both encodings start a token."""
        proven = np.array([m.end() for m in _BOUNDARY.finditer(text, begin + 1, stop - 1)], np.int64)
        both = proven[np.isin(proven, left) & np.isin(proven, right)]
        return int(both[-1]) if len(both) else None


def _ragged(piece: str) -> bool:
    """Whether white space makes the piece's ends something else than boundaries."""
    return not piece or piece[0].isspace() or piece[-1].isspace()


_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """Per row: ``id_col, n_bytes, n_tokens, over_limit`` for the whole text.

    A null text counts as empty. ``over_limit`` is ``n_tokens > limit``. Every
    row gives one row, repeated and null ids included; other columns are left
    out. ``tokenizer_path`` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers serve many tasks, so the remembered pieces outlive one.
        if tokenizer_path not in _counters:
            _counters[tokenizer_path] = TokenCounter(tokenizer_path)
        count = _counters[tokenizer_path]
        for batch in batches:
            texts = batch.column(1)
            tokens = np.fromiter((count(t.as_py() or "") for t in texts), np.int64, len(texts))
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), size, pa.array(tokens), pa.array(tokens > limit)],
                [id_col, "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
