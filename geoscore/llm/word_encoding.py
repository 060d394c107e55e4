"""Token ids of texts in parts: each distinct part is encoded once a task.

A text is cut before the blanks that follow a visible character. No token of a
byte-level BPE or of a SentencePiece BPE vocabulary spans such a place, and
neither looks back over it, so the tokens of the parts are those of the text.
Parts are joined into batches of equal size for the library. Where a
vocabulary does not cover the bytes of a batch, token by token and part by
part, the batch is halved until the parts stand alone.
"""

from __future__ import annotations

import os
import re

import numpy as np
import sentencepiece
import tokenizers

BATCH_BYTES = 65_536
# SentencePiece writes a blank as U+2581 and reads that character as a blank
CUT = re.compile(r"(?<=[^\s\u2581])(?= +[^\s\u2581])")
CUT_LINES = re.compile(r"(?<=\S)(?=[ \n]\s*\S)")
_JOINABLE = re.compile(r"[ \n].*[^\s\u2581]", re.DOTALL)


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordEncoder:
    """Encodes parts with the library that the file is made for: ``.json`` tokenizers, ``.model`` sentencepiece.

    ``special_as_text`` reads the special tokens' strings in a text as ordinary text. A SentencePiece
    file puts a blank before each text, so its parts start with that blank.
    """

    def __init__(self, name: str, content: bytes, special_as_text: bool = False):
        self.adds_blank = name.endswith(".model")
        if self.adds_blank:
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self._library = lambda texts: model.encode([t[1:] for t in texts], num_threads=1)
            names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
            self.token_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode()
                                for k, p in enumerate(names)]
            self.splits = True
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the cores
            codec = tokenizers.Tokenizer.from_str(content.decode())
            codec.no_truncation()
            codec.no_padding()
            codec.encode_special_tokens = special_as_text
            self._library = lambda texts: [e.ids for e in codec.encode_batch_fast(texts, add_special_tokens=False)]
            self.splits = isinstance(codec.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel) and codec.normalizer is None
            written, added = byte_alphabet(), codec.get_added_tokens_decoder()
            self.token_bytes = [b""] * (max(codec.get_vocab().values(), default=-1) + 1)
            for token, k in codec.get_vocab().items():
                self.token_bytes[k] = (token.encode() if k in added or not self.splits
                                       else bytes(written[c] for c in token))
        self.sizes = np.array([len(t) for t in self.token_bytes], np.int64)

    def split(self, text: str) -> list[str]:
        if self.adds_blank:
            return CUT.split(" " + text) if text else []
        return (CUT_LINES.split(text) if self.splits else [text]) if text else []

    def encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in order of ``parts``, each part's number of ids, and whether its ids stand for its very bytes."""
        joinable = [self.splits and _JOINABLE.fullmatch(p) is not None for p in parts]
        batches, size = [], BATCH_BYTES
        for k, part in enumerate(parts):
            if size >= BATCH_BYTES or not (joinable[k] and joinable[k - 1]):
                batches.append([])
                size = 0
            batches[-1].append(part)
            size += len(part)
        done = [out for batch, ids in zip(batches, self._library(["".join(b) for b in batches]))
                for out in self._counted(batch, ids)]
        if not done:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        return tuple(np.concatenate(column) for column in zip(*done))

    def _counted(self, batch: list[str], ids: list[int]) -> list[tuple]:
        data = [p.encode() for p in batch]
        out, ends = np.array(ids, np.int64), np.cumsum([len(d) for d in data])
        same = b"".join(map(self.token_bytes.__getitem__, ids)) == b"".join(data)
        if len(batch) == 1:
            return [(out, np.array([len(ids)]), np.array([same]))]
        token_ends = np.cumsum(self.sizes[out])
        last = np.searchsorted(token_ends, ends)
        if same and np.array_equal(token_ends[last], ends):
            return [(out, np.diff(last, prepend=-1), np.ones(len(batch), bool))]
        halves = batch[:len(batch) // 2], batch[len(batch) // 2:]
        return [x for half, part in zip(halves, self._library(["".join(h) for h in halves])) for x in self._counted(half, part)]


def tokenizer_file(name: str, folder: str | None = None) -> tuple[str, bytes]:
    """Name and content of a tokenizer file (a few MB at most), to be sent along with a job."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return name, f.read()
